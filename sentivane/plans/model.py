"""Labelled data, features, the classifier and its evaluation, over whole tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentivane.functions.hashing import term_bucket
from sentivane.operators import evaluation as ev
from sentivane.operators import features as ft
from sentivane.operators.bayes import NaiveBayesModel, add_counts, count_examples, model_of
from sentivane.operators.feed import first_deliveries
from sentivane.operators.filters import nonempty_filter
from sentivane.plans.common import Inputs, fit_on, trained_model
from sentivane.session import run_dir, written
from sentivane.sources import labelled as lb


def labelled_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted training rows: post reference, numeric label, normalised text."""
    return Inputs(spark, folder).accepted("train_posts")


def labelled_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Training and hold-out rows that cannot become examples, with the reason."""
    inputs = Inputs(spark, folder)
    return (lb.labelled_rejects(inputs.labelled("train_posts"), "train")
            .unionByName(lb.labelled_rejects(inputs.labelled("holdout_posts"), "holdout")))


def union_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of accepted training and hold-out rows."""
    inputs = Inputs(spark, folder)
    return lb.union_examples(inputs.accepted("train_posts"), inputs.accepted("holdout_posts"))


def distinct_posts(inputs: Inputs) -> DataFrame:
    """Each post id once: its first delivery that has text."""
    posts = nonempty_filter(inputs.feed.select("post_id", "received_at", "text"))
    return first_deliveries(posts).select("post_id", "text")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket counts of each distinct post's terms, from its first delivery that has text."""
    inputs = Inputs(spark, folder)
    with_terms = ft.post_terms(distinct_posts(inputs), inputs.stop_words, 2)
    return ft.hashing_tf(with_terms, ["post_id"], "terms")


def labelled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered training rows with their bucket counts."""
    inputs = Inputs(spark, folder)
    return ft.labelled_examples(inputs.accepted("train_posts", numbered=True), inputs.stop_words)


def naive_bayes_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model as one row per seen (label, bucket) with prior and weight."""
    return trained_model(Inputs(spark, folder)).weights()


def _scored_posts(inputs: Inputs) -> DataFrame:
    return trained_model(inputs).predict(distinct_posts(inputs), text_col="text")


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely class of each distinct post."""
    return _scored_posts(Inputs(spark, folder)).select("post_id", "prediction")


def predict_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior probability of each class for each distinct post."""
    return _scored_posts(Inputs(spark, folder)).select(
        "post_id", "p_negative", "p_positive", "p_neutral")


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readable report of each distinct post's prediction."""
    return ev.prediction_report(_scored_posts(Inputs(spark, folder)))


def _holdout_scored(inputs: Inputs, model: NaiveBayesModel | None = None) -> DataFrame:
    model = model or trained_model(inputs)
    return ev.holdout_scoring(inputs.accepted("holdout_posts", numbered=True), model)


def holdout_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted hold-out row with its prediction and probabilities."""
    return _holdout_scored(Inputs(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows, correct predictions and accuracy in percent."""
    return ev.accuracy(_holdout_scored(Inputs(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows per actual and predicted class."""
    return ev.confusion_matrix(_holdout_scored(Inputs(spark, folder)))


def class_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of each class on the hold-out set."""
    return ev.class_precision_recall(confusion_matrix(spark, folder))


def holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten scored hold-out rows with class names."""
    return ev.holdout_sample(_holdout_scored(Inputs(spark, folder)))


@dataclass
class GateResult:
    """Outcome of training with the accuracy gate."""

    model: NaiveBayesModel
    train_rows: int
    test_rows: int
    holdout_accuracy: float | None
    retrained: bool
    final_accuracy: float | None


def retrain_if_below(inputs: Inputs, threshold: float = 80.0, ngram: int = 2) -> GateResult:
    """Fit, evaluate, and refit once on train plus hold-out when accuracy is below ``threshold``.

    Refitting adds the hold-out rows' counts to the first model's, so the
    training rows are read once.

    The final accuracy of a retrained model is measured on the same hold-out
    rows it was trained on, so it is not a held-out figure. An empty hold-out
    set gives a null accuracy and never retrains.
    """
    settings = inputs.settings(ngram)
    train = inputs.accepted("train_posts")
    model = fit_on(train, settings)
    train_rows = sum(int(r["n_docs"]) for r in model.scorer().classes)
    holdout, _ = written(inputs.accepted("holdout_posts").select("label", settings.terms("text").alias("terms")),
                         "holdout-terms")
    first = ev.accuracy(model.predict(holdout, terms_col="terms")).first()
    result = GateResult(model, train_rows, int(first["test_rows"]), first["accuracy"], False,
                        first["accuracy"])
    if first["accuracy"] is None or first["accuracy"] >= threshold:
        return result
    added = count_examples(holdout, settings)
    both = add_counts(model.fitted_on.unionByName(added))
    final = model_of(written(both, "model-fit")[0], settings)
    second = ev.accuracy(final.predict(holdout, terms_col="terms")).first()["accuracy"]
    return GateResult(final, train_rows, result.test_rows, first["accuracy"], True, second)


def gated_retrain(spark: SparkSession, folder: str, threshold: float = 80.0) -> DataFrame:
    """Class summary of the final model and whether it was retrained."""
    gate = retrain_if_below(Inputs(spark, folder), threshold)
    return gate.model.classes.select("label", "n_docs", "n_terms",
                                     F.lit(gate.retrained).alias("retrained"))


def model_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the trained model and return its class table as read back."""
    target = path or run_dir(spark, "model")
    trained_model(Inputs(spark, folder)).save(target)
    return NaiveBayesModel.load(spark, target).classes


def model_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save, reload and return each class's prior from the loaded tables."""
    target = path or run_dir(spark, "model")
    trained_model(Inputs(spark, folder)).save(target)
    return NaiveBayesModel.load(spark, target).class_table().select("label", "prior")


def ngram_order_sweep(spark: SparkSession, folder: str,
                      orders: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Hold-out accuracy and model size for each n-gram order.

    Each order is one fit and one evaluation; the result has one small row
    per order, assembled from the two aggregates of each run.
    """
    inputs = Inputs(spark, folder)
    train = inputs.accepted("train_posts")
    holdout = inputs.accepted("holdout_posts").select("label", "text")
    rows = []
    for n in orders:
        model = fit_on(train, inputs.settings(n))
        acc = ev.accuracy(model.predict(holdout)).first()["accuracy"]
        used = model.counts.count()
        rows.append((int(n), acc, int(used)))
    return spark.createDataFrame(rows, "ngram int, accuracy double, buckets_used bigint")


def _training_terms(inputs: Inputs) -> DataFrame:
    """Distinct terms of the accepted training texts with their buckets."""
    settings = inputs.settings()
    rows = inputs.accepted("train_posts").select(settings.terms("text").alias("terms"))
    terms = (rows.select(F.explode_outer("terms").alias("term"))
             .where(F.col("term").isNotNull()).distinct())
    return terms.select("term", term_bucket("term", settings.num_buckets).alias("bucket"))


def bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets holding two or more distinct training terms, with those terms."""
    terms = _training_terms(Inputs(spark, folder))
    grouped = terms.groupBy("bucket").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    return grouped.select("bucket", F.size("terms").alias("n_terms"), "terms").where(
        F.col("n_terms") >= 2)


def class_top_terms(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """Per class, the ``k`` training terms whose weight most exceeds the other classes'."""
    inputs = Inputs(spark, folder)
    model = trained_model(inputs)
    classes = model.class_table().select("label", "log_denominator").collect()
    labels = sorted(float(r["label"]) for r in classes)
    lam = float(model.settings.smoothing)
    unseen = {float(r["label"]): math.log(lam) - r["log_denominator"] for r in classes}
    counts = model.counts
    wide = counts.groupBy("bucket").agg(*[
        F.max(F.when(F.col("label") == label, F.col("tf"))).alias(f"tf_{i}")
        for i, label in enumerate(labels)])
    terms = _training_terms(inputs).join(wide, "bucket", "left")
    log_den = {float(r["label"]): r["log_denominator"] for r in classes}
    weights = [F.when(F.col(f"tf_{i}").isNotNull(), F.log(F.col(f"tf_{i}") + lam) - log_den[label])
               .otherwise(F.lit(unseen[label])) for i, label in enumerate(labels)]
    # Every class ranks the same term table, so it is written once to the work folder.
    path = run_dir(spark, "class_terms")
    terms.select("term", *[w.alias(f"w_{i}") for i, w in enumerate(weights)]).write.parquet(path)
    scored = spark.read.parquet(path)
    parts = []
    for i, label in enumerate(labels):
        others = [F.col(f"w_{j}") for j in range(len(labels)) if j != i]
        best_other = F.greatest(*others) if len(others) > 1 else (others[0] if others else F.lit(0.0))
        lift = F.col(f"w_{i}") - best_other
        top = (scored.select("term", lift.alias("lift"))
               .orderBy(F.col("lift").desc(), F.col("term")).limit(k))
        parts.append(top.select(F.lit(label).alias("label"), "term", "lift"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    order = Window.partitionBy("label").orderBy(F.col("lift").desc(), F.col("term"))
    return result.select("label", F.row_number().over(order).alias("rank"), "term", "lift")


# Reference SQL (DuckDB) stating the same results over the tables as views.
# Shared pieces: Java-style trim, the accepted-row rule, classifier terms and
# the bucket hash (31 * h + code, modulo 2^20, character by character).

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_ACCEPTED = r"""
SELECT post_ref,
       CASE {pol} WHEN '0' THEN 0.0 WHEN '1' THEN 1.0 WHEN '2' THEN 2.0 WHEN '4' THEN 1.0 END
         AS label,
       lower({txt}) AS text
FROM {{table}}
WHERE {pol} IN ('0', '1', '2', '4') AND text IS NOT NULL AND {txt} <> ''
""".format(pol=_TRIM.format(x="polarity"), txt=_TRIM.format(x="text"))

_TERMS = r"""
list_concat(k, list_filter([
  CASE WHEN len(k) >= 2 THEN k[1] || ' ' || k[2] END,
  CASE WHEN len(k) >= 3 THEN k[2] || ' ' || k[3] END,
  CASE WHEN len(k) >= 4 THEN k[3] || ' ' || k[4] END], lambda g: g IS NOT NULL))
"""

_KEPT = r"""
list_filter(regexp_extract_all(
  translate(regexp_replace(
    regexp_replace({x}, '(https?://)?[0-9a-z.-]+\.[a-z.]{{2,6}}[/A-Za-z0-9_.-]*', '', 'g'),
    '[a-z0-9_.-]+@[0-9a-z.-]+\.[a-z.]{{2,6}}', '', 'g'), '#@()-,_.:;', ''),
  '[A-Za-z0-9_'']+'), lambda t: NOT list_contains(sw, t))
"""

_BUCKET = ("list_reduce(list_transform(string_split(term, ''), lambda c: ascii(c)), "
           "lambda h, c: (h * 31 + c) % 1048576, 0)")

LABELLED_CSV_SCAN_SQL = _ACCEPTED.format(table="train_posts")

LABELLED_ROW_REJECTS_SQL = r"""
SELECT source, polarity, post_ref, text, reason FROM (
  SELECT 'train' AS source, *, 
         CASE WHEN text IS NULL THEN 'missing_text'
              WHEN {pol} NOT IN ('0', '1', '2', '4') OR polarity IS NULL THEN 'bad_polarity'
              WHEN {txt} = '' THEN 'empty_text' END AS reason
  FROM train_posts
  UNION ALL
  SELECT 'holdout' AS source, *,
         CASE WHEN text IS NULL THEN 'missing_text'
              WHEN {pol} NOT IN ('0', '1', '2', '4') OR polarity IS NULL THEN 'bad_polarity'
              WHEN {txt} = '' THEN 'empty_text' END AS reason
  FROM holdout_posts)
WHERE reason IS NOT NULL
""".format(pol=_TRIM.format(x="polarity"), txt=_TRIM.format(x="text"))

UNION_EXAMPLES_SQL = """
SELECT 'train' AS source, * FROM ({train})
UNION ALL
SELECT 'holdout' AS source, * FROM ({holdout})
""".format(train=_ACCEPTED.format(table="train_posts"),
           holdout=_ACCEPTED.format(table="holdout_posts"))

_MODEL_CTES = """
stops AS (SELECT list(DISTINCT word) AS sw FROM stop_words),
acc AS ({train}),
ex AS (SELECT label, {terms} AS terms FROM (SELECT label, {kept} AS k FROM acc, stops)),
classes AS (SELECT label, count(*) AS n_docs, CAST(sum(len(terms)) AS BIGINT) AS n_terms
            FROM ex GROUP BY label),
tot AS (SELECT sum(n_docs) AS n, count(*) AS c FROM classes),
cls AS (SELECT label, n_docs, n_terms,
               ln(n_docs + 1.0) - ln((SELECT n FROM tot) + (SELECT c FROM tot)) AS prior,
               ln(n_terms + 1048576.0) AS log_den FROM classes),
counts AS (SELECT label, bucket, count(*) AS tf FROM (
             SELECT label, {bucket} AS bucket FROM (SELECT label, unnest(terms) AS term FROM ex))
           GROUP BY label, bucket)
""".format(train=_ACCEPTED.format(table="train_posts"), terms=_TERMS,
           kept=_KEPT.format(x="text"), bucket=_BUCKET)

NAIVE_BAYES_FIT_SQL = """
WITH {ctes}
SELECT counts.label, CAST(bucket AS INTEGER) AS bucket, CAST(tf AS BIGINT) AS tf, n_docs, n_terms,
       prior, ln(tf + 1.0) - log_den AS weight
FROM counts JOIN cls USING (label)
""".format(ctes=_MODEL_CTES)

_HOLDOUT_SCORES = """
WITH {ctes},
hold AS (SELECT row_number() OVER () AS row_no, * FROM ({holdout})),
hterms AS (SELECT row_no, label, text, {terms} AS terms
           FROM (SELECT row_no, label, text, {kept} AS k FROM hold, stops)),
hb AS (SELECT row_no, {bucket} AS bucket FROM (SELECT row_no, unnest(terms) AS term FROM hterms)),
scores AS (
  SELECT h.row_no, h.label AS actual, h.text, c.label AS cls,
         c.prior + len(h.terms) * (0.0 - c.log_den)
           + coalesce((SELECT sum(ln(ct.tf + 1.0)) FROM hb JOIN counts ct
                       ON ct.bucket = hb.bucket AND ct.label = c.label
                       WHERE hb.row_no = h.row_no), 0.0) AS score
  FROM hterms h CROSS JOIN cls c),
ranked AS (
  SELECT *, max(score) OVER (PARTITION BY row_no) AS best FROM scores),
pred AS (
  SELECT row_no, actual, text,
         min(cls) FILTER (WHERE score >= best - 1e-9) AS prediction,
         sum(CASE WHEN cls = 0 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_negative,
         sum(CASE WHEN cls = 1 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_positive,
         sum(CASE WHEN cls = 2 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_neutral
  FROM ranked GROUP BY row_no, actual, text)
""".format(ctes=_MODEL_CTES, holdout=_ACCEPTED.format(table="holdout_posts"), terms=_TERMS,
           kept=_KEPT.format(x="text"), bucket=_BUCKET)

HOLDOUT_SCORING_SQL = _HOLDOUT_SCORES + """
SELECT row_no, actual AS label, text, prediction, p_negative, p_positive, p_neutral FROM pred
"""

ACCURACY_SQL = _HOLDOUT_SCORES + """
SELECT count(*) AS test_rows, count(*) FILTER (WHERE prediction = actual) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE prediction = actual) / count(*) END AS accuracy
FROM pred
"""

_FEED_SCORES = """
WITH {ctes},
firsts AS (
  SELECT post_id, text FROM (
    SELECT post_id, text, row_number() OVER (PARTITION BY post_id
             ORDER BY received_at, user_id, created_at, lang, text) AS n
    FROM post_feed WHERE text IS NOT NULL AND text <> '') WHERE n = 1),
fterms AS (SELECT post_id, {terms} AS terms FROM (SELECT post_id, {kept} AS k FROM firsts, stops)),
fb AS (SELECT post_id, {bucket} AS bucket FROM (SELECT post_id, unnest(terms) AS term FROM fterms)),
fsum AS (SELECT fb.post_id, ct.label, sum(ln(ct.tf + 1.0)) AS s
         FROM fb JOIN counts ct ON ct.bucket = fb.bucket GROUP BY 1, 2),
scores AS (
  SELECT f.post_id, c.label AS cls,
         c.prior + len(f.terms) * (0.0 - c.log_den) + coalesce(fs.s, 0.0) AS score
  FROM fterms f CROSS JOIN cls c
  LEFT JOIN fsum fs ON fs.post_id = f.post_id AND fs.label = c.label),
ranked AS (SELECT *, max(score) OVER (PARTITION BY post_id) AS best FROM scores),
pred AS (
  SELECT post_id,
         min(cls) FILTER (WHERE score >= best - 1e-9) AS prediction,
         sum(CASE WHEN cls = 0 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_negative,
         sum(CASE WHEN cls = 1 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_positive,
         sum(CASE WHEN cls = 2 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_neutral
  FROM ranked GROUP BY post_id)
""".format(ctes=_MODEL_CTES, terms=_TERMS, kept=_KEPT.format(x="text"), bucket=_BUCKET)

PREDICT_LABEL_SQL = _FEED_SCORES + """
SELECT post_id, prediction FROM pred
"""

PREDICT_PROBABILITIES_SQL = _FEED_SCORES + """
SELECT post_id, p_negative, p_positive, p_neutral FROM pred
"""

CONFUSION_MATRIX_SQL = _HOLDOUT_SCORES + """
SELECT actual AS label, prediction, count(*) AS rows FROM pred GROUP BY 1, 2
"""

HASHING_TF_SQL = r"""
WITH stops AS (SELECT list(DISTINCT word) AS sw FROM stop_words),
firsts AS (
  SELECT post_id, text FROM (
    SELECT post_id, text, row_number() OVER (PARTITION BY post_id
             ORDER BY received_at, text) AS n
    FROM post_feed WHERE text <> '') WHERE n = 1),
t AS (SELECT post_id, {terms} AS terms FROM (SELECT post_id, {kept} AS k FROM firsts, stops))
SELECT post_id, CAST({bucket} AS INTEGER) AS bucket, count(*) AS tf
FROM (SELECT post_id, unnest(terms) AS term FROM t)
GROUP BY 1, 2
""".format(terms=_TERMS, kept=_KEPT.format(x="text"), bucket=_BUCKET)

LABELLED_EXAMPLES_SQL = """
WITH stops AS (SELECT list(DISTINCT word) AS sw FROM stop_words),
acc AS (SELECT row_number() OVER () AS row_no, * FROM ({train})),
t AS (SELECT row_no, label, text, {terms} AS terms
      FROM (SELECT row_no, label, text, {kept} AS k FROM acc, stops)),
b AS (SELECT row_no, label, text, CAST({bucket} AS INTEGER) AS bucket
      FROM (SELECT row_no, label, text, unnest(terms) AS term FROM t))
SELECT row_no, label, text, bucket, count(*) AS tf FROM b GROUP BY 1, 2, 3, 4
UNION ALL
SELECT row_no, label, text, NULL, NULL FROM t WHERE len(terms) = 0
""".format(train=_ACCEPTED.format(table="train_posts"), terms=_TERMS,
           kept=_KEPT.format(x="text"), bucket=_BUCKET)

BUCKET_COLLISIONS_SQL = """
WITH stops AS (SELECT list(DISTINCT word) AS sw FROM stop_words),
acc AS ({train}),
t AS (SELECT {terms} AS terms FROM (SELECT {kept} AS k FROM acc, stops)),
d AS (SELECT DISTINCT unnest(terms) AS term FROM t),
b AS (SELECT CAST({bucket} AS INTEGER) AS bucket, term FROM d)
SELECT bucket, CAST(count(*) AS INTEGER) AS n_terms, list(term ORDER BY term) AS terms
FROM b GROUP BY bucket HAVING count(*) >= 2
""".format(train=_ACCEPTED.format(table="train_posts"), terms=_TERMS,
           kept=_KEPT.format(x="text"), bucket=_BUCKET)

CLASS_PRECISION_RECALL_SQL = _HOLDOUT_SCORES + """,
cm AS (SELECT actual, prediction, count(*) AS n FROM pred GROUP BY 1, 2),
labels AS (SELECT actual AS c FROM cm UNION SELECT prediction FROM cm),
m AS (
  SELECT c,
         (SELECT coalesce(sum(n), 0) FROM cm WHERE actual = c AND prediction = c) AS tp,
         (SELECT coalesce(sum(n), 0) FROM cm WHERE prediction = c) AS predicted,
         (SELECT coalesce(sum(n), 0) FROM cm WHERE actual = c) AS actual_n
  FROM labels WHERE c IN (0, 1, 2)),
pr AS (
  SELECT c AS label,
         CASE WHEN predicted = 0 THEN NULL ELSE tp * 1.0 / predicted END AS precision,
         CASE WHEN actual_n = 0 THEN NULL ELSE tp * 1.0 / actual_n END AS recall
  FROM m)
SELECT label, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def _row_scores_sql(source: str, keys: str) -> str:
    """Scores of every row of ``source`` (with ``rid``, ``text`` and the ``keys`` columns)."""
    return """
WITH {ctes},
src AS ({source}),
rterms AS (SELECT rid, {keys}, {terms} AS terms
           FROM (SELECT rid, {keys}, {kept} AS k FROM src, stops)),
rb AS (SELECT rid, {bucket} AS bucket FROM (SELECT rid, unnest(terms) AS term FROM rterms)),
rsum AS (SELECT rb.rid, ct.label, sum(ln(ct.tf + 1.0)) AS s
         FROM rb JOIN counts ct ON ct.bucket = rb.bucket GROUP BY 1, 2),
scores AS (
  SELECT r.rid, c.label AS cls,
         c.prior + len(r.terms) * (0.0 - c.log_den) + coalesce(rs.s, 0.0) AS score
  FROM rterms r CROSS JOIN cls c
  LEFT JOIN rsum rs ON rs.rid = r.rid AND rs.label = c.label),
ranked AS (SELECT *, max(score) OVER (PARTITION BY rid) AS best FROM scores),
pred AS (
  SELECT rid,
         min(cls) FILTER (WHERE score >= best - 1e-9) AS prediction,
         sum(CASE WHEN cls = 0 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_negative,
         sum(CASE WHEN cls = 1 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_positive,
         sum(CASE WHEN cls = 2 THEN exp(score - best) ELSE 0 END) / sum(exp(score - best)) AS p_neutral
  FROM ranked GROUP BY rid),
scored AS (SELECT * FROM rterms JOIN pred USING (rid))
""".format(ctes=_MODEL_CTES, source=source, keys=keys, terms=_TERMS,
           kept=_KEPT.format(x="text"), bucket=_BUCKET)


STREAM_PREDICT_SQL = _row_scores_sql(
    "SELECT row_number() OVER () AS rid, post_id, created_at, text FROM post_feed "
    "WHERE text IS NOT NULL AND text <> ''", "post_id, created_at") + """
SELECT post_id, created_at, prediction, p_negative, p_positive, p_neutral FROM scored
"""

SCORE_FEED_BATCH_SQL = _row_scores_sql(
    "SELECT post_id AS rid, post_id, user_id, created_at, lang, text FROM ("
    "SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, user_id, "
    "created_at, lang, text) AS n FROM post_feed WHERE text IS NOT NULL AND text <> '') WHERE n = 1", "post_id, user_id, created_at, lang") + """
SELECT post_id, user_id, created_at, lang, prediction, p_negative, p_positive, p_neutral
FROM scored
"""

RESCORE_STORED_DRIFT_SQL = _row_scores_sql(
    "SELECT row_number() OVER () AS rid, label AS stored_label, text FROM stored_posts "
    "WHERE text <> ''", "stored_label") + """
SELECT stored_label, prediction AS new_label, count(*) AS rows FROM scored GROUP BY 1, 2
"""
