"""The classifier: fitted values, scoring, persistence and agreement with pyspark.ml."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sentivane.operators.bayes import FeatureSettings, NaiveBayesModel, fit_naive_bayes
from sentivane.operators.features import hashing_tf, term_buckets
from sentivane.plans import model as plans
from sentivane.plans.common import Inputs, trained_model
from sentivane.session import run_dir


def java_string_hash(term: str) -> int:
    h = 0
    for ch in term:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def term_in_bucket(bucket: int, num_buckets: int) -> str:
    for i in range(1000):
        term = f"w{i}"
        if java_string_hash(term) % num_buckets == bucket:
            return term
    raise AssertionError("no term found")


def test_small_model_values(spark):
    # Two classes over three buckets: label 0 sees [2,0,0] and [1,1,0], label 4 sees [0,0,3].
    t0, t1, t2 = (term_in_bucket(b, 3) for b in range(3))
    rows = [(0.0, [t0, t0]), (0.0, [t0, t1]), (4.0, [t2, t2, t2])]
    examples = spark.createDataFrame(rows, "label double, terms array<string>")
    model = fit_naive_bayes(examples, FeatureSettings(num_buckets=3))
    priors = {r["label"]: math.exp(r["prior"]) for r in model.class_table().collect()}
    assert priors == pytest.approx({0.0: 3 / 5, 4.0: 2 / 5})
    weights = {(r["label"], r["bucket"]): math.exp(r["weight"]) for r in model.weights().collect()}
    assert weights == pytest.approx({(0.0, 0): 4 / 7, (0.0, 1): 2 / 7, (4.0, 2): 4 / 6})
    # Unseen buckets: smoothing over the class total.
    scored = model.predict(spark.createDataFrame([([t1],), ([],)], "terms array<string>"),
                           text_col=None, terms_col="terms").collect()
    p0 = 3 / 5 * 2 / 7
    p4 = 2 / 5 * 1 / 6
    assert scored[0]["prediction"] == 0.0
    assert scored[0]["p_negative"] == pytest.approx(p0 / (p0 + p4))
    assert scored[0]["p_positive"] == 0.0
    assert scored[1]["prediction"] == 0.0
    assert scored[1]["p_negative"] == pytest.approx(0.6)


def test_ties_go_to_the_lowest_label(spark):
    t0 = term_in_bucket(0, 4)
    examples = spark.createDataFrame([(2.0, [t0]), (1.0, [t0])], "label double, terms array<string>")
    model = fit_naive_bayes(examples, FeatureSettings(num_buckets=4))
    got = model.predict(spark.createDataFrame([([t0],)], "terms array<string>"),
                        text_col=None, terms_col="terms").first()
    assert got["prediction"] == 1.0
    assert got["p_positive"] == pytest.approx(0.5)
    assert got["p_negative"] == 0.0


def test_the_driver_gets_each_count_once(spark, monkeypatch):
    rows = [(float(c), [f"word{i}" for i in range(c * 1000, 20_000)] + ["often"] * (c + 2)) for c in range(3)]
    model = fit_naive_bayes(spark.createDataFrame(rows, "label double, terms array<string>"), FeatureSettings())
    sent, whole = [], type(model.counts).toArrow
    monkeypatch.setattr(type(model.counts), "toArrow", lambda df: sent.append(whole(df)) or sent[-1])
    table = model.scorer().broadcast.value["corrections"]
    counts = model.counts.collect()
    assert sum(t.nbytes for t in sent) < 5 * len(counts)
    assert all(table[int(r.label), r.bucket] == pytest.approx(math.log(r.tf + 1)) for r in counts)
    assert (table != 0).sum() == len(counts) > 50_000


def test_counts_of_well_filled_classes_are_sent_in_under_two_bytes_each(spark, monkeypatch):
    counts = spark.range(3 << 18).select(
        (F.col("id") % 3).cast("double").alias("label"), F.expr("cast(id div 3 * 4 + pmod(hash(id), 4) as int)").alias("bucket"),
        F.expr("1 + pmod(hash(-id), 9) * pmod(hash(id, 1), 9)").cast("long").alias("tf"))
    classes = spark.createDataFrame([(float(c), 10, 1000) for c in range(3)], "label double, n_docs long, n_terms long")
    model = NaiveBayesModel(classes, counts, FeatureSettings())
    sent, whole = [], type(counts).toArrow
    monkeypatch.setattr(type(counts), "toArrow", lambda df: sent.append(whole(df)) or sent[-1])
    table = model.scorer().broadcast.value["corrections"]
    assert 0 < sum(t.nbytes for t in sent) < 2 * (3 << 18)
    known = whole(counts).to_pydict()
    want = np.zeros_like(table)
    want[np.array(known["label"], int), known["bucket"]] = np.log1p(known["tf"])
    assert np.allclose(table, want, rtol=1e-12, atol=0)


def test_null_text_gets_null_scores_and_every_row_survives(spark, sf0001):
    model = trained_model(Inputs(spark, sf0001))
    df = spark.createDataFrame([(1, None), (2, "   "), (3, "love the camera")],
                               "id int, text string")
    rows = {r["id"]: r for r in model.predict(df).collect()}
    assert len(rows) == 3
    assert rows[1]["prediction"] is None
    assert rows[2]["prediction"] is not None
    for r in (rows[2], rows[3]):
        assert r["p_negative"] + r["p_positive"] + r["p_neutral"] == pytest.approx(1.0)


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    model = trained_model(inputs)
    posts = inputs.posts.where("text is not null").select("post_id", "text")
    one = {tuple(r) for r in model.predict(posts.coalesce(1)).drop("text").collect()}
    many = {tuple(r) for r in model.predict(posts.repartition(7)).drop("text").collect()}
    assert one == many


def test_save_and_load_give_the_same_predictions(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    model = trained_model(inputs)
    path = run_dir(spark, "test-model")
    model.save(path)
    with pytest.raises(AnalysisException):
        model.save(path)  # a saved model is never replaced
    loaded = NaiveBayesModel.load(spark, path)
    assert loaded.settings == model.settings
    posts = inputs.posts.where("text is not null").select("post_id", "text")
    before = {tuple(r) for r in model.predict(posts).drop("text").collect()}
    after = {tuple(r) for r in loaded.predict(posts).drop("text").collect()}
    assert before == after
    saved_counts = {tuple(r) for r in loaded.counts.collect()}
    assert saved_counts == {tuple(r) for r in model.counts.collect()}


def test_agrees_with_pyspark_ml_naive_bayes(spark, sf001):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import SparseVector, VectorUDT

    inputs = Inputs(spark, sf001)
    settings = inputs.settings()
    model = trained_model(inputs)
    train = inputs.accepted("train_posts", numbered=True)
    feats = hashing_tf(train.select("row_no", "label", settings.terms("text").alias("terms")),
                       ["row_no", "label"], "terms", outer=True)
    grouped = feats.groupBy("row_no", "label").agg(
        F.collect_list(F.struct("bucket", "tf")).alias("f")).collect()
    size = settings.num_buckets

    def vector(items):
        pairs = sorted((i["bucket"], float(i["tf"])) for i in items if i["bucket"] is not None)
        return SparseVector(size, [p[0] for p in pairs], [p[1] for p in pairs])

    from pyspark.sql.types import DoubleType, StructField, StructType
    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    train_df = spark.createDataFrame([(r["label"], vector(r["f"])) for r in grouped], schema)
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train_df)

    hold = inputs.accepted("holdout_posts", numbered=True)
    ours = {r["row_no"]: r for r in model.predict(hold).collect()}
    hfeats = hashing_tf(hold.select("row_no", "label", settings.terms("text").alias("terms")),
                        ["row_no", "label"], "terms", outer=True)
    hgrouped = hfeats.groupBy("row_no").agg(F.collect_list(F.struct("bucket", "tf")).alias("f"))
    for r in hgrouped.collect():
        v = vector(r["f"])
        expected = ml.predict(v)
        probs = ml.predictProbability(v)
        assert ours[r["row_no"]]["prediction"] == expected
        assert ours[r["row_no"]]["p_negative"] == pytest.approx(probs[0], abs=1e-9)
        assert ours[r["row_no"]]["p_neutral"] == pytest.approx(probs[2], abs=1e-9)


def test_accuracy_is_null_without_test_rows(spark):
    from sentivane.operators.evaluation import accuracy

    empty = spark.createDataFrame([], "label double, prediction double")
    row = accuracy(empty).first()
    assert row["test_rows"] == 0 and row["accuracy"] is None


def test_gated_retrain_refits_when_below_threshold(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    gate = plans.retrain_if_below(inputs, threshold=101.0)
    assert gate.retrained is True
    assert gate.holdout_accuracy is not None and gate.final_accuracy is not None
    assert gate.train_rows == inputs.accepted("train_posts").count()
    assert gate.test_rows == inputs.accepted("holdout_posts").count()
    both = gate.train_rows + gate.test_rows
    assert gate.model.classes.agg(F.sum("n_docs")).first()[0] == both
    gate = plans.retrain_if_below(inputs, threshold=0.0)
    assert gate.retrained is False and gate.holdout_accuracy == gate.final_accuracy


def test_precision_recall_from_confusion(spark):
    from sentivane.operators.evaluation import class_precision_recall

    confusion = spark.createDataFrame(
        [(0.0, 0.0, 8), (0.0, 1.0, 2), (1.0, 1.0, 5), (2.0, 0.0, 1)],
        "label double, prediction double, rows bigint")
    got = {r["label"]: r for r in class_precision_recall(confusion).collect()}
    assert got[0.0]["precision"] == pytest.approx(8 / 9)
    assert got[0.0]["recall"] == pytest.approx(8 / 10)
    assert got[2.0]["precision"] is None and got[2.0]["recall"] == 0.0
    assert got[2.0]["f1"] is None
    assert got[1.0]["f1"] == pytest.approx(2 * (5 / 7) * 1.0 / (5 / 7 + 1.0))


def test_term_buckets_keep_term_order(spark):
    df = spark.createDataFrame([(["good", "c"],)], "t array<string>")
    assert df.select(term_buckets("t")).first()[0] == [32957, 99]


def test_class_top_terms_match_a_direct_computation(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    model = trained_model(inputs)
    classes = {r["label"]: r for r in model.class_table().collect()}
    weights = {(r["label"], r["bucket"]): r["weight"] for r in model.weights().collect()}
    settings = inputs.settings()
    terms = {r[0] for r in inputs.accepted("train_posts")
             .select(F.explode(settings.terms("text"))).collect()}
    from tests.test_text import java_string_hash

    def weight(label, term):
        bucket = java_string_hash(term) % settings.num_buckets
        return weights.get((label, bucket), -classes[label]["log_denominator"])

    got = plans.class_top_terms(spark, sf0001, k=5).collect()
    for label in classes:
        lifts = sorted(((-(weight(label, t) - max(weight(o, t) for o in classes if o != label)), t)
                        for t in terms))[:5]
        mine = sorted((r["rank"], r["term"], r["lift"]) for r in got if r["label"] == label)
        assert [m[1] for m in mine] == [t for _, t in lifts]
        assert [m[2] for m in mine] == pytest.approx([-v for v, _ in lifts])
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
