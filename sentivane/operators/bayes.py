"""Multinomial Naive Bayes over hashed term counts, fitted and applied with Spark.

Fitting is two aggregations over the labelled examples:

* ``classes(label, n_docs, n_terms)``: examples and total term count per class;
* ``counts(label, bucket, tf)``: summed term counts per class and bucket.

With smoothing ``lam``, ``N`` examples, ``C`` classes and ``D`` buckets::

    prior(c)     = ln(n_docs(c) + lam) - ln(N + C * lam)
    weight(c, b) = ln(tf(c, b) + lam) - ln(n_terms(c) + D * lam)
    score(c)     = prior(c) + sum over the post's terms of weight(c, bucket(term))
    prediction   = arg-max score (within 1e-9, the lowest label); probabilities = softmax

Buckets a class never saw weigh ``ln(lam) - ln(n_terms(c) + D * lam)``, so
the score splits into a part that depends only on the number of terms and a
sparse correction ``ln(tf + lam) - ln(lam)`` for seen buckets.

Scoring is a narrow map: the terms and their buckets are native Spark
expressions, and a vectorised Arrow function adds up the per-bucket
corrections from a dense ``C x D`` table broadcast once per executor
(24 MB for three classes and 2^20 buckets). The label codes and the number of
buckets fix its size, however many posts it is fitted on. No shuffle, no join and no
per-row Python object is involved, so batch and streaming DataFrames are
scored the same way and scale with the number of posts alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivane.functions.hashing import NUM_BUCKETS
from sentivane.functions.records import PROBABILITY_COLUMNS
from sentivane.functions.text import extract_terms
from sentivane.operators import kernels
from sentivane.operators.features import term_buckets
from sentivane.session import written

#: Scores closer than this are a tie, which goes to the lowest label.
TIE_TOLERANCE = 1e-9

#: Bucket id of the per-example marker row that counts documents while fitting.
DOC_MARKER = -1

SCORE_FIELDS = [T.StructField("prediction", T.DoubleType())] + [
    T.StructField(name, T.DoubleType()) for name in PROBABILITY_COLUMNS.values()
]


@dataclass(frozen=True)
class FeatureSettings:
    """How text becomes features; saved with the model and reused when scoring."""

    num_buckets: int = NUM_BUCKETS
    ngram: int = 2
    smoothing: float = 1.0
    lowercase: bool = False
    stop_words: tuple[str, ...] = ()
    starts: str = "head"
    emails_first: bool = False

    def terms(self, text: Column | str) -> Column:
        """Classifier terms of ``text`` under these settings."""
        text = F.col(text) if isinstance(text, str) else text
        if self.lowercase:
            text = F.lower(text)
        return extract_terms(text, self.stop_words, self.ngram, self.starts, self.emails_first)


@dataclass
class NaiveBayesModel:
    """A fitted model: class summary, bucket counts and featuriser settings.

    ``fitted_on`` has the example counts of a model fitted in this session.
    """

    classes: DataFrame
    counts: DataFrame
    settings: FeatureSettings
    fitted_on: DataFrame | None = field(default=None, repr=False, compare=False)
    _scorer: object = field(default=None, repr=False, compare=False)

    # ----------------------------------------------------------------- tables
    def class_table(self) -> DataFrame:
        """``label, n_docs, n_terms, prior, log_denominator`` (one row per class)."""
        lam = float(self.settings.smoothing)
        dim = float(self.settings.num_buckets)
        whole = Window.partitionBy()
        return self.classes.select(
            "label", "n_docs", "n_terms",
            (F.log(F.col("n_docs") + lam)
             - F.log(F.sum("n_docs").over(whole) + F.count(F.lit(1)).over(whole) * lam)
             ).alias("prior"),
            F.log(F.col("n_terms") + dim * lam).alias("log_denominator"),
        )

    def weights(self) -> DataFrame:
        """One row per seen ``(label, bucket)`` with counts, prior and weight."""
        lam = float(self.settings.smoothing)
        classes = F.broadcast(self.class_table())
        return (self.counts.join(classes, "label")
                .select("label", "bucket", "tf", "n_docs", "n_terms", "prior",
                        (F.log(F.col("tf") + lam) - F.col("log_denominator")).alias("weight")))

    # ---------------------------------------------------------------- scoring
    def scorer(self) -> "_Scorer":
        """The dense scoring table, built once and broadcast to executors."""
        if self._scorer is None:
            self._scorer = _Scorer.build(self)
        return self._scorer

    def predict(self, df: DataFrame, text_col: str | None = "text",
                terms_col: str | None = None, buckets_col: str | None = None) -> DataFrame:
        """Add ``prediction, p_negative, p_positive, p_neutral`` to every row.

        Features come from ``buckets_col`` if given, else from ``terms_col``,
        else from ``text_col`` through the saved featuriser settings. Rows
        with null features get null scores; rows without terms are scored by
        the priors alone. Every input row gives exactly one output row.
        """
        tmp = "_buckets"
        if buckets_col is not None:
            source = F.col(buckets_col)
        elif terms_col is not None:
            source = term_buckets(terms_col, self.settings.num_buckets)
        else:
            source = term_buckets(self.settings.terms(text_col), self.settings.num_buckets)
        staged = df.withColumn(tmp, source.cast(T.ArrayType(T.IntegerType())))
        return self.scorer().apply(staged, tmp)

    # ------------------------------------------------------------ persistence
    def save(self, path: str) -> None:
        """Write ``classes``, ``counts`` and ``settings`` tables to a new folder.

        A folder that holds a model already is left as it is and raises an
        error, because running jobs may still score with it.
        """
        base = path.rstrip("/")
        spark = self.classes.sparkSession
        self.classes.coalesce(1).write.parquet(f"{base}/classes")
        self.counts.write.parquet(f"{base}/counts")
        s = self.settings
        row = [(s.num_buckets, s.ngram, float(s.smoothing), bool(s.lowercase), list(s.stop_words),
                s.starts, bool(s.emails_first))]
        (spark.createDataFrame(row, SETTINGS_SCHEMA).coalesce(1)
         .write.parquet(f"{base}/settings"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Read a model written by :meth:`save`."""
        base = path.rstrip("/")
        row = spark.read.schema(SETTINGS_SCHEMA).parquet(f"{base}/settings").first()
        settings = FeatureSettings(num_buckets=row["num_buckets"], ngram=row["ngram"],
                                   smoothing=row["smoothing"], lowercase=row["lowercase"],
                                   stop_words=tuple(row["stop_words"] or ()),
                                   starts=row["starts"] or "head",
                                   emails_first=bool(row["emails_first"]))
        # Counts are whole numbers, or sums of weights where examples were weighted.
        classes, counts = (spark.read.parquet(f"{base}/{table}") for table in ("classes", "counts"))
        return NaiveBayesModel(classes, counts, settings)


SETTINGS_SCHEMA = T.StructType([
    T.StructField("num_buckets", T.IntegerType()),
    T.StructField("ngram", T.IntegerType()),
    T.StructField("smoothing", T.DoubleType()),
    T.StructField("lowercase", T.BooleanType()),
    T.StructField("stop_words", T.ArrayType(T.StringType())),
    T.StructField("starts", T.StringType()),
    T.StructField("emails_first", T.BooleanType()),
])


def fit_naive_bayes(examples: DataFrame, settings: FeatureSettings,
                    terms_col: str = "terms", label_col: str = "label",
                    materialize: bool = True) -> NaiveBayesModel:
    """Fit on rows of ``label`` and ``terms``; examples without terms still count.

    One aggregation keyed by ``(label, bucket)`` produces both tables: every
    example contributes a marker row (bucket -1) that counts documents, and
    one row per term. Partial aggregation runs on the map side, so a hot
    class only grows partial aggregates. The result has at most
    ``classes x (D + 1)`` rows and is written once as a Parquet table in the
    shared work folder, which cuts the lineage: scoring, saving and reports
    read it back instead of refitting.
    """
    table = count_examples(examples, settings, terms_col, label_col)
    return model_of(written(table, "model-fit")[0] if materialize else table, settings)


def count_examples(examples: DataFrame, settings: FeatureSettings, terms_col: str = "terms",
                   label_col: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``label, bucket, n`` of the examples, for each value of the columns ``by``.

    The counts of two sets of examples add up to those of their union.
    """
    buckets = F.coalesce(term_buckets(F.col(terms_col), settings.num_buckets),
                         F.array().cast("array<int>"))
    rows = examples.select(*by, F.col(label_col).cast("double").alias("label"),
                           F.explode_outer(F.concat(F.array(F.lit(DOC_MARKER)), buckets))
                           .alias("bucket"))
    return rows.groupBy(*by, "label", "bucket").agg(F.count(F.lit(1)).alias("n"))


def count_weighted_examples(scored: DataFrame, labels: Sequence[float], buckets_col: str = "buckets") -> DataFrame:
    """``label, bucket, n`` of scored examples, each counted in every class by its probability.

    ``n`` is a sum of probabilities. Only the classes ``labels`` are counted.
    """
    names = list(PROBABILITY_COLUMNS.values())
    rows = scored.select(*names, F.explode(F.concat(F.array(F.lit(DOC_MARKER)), buckets_col)).alias("bucket"))
    summed = rows.groupBy("bucket").agg(*[F.sum(name).alias(name) for name in names])
    by_class = F.array(*[F.struct(F.lit(label).alias("label"), F.col(name).alias("n"))
                         for label, name in PROBABILITY_COLUMNS.items()])
    return (summed.select("bucket", F.explode(by_class).alias("c")).select("c.label", "bucket", "c.n")
            .where(F.col("label").isin(list(labels))))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum rows of ``label, bucket, n`` that came from several sets of examples."""
    return counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))


def model_of(table: DataFrame, settings: FeatureSettings) -> NaiveBayesModel:
    """The model that the counts ``label, bucket, n`` make."""
    classes = table.groupBy("label").agg(
        F.sum(F.when(F.col("bucket") == DOC_MARKER, F.col("n"))).alias("n_docs"),
        F.coalesce(F.sum(F.when(F.col("bucket") != DOC_MARKER, F.col("n"))), F.lit(0))
        .alias("n_terms"))
    counts = table.where(F.col("bucket") != DOC_MARKER).select(
        "label", F.col("bucket").cast("int").alias("bucket"), F.col("n").alias("tf"))
    return NaiveBayesModel(classes, counts, settings, table)


class _Scorer:
    """Dense per-class bucket corrections plus per-class constants, broadcast once."""

    def __init__(self, labels: list[float], broadcast, classes: list):
        self.labels = labels
        self.broadcast = broadcast
        self.classes = classes

    @staticmethod
    def build(model: NaiveBayesModel) -> "_Scorer":
        s = model.settings
        classes = sorted(model.class_table().collect(), key=lambda r: r["label"])
        labels = [float(r["label"]) for r in classes]
        index = {label: i for i, label in enumerate(labels)}
        lam = float(s.smoothing)
        corrections = np.zeros((max(len(labels), 1), s.num_buckets), dtype=np.float64)
        if labels:
            # Every class may have seen every bucket, so tasks compress the counts before the driver gets them.
            packed = (model.counts.select("label", "bucket", F.col("tf").cast("double"))
                      .mapInArrow(kernels.pack_counts, "label double, steps binary, tf binary").toArrow())
            for row in packed.to_pylist():
                bucket, tf = kernels.unpack_counts(row["steps"], row["tf"])
                corrections[index[row["label"]], bucket] = np.log(tf + lam) - math.log(lam)
        payload = {
            "labels": np.array(labels, dtype=np.float64),
            "prior": np.array([r["prior"] for r in classes], dtype=np.float64),
            "unseen": np.array([math.log(lam) - r["log_denominator"] for r in classes],
                               dtype=np.float64),
            "corrections": corrections,
        }
        spark = model.classes.sparkSession
        return _Scorer(labels, spark.sparkContext.broadcast(payload), classes)

    def apply(self, df: DataFrame, buckets_col: str) -> DataFrame:
        keep = [f for f in df.schema.fields if f.name != buckets_col]
        out_schema = T.StructType(keep + SCORE_FIELDS)
        keep_names = [f.name for f in keep]
        broadcast = self.broadcast
        prob_labels = list(PROBABILITY_COLUMNS)
        score_names = [f.name for f in SCORE_FIELDS]
        score_batch = kernels.score_batch

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            payload = broadcast.value
            for batch in batches:
                yield score_batch(batch, buckets_col, keep_names, payload, prob_labels,
                                  score_names, TIE_TOLERANCE)

        return df.mapInArrow(score, out_schema)
