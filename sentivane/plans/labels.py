"""Auditing the labelled posts, and finding the truth behind contradictory labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.operators import evaluation as ev
from sentivane.operators import labels as lab
from sentivane.operators.bayes import add_counts, count_examples, model_of
from sentivane.plans.common import Inputs, fit_on
from sentivane.session import run_dir, spread, written
from sentivane.sources.labelled import labelled_rows


def fold_of(post_ref: Column | str) -> Column:
    """A tenth of all posts, by the last digit of the reference, so that copies share one."""
    return F.coalesce(F.regexp_extract(post_ref, r"([0-9])\z", 1).try_cast("int"), F.lit(0))


def out_of_fold(inputs: Inputs) -> DataFrame | None:
    """Accepted training rows, scored by the model fitted on the other folds' rows.

    Terms are computed once, and each fold's model is the sum of the other
    folds' counts. None if all rows are in one fold.
    """
    settings = inputs.settings()
    raw = inputs.labelled("train_posts")
    rows = spread(labelled_rows(raw, keep=["query"]), scan=raw)
    examples, _ = written(rows.select("*", fold_of("post_ref").alias("fold"), settings.terms("text").alias("terms")),
                          "folds")
    counts, _ = written(count_examples(examples, settings, by=["fold"]), "fold-counts")
    folds = sorted(r["fold"] for r in counts.select("fold").distinct().collect())
    if len(folds) < 2:
        return None
    scored = []
    for fold in folds:
        others, _ = written(add_counts(counts.where(F.col("fold") != fold)), "model-fit")
        scored.append(model_of(others, settings).predict(examples.where(F.col("fold") == fold), terms_col="terms"))
    return written(reduce(DataFrame.union, scored).drop("terms"), "out-of-fold")[0]


SUSPECTS_SCHEMA = "post_ref string, text string, label double, suggested double, confidence double"


def label_audit_job(spark: SparkSession, folder: str, quarantine: str | None = None, model_path: str | None = None,
                    report_path: str | None = None) -> DataFrame:
    """Set aside training posts whose wording contradicts their label, and refit without them.

    The suspects go to the folder ``quarantine`` and the new model to
    ``model_path``. The report has the hold-out accuracy of the models fitted on
    all rows and on the rest.
    """
    inputs = Inputs(spark, folder)
    root = run_dir(spark, "label_audit")
    scored = out_of_fold(inputs)
    if scored is None:
        return spark.createDataFrame([], SUSPECTS_SCHEMA)
    quarantine = quarantine or f"{root}/quarantine"
    suspects = lab.suspect_labels(scored)
    suspects.select("post_ref", "text", "label", "suggested", "confidence").write.parquet(quarantine)
    found = spark.read.schema(SUSPECTS_SCHEMA).parquet(quarantine)
    # Equal rows with equal labels are suspects together.
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("post_ref", "text", "label")]
    rest = scored.alias("a").join(found.alias("b"), reduce(Column.__and__, same), "left_anti")
    settings, holdout = inputs.settings(), inputs.accepted("holdout_posts").select("label", "text")
    models = {"all rows": fit_on(scored, settings), "without suspects": fit_on(rest, settings)}
    models["without suspects"].save(model_path or f"{root}/model")
    report = [(name, *ev.accuracy(model.predict(holdout)).first()) for name, model in models.items()]
    (spark.createDataFrame(report, "fitted_on string, test_rows long, correct long, accuracy double").coalesce(1)
     .write.parquet(report_path or f"{root}/report"))
    return found


#: The name under which a post's wording votes on its class.
WORDING = "(wording)"


def true_post_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely true class of each labelled post, one row per post reference.

    A post's labels are votes of the search that it was found with, whose labels
    may be more or less reliable. Its wording votes too, by a model that did not
    see the post. ``labels`` counts the given labels, and ``disputed`` tells
    whether they contradict each other. Rows without a reference are left out.
    """
    scored = out_of_fold(Inputs(spark, folder))
    scored = scored.where(F.col("post_ref").isNotNull()) if scored else None
    if scored is None:
        return spark.createDataFrame([], "post_ref string, label double, confidence double, labels long, disputed boolean")
    given = scored.select(F.col("post_ref").alias("item"), F.coalesce("query", F.lit("NO_QUERY")).alias("labeller"), "label")
    worded = scored.select(F.col("post_ref").alias("item"), F.lit(WORDING).alias("labeller"),
                           F.col("prediction").alias("label")).distinct()
    totals = given.groupBy("item").agg(F.count("*").alias("labels"), (F.min("label") != F.max("label")).alias("disputed"))
    return (lab.true_labels(given.union(worded)).drop("votes").join(totals, "item")
            .select(F.col("item").alias("post_ref"), "label", "confidence", "labels", "disputed"))
