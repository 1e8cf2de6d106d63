"""End-to-end batch jobs: training, single-author scoring and its stored-posts sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.functions.records import PROBABILITY_COLUMNS
from sentivane.functions.text import normalize_text
from sentivane.operators import evaluation as ev
from sentivane.operators.bayes import (
    NaiveBayesModel,
    add_counts,
    count_examples,
    count_weighted_examples,
    model_of,
)
from sentivane.operators.features import term_buckets
from sentivane.operators.filters import author_capture, language_filter, nonempty_filter
from sentivane.plans.common import Inputs, busiest_author_window
from sentivane.plans.model import retrain_if_below
from sentivane.session import run_dir, written
from sentivane.sources.labelled import labelled_rejects
from sentivane.sources.sinks import append_scored_posts
from sentivane.sources.stored import read_stored_posts

#: Hold-out accuracy (percent) below which the model is refitted once.
RETRAIN_THRESHOLD = 80.0


def train_job(spark: SparkSession, folder: str, threshold: float = RETRAIN_THRESHOLD,
              model_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Train, evaluate, retrain once if needed, save the model and quarantine rejects.

    Returns one row: accepted training and test rows, rejected rows, the
    hold-out accuracy, the retrain flag and the final model's accuracy.
    """
    inputs = Inputs(spark, folder)
    root = run_dir(spark, "train_job")
    model_path = model_path or f"{root}/model"
    rejects_path = rejects_path or f"{root}/rejects"
    rejects = (labelled_rejects(inputs.labelled("train_posts"), "train")
               .unionByName(labelled_rejects(inputs.labelled("holdout_posts"), "holdout")))
    rejects.write.parquet(rejects_path)
    gate = retrain_if_below(inputs, threshold)
    gate.model.save(model_path)
    rejected = spark.read.parquet(rejects_path).count()
    row = (gate.train_rows, gate.test_rows, rejected, gate.holdout_accuracy, gate.retrained,
           gate.final_accuracy)
    return spark.createDataFrame(
        [row], "train_rows bigint, test_rows bigint, rejected_rows bigint, "
               "holdout_accuracy double, retrained boolean, final_accuracy double")


def semi_supervised_retrain(spark: SparkSession, folder: str, rounds: int = 5, lang: str = "en",
                            model_path: str | None = None) -> DataFrame:
    """Improve the classifier with the feed's unlabelled posts, and save it.

    Each round scores every distinct post text with the model of the round
    before, and refits on the labelled posts plus these texts, which count in
    each class by their probability. Labelled posts are counted once, and terms
    are extracted once. Returns each round's posts per class and its accuracy
    on the hold-out posts, which are never fitted on.
    """
    inputs = Inputs(spark, folder)
    settings = inputs.settings()
    buckets = F.coalesce(term_buckets(settings.terms("text"), settings.num_buckets),
                         F.array().cast("array<int>")).alias("buckets")
    train = inputs.accepted("train_posts").select("label", settings.terms("text").alias("terms"))
    labelled, _ = written(count_examples(train, settings), "labelled-counts")
    holdout, _ = written(inputs.accepted("holdout_posts").select("label", buckets), "holdout-terms")
    texts = nonempty_filter(language_filter(inputs.feed, lang).select(normalize_text("text").alias("text"))).distinct()
    unlabelled, _ = written(texts.select(buckets), "unlabelled-terms")
    model, report = model_of(labelled, settings), []
    for number in range(rounds + 1):
        if number:
            added = count_weighted_examples(model.predict(unlabelled, buckets_col="buckets"), model.scorer().labels)
            model = model_of(written(add_counts(labelled.unionByName(added)), "model-fit")[0], settings)
        sizes = {r["label"]: float(r["n_docs"]) for r in model.classes.collect()}
        result = ev.accuracy(model.predict(holdout, buckets_col="buckets")).first()
        report.append((number, *[sizes.get(label, 0.0) for label in PROBABILITY_COLUMNS], result["accuracy"]))
    model.save(model_path or f"{run_dir(spark, 'semi_supervised')}/model")
    return spark.createDataFrame(
        report, "round int, n_negative double, n_positive double, n_neutral double, accuracy double")


def author_scoring_job(spark: SparkSession, folder: str, user_id: int | None = None,
                       start: dt.datetime | None = None, duration: dt.timedelta | None = None,
                       model_path: str | None = None, stored_path: str | None = None,
                       report_path: str | None = None, threshold: float = RETRAIN_THRESHOLD
                       ) -> DataFrame:
    """Score one author's posts in a window with the saved model and store them.

    Without a saved model the training job's model is fitted and saved first.
    The scored rows are persisted once, appended as ``(label, text)`` to the
    stored-posts folder and written as a prediction report.
    """
    inputs = Inputs(spark, folder)
    root = run_dir(spark, "author_scoring")
    if model_path is None:
        model_path = f"{root}/model"
        retrain_if_below(inputs, threshold).model.save(model_path)
    model = NaiveBayesModel.load(spark, model_path)
    posts = inputs.feed
    if user_id is None or start is None or duration is None:
        author, first, span = busiest_author_window(posts)
        user_id = author if user_id is None else user_id
        start = first if start is None else start
        duration = span if duration is None else duration
    captured = nonempty_filter(author_capture(posts, [user_id], start, duration))
    scored = model.predict(captured.select("post_id", "text"), text_col="text")
    result_path = f"{root}/scored"
    scored.write.parquet(result_path)
    result = spark.read.parquet(result_path)
    append_scored_posts(result.select(F.col("prediction").alias("label"), "text"),
                        stored_path or f"{root}/stored")
    ev.prediction_report(result).write.parquet(report_path or f"{root}/report")
    return result.select("post_id", "text", F.col("prediction").alias("label"),
                         "p_negative", "p_positive", "p_neutral")


def scored_batch_sink(spark: SparkSession, folder: str, stored_path: str | None = None) -> DataFrame:
    """Run the author job into a stored-posts folder and read that folder back."""
    target = stored_path or run_dir(spark, "author_stored")
    author_scoring_job(spark, folder, stored_path=target)
    return read_stored_posts(spark, [target])
