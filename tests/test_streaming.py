"""Streaming equals batch under any batch boundaries, and restarts add no rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentivane.operators.bayes import NaiveBayesModel
from sentivane.operators.filters import keyword_filter, language_filter, nonempty_filter
from sentivane.plans import streams
from sentivane.plans.common import Inputs, trained_model
from sentivane.session import run_dir
from sentivane.sources.tables import POST_SCHEMA
from sentivane.streaming import jobs as sj
from sentivane.streaming.feed import batch_writer, post_stream, read_batches, run_to_end

TABLES = ["train_posts", "holdout_posts", "stored_posts", "stop_words", "tracked_keywords",
          "lemma_lexicon"]


@pytest.fixture(scope="module")
def split_folder(spark, sf0001):
    """A copy of the small tables whose feed is several files in arrival order."""
    folder = tempfile.mkdtemp(prefix="split-feed-")
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    feed = spark.read.parquet(os.path.join(sf0001, "post_feed.parquet"))
    (feed.orderBy("received_at").coalesce(1).write.option("maxRecordsPerFile", 250)
     .parquet(os.path.join(folder, "post_feed.parquet")))
    return folder


def bag(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_feed_is_split_into_several_files(split_folder):
    files = [f for f in os.listdir(os.path.join(split_folder, "post_feed.parquet"))
             if f.endswith(".parquet")]
    assert len(files) >= 4


def test_stream_predictions_equal_batch(spark, split_folder):
    inputs = Inputs(spark, split_folder)
    model = trained_model(inputs)
    out = run_dir(spark, "test-stream-predict")
    stream = post_stream(spark, inputs.path("post_feed"), max_files_per_trigger=1)
    scored = sj.predict_stream(stream, model, keep=("post_id", "text", "created_at"))
    query = (scored.writeStream.foreachBatch(batch_writer(f"{out}/rows"))
             .option("checkpointLocation", f"{out}/checkpoint").start())
    run_to_end(query)
    streamed = read_batches(spark, f"{out}/rows")
    batch = model.predict(nonempty_filter(inputs.posts).select("post_id", "text", "created_at"))
    assert spark.read.parquet(f"{out}/rows").select("batch_id").distinct().count() >= 4
    assert bag(streamed) == bag(batch)


def test_live_job_equals_batch_filtering(spark, split_folder):
    inputs = Inputs(spark, split_folder)
    got = streams.live_scoring_job(spark, split_folder)
    model = trained_model(inputs)
    kept = keyword_filter(nonempty_filter(language_filter(inputs.posts)), inputs.keywords)
    scored = model.predict(kept.select("text", "created_at", "latitude", "longitude"))
    expected = sj.stored_record(scored)
    assert bag(got) == bag(expected)


def test_restart_from_checkpoint_adds_no_row(spark, sf0001):
    source = tempfile.mkdtemp(prefix="restart-")
    feed = os.path.join(source, "post_feed.parquet")
    posts = spark.read.parquet(os.path.join(sf0001, "post_feed.parquet")).orderBy("received_at")
    first, second = posts.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(os.path.join(feed, "a"))
    base = run_dir(spark, "test-restart")
    watched = os.path.join(feed, "a")
    out = f"{base}/restart"
    for _ in range(2):
        query = (post_stream(spark, watched).writeStream.foreachBatch(batch_writer(f"{out}/rows"))
                 .option("checkpointLocation", f"{out}/checkpoint").start())
        run_to_end(query)
    assert bag(read_batches(spark, f"{out}/rows")) == bag(first)
    second.coalesce(1).write.mode("append").parquet(watched)
    query = (post_stream(spark, watched).writeStream.foreachBatch(batch_writer(f"{out}/rows"))
             .option("checkpointLocation", f"{out}/checkpoint").start())
    run_to_end(query)
    assert bag(read_batches(spark, f"{out}/rows")) == bag(first.unionByName(second))


def test_stream_dedup_keeps_first_row_in_file_order_however_late(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def post(post_id, hour, text):
        at = start + dt.timedelta(hours=hour)
        return (post_id, 1, at, at, "en", text, None, None)

    deliveries = [[post(1, 50, "b"), post(1, 49, "a"), post(2, 90, "c")],
                  [post(3, 1, "late by days"), post(1, 51, "again")],
                  [post(3, 2, "again"), post(4, 0, "first of all"), post(2, 91, "again")]]
    feed, base = tmp_path / "post_feed.parquet", str(tmp_path / "out")
    for rows in deliveries:  # each delivery is a run of its own on the same checkpoint
        (spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(str(feed)))
        got = streams.stream_dedup_posts(spark, str(tmp_path), base=base)
    want = {1: "b", 2: "c", 3: "late by days", 4: "first of all"}
    assert sorted((r.post_id, r.text) for r in got.collect()) == sorted(want.items())


def test_restarted_live_job_scores_with_the_saved_model(spark, split_folder, tmp_path):
    inputs = Inputs(spark, split_folder)
    model = trained_model(inputs)
    turned = NaiveBayesModel(model.classes.withColumn("label", 2.0 - F.col("label")),
                             model.counts.withColumn("label", 2.0 - F.col("label")), model.settings)
    turned.save(str(tmp_path / "model"))
    own = streams.live_scoring_job(spark, split_folder).groupBy("label").count().collect()
    saved = streams.live_scoring_job(spark, split_folder, model_path=str(tmp_path / "model"))
    saved = {r["label"]: r["count"] for r in saved.groupBy("label").count().collect()}
    assert {2.0 - r["label"]: r["count"] for r in own} == saved


def test_stream_keyword_counts_equal_batch_distinct_counts(spark, split_folder):
    inputs = Inputs(spark, split_folder)
    got = {r["keyword"]: r["posts"] for r in streams.stream_keyword_counts(spark, split_folder)
           .collect()}
    expected = {}
    for words in inputs.keywords:
        kept = keyword_filter(inputs.posts, [words])
        expected[" ".join(words)] = kept.select("post_id").distinct().count()
    assert got == expected


def test_stream_features_count_terms_per_row(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    got = streams.stream_featurize(spark, sf0001)
    settings = inputs.settings()
    seq_rows = got.groupBy("seq").agg(F.sum(F.coalesce("tf", F.lit(0))).alias("n")).collect()
    posts = nonempty_filter(inputs.posts).select(F.size(settings.terms("text")).alias("n"))
    assert sum(r["n"] for r in seq_rows) == posts.agg(F.sum("n")).first()[0]
    assert len(seq_rows) == posts.count()


def test_stream_features_number_rows_across_files(spark, split_folder):
    got = {r.seq: r.post_id for r in streams.stream_featurize(spark, split_folder).select("seq", "post_id").collect()}
    feed = os.path.join(split_folder, "post_feed.parquet")
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    posts = [r for f in files for r in spark.read.parquet(os.path.join(feed, f)).select("post_id", "text").collect()]
    assert got == {i: r.post_id for i, r in enumerate(posts) if r.text}


def test_live_job_rerun_with_same_checkpoint_adds_no_row(spark, split_folder):
    base = run_dir(spark, "test-live-rerun")
    first = bag(streams.live_scoring_job(spark, split_folder, base=base))
    again = bag(streams.live_scoring_job(spark, split_folder, base=base))
    assert first == again and sum(first.values()) > 0


def test_replayed_batch_overwrites_its_output(spark):
    out = run_dir(spark, "test-replay")
    write = batch_writer(out)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, text string")
    write(rows, 0)
    write(rows, 0)
    write(rows.limit(1), 1)
    assert bag(read_batches(spark, out)) == Counter({(1, "a"): 2, (2, "b"): 1})
