"""Streaming jobs over the post feed, run to the end of the available input.

Each function starts a checkpointed streaming query over the feed, lets it
process everything available, stops it and returns the written output as a
batch DataFrame. The checkpoint and output folders live under the session's
shared checkpoint folder unless given; re-running a query with the same
folders resumes from its checkpoint and adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivane.functions.text import java_trim, keyword_words
from sentivane.operators.evaluation import prediction_report
from sentivane.plans.common import Inputs, saved_model, trained_model
from sentivane.session import run_dir
from sentivane.sources.tables import POST_SCHEMA, STORED_SCHEMA
from sentivane.streaming import jobs as sj
from sentivane.streaming import watch
from sentivane.streaming.feed import (
    batch_writer,
    feed_location,
    first_only_writer,
    post_stream,
    read_batches,
    run_first_trigger,
    run_to_end,
)


def _feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
          with_position: bool = False) -> DataFrame:
    watched, name = feed_location(Inputs(spark, folder).path("post_feed"))
    return post_stream(spark, watched, name, max_files_per_trigger, with_position)


def _folders(spark: SparkSession, name: str, base: str | None) -> tuple[str, str]:
    root = (base or run_dir(spark, name)).rstrip("/")
    return f"{root}/output", f"{root}/checkpoint"


def post_stream_source(spark: SparkSession, folder: str, base: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every feed row exactly once, as delivered by the stream."""
    out, checkpoint = _folders(spark, "post_stream", base)
    stream = _feed(spark, folder, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(batch_writer(out))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    return read_batches(spark, out, POST_SCHEMA)


def stream_featurize(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Bucket counts of every streamed row with non-empty text.

    ``seq`` numbers all rows of the feed from 0, file after file in the order of names.
    """
    inputs = Inputs(spark, folder)
    out, checkpoint = _folders(spark, "stream_features", base)
    settings = inputs.settings()
    stream = _feed(spark, folder, with_position=True)
    terms = sj.stream_terms(stream, settings)
    query = (terms.writeStream
             .foreachBatch(batch_writer(out, lambda batch: sj.featurize_batch(batch, settings)))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    sizes = spark.read.parquet(inputs.path("post_feed")).groupBy(
        F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    before = sizes.select("file", (F.sum("rows").over(Window.orderBy("file")) - F.col("rows")).alias("before"))
    numbered = read_batches(spark, out, FEATURE_SCHEMA).join(before, "file")
    return numbered.withColumn("seq", F.col("seq") + F.col("before")).drop("file", "before")


FEATURE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("tf", T.LongType()),
])


def stream_predict(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Prediction and probabilities of every streamed row with non-empty text."""
    inputs = Inputs(spark, folder)
    out, checkpoint = _folders(spark, "stream_predictions", base)
    stream = _feed(spark, folder)
    scored = sj.predict_stream(stream, trained_model(inputs), keep=("post_id", "text", "created_at"))
    rows = scored.drop("text")
    query = (rows.writeStream.foreachBatch(batch_writer(out))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    return read_batches(spark, out, rows.schema)


def stream_batch_report(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The union of the per-batch prediction reports of the scored stream."""
    inputs = Inputs(spark, folder)
    out, checkpoint = _folders(spark, "stream_reports", base)
    stream = _feed(spark, folder)
    scored = sj.predict_stream(stream, trained_model(inputs), keep=("post_id", "text"))
    query = (scored.writeStream.foreachBatch(batch_writer(out, prediction_report))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    return read_batches(spark, out)


def stream_dedup_posts(spark: SparkSession, folder: str, base: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The first delivery of every post id, from the stream."""
    out, checkpoint = _folders(spark, "stream_dedup", base)
    columns = ["post_id", "user_id", "created_at", "received_at", "lang", "text"]
    stream = _feed(spark, folder, max_files_per_trigger, with_position=True)
    query = (stream.select(*columns, "file_time", "file", "seq").writeStream
             .foreachBatch(first_only_writer(out, ["post_id"]))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    return read_batches(spark, out, stream.select(*columns).schema)


def stream_keyword_counts(spark: SparkSession, folder: str, base: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct posts per tracked keyword, counted by the stream; unmatched keywords give 0."""
    inputs = Inputs(spark, folder)
    out, checkpoint = _folders(spark, "stream_keywords", base)
    stream = _feed(spark, folder, max_files_per_trigger, with_position=True)
    query = (sj.keyword_posts(stream, inputs.keywords).writeStream
             .foreachBatch(first_only_writer(out, ["keyword", "post_id"]))
             .option("checkpointLocation", checkpoint).start())
    run_to_end(query)
    names = inputs.table("tracked_keywords").select(
        F.array_join(keyword_words(java_trim("keyword")), " ").alias("keyword")).where(
        F.col("keyword") != "").distinct()
    schema = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("keyword", T.StringType())])
    counted = read_batches(spark, out, schema).groupBy("keyword").agg(F.count("*").alias("posts"))
    return (names.join(counted, "keyword", "left")
            .select("keyword", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def start_live_scoring(spark: SparkSession, folder: str, base: str, trigger: str = sj.LIVE_TRIGGER,
                       model_path: str | None = None, lang: str = "en",
                       max_files_per_trigger: int | None = None):
    """Start the live job: keyword posts in one language, scored in micro-batches every 30 seconds.

    Runs until stopped. With ``model_path`` the saved model there scores all
    posts, also after a restart; without it a model is fitted at the start.
    ``max_files_per_trigger`` bounds a batch when there is a backlog. Stored
    records go to ``base/stored``, per-batch reports to ``base/reports`` and
    progress to ``base/checkpoint``.
    """
    inputs = Inputs(spark, folder)
    root = base.rstrip("/")
    stream = _feed(spark, folder, max_files_per_trigger)
    scored = sj.live_scoring(stream, trained_model(inputs, model_path=model_path), inputs.keywords, lang)
    return sj.start_scored_sink(scored, f"{root}/stored", f"{root}/reports",
                                f"{root}/checkpoint", trigger=trigger)


def live_scoring_job(spark: SparkSession, folder: str, base: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Score the feed available now with the live job and return the stored records.

    The first trigger takes the whole feed; the job stops when it is done.
    Re-running with the same ``base`` resumes from the checkpoint and adds no
    row twice.
    """
    root = (base or run_dir(spark, "live_scoring")).rstrip("/")
    run_first_trigger(start_live_scoring(spark, folder, root, model_path=model_path))
    return read_batches(spark, f"{root}/stored", STORED_SCHEMA)


def scored_stream_sink(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The stored records written by the live job's stream sink."""
    return live_scoring_job(spark, folder, base)


def start_backlash_alerts(spark: SparkSession, folder: str, base: str, model_path: str, lang: str = "en",
                          max_files_per_trigger: int = 1000, **trigger):
    """Start watching the feed for hours in which a keyword draws unusually many negative posts.

    After each micro-batch, every 30 seconds unless ``trigger`` says otherwise, the newest version of
    ``base/alerts`` is up to date. The saved model scores all posts, also after a restart.
    """
    inputs = Inputs(spark, folder)
    mentions = watch.keyword_mentions(_feed(spark, folder, max_files_per_trigger),
                                      saved_model(inputs, model_path), inputs.keywords, lang)
    return (mentions.writeStream.outputMode("append").foreachBatch(watch.alert_writer(base))
            .option("checkpointLocation", f"{base.rstrip('/')}/checkpoint")
            .trigger(**(trigger or {"processingTime": sj.LIVE_TRIGGER})).start())


def live_backlash_alerts(spark: SparkSession, folder: str, base: str | None = None,
                         model_path: str | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Hourly alerts over the feed available now.

    The live job takes its first batch; what exceeds the bound on files is
    worked off right after it from the same checkpoint. Without a saved model
    one is trained and saved first.
    """
    base = base or run_dir(spark, "backlash")
    if model_path is None:
        model_path = run_dir(spark, "model")
        trained_model(Inputs(spark, folder)).save(model_path)
    run_first_trigger(start_backlash_alerts(spark, folder, base, model_path,
                                            max_files_per_trigger=max_files_per_trigger))
    start_backlash_alerts(spark, folder, base, model_path, max_files_per_trigger=max_files_per_trigger,
                          availableNow=True).awaitTermination()
    return watch.latest_version(spark, f"{base}/alerts", ALERT_SCHEMA)


ALERT_SCHEMA = "keyword string, hour timestamp, posts long, negative long, expected double, alert boolean"


def _scored_events(spark: SparkSession, folder: str, name: str, base: str | None, model_path: str | None,
                   max_files_per_trigger: int | None, days: int | None = None) -> DataFrame:
    """Score the feed available now and return the rows that this and earlier runs filed by day."""
    out, checkpoint = _folders(spark, name, base)
    scored = watch.scored_posts(_feed(spark, folder, max_files_per_trigger),
                                saved_model(Inputs(spark, folder), model_path))
    run_to_end(scored.writeStream.foreachBatch(watch.day_writer(out, days))
               .option("checkpointLocation", checkpoint).start())
    return read_batches(spark, out, T.StructType.fromDDL(watch.EVENTS_SCHEMA))


def stream_author_sessions(spark: SparkSession, folder: str, base: str | None = None, model_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each author's sittings in the streamed feed, with their negative posts."""
    return watch.author_sessions(
        _scored_events(spark, folder, "author_sessions", base, model_path, max_files_per_trigger))


def stream_author_mood(spark: SparkSession, folder: str, base: str | None = None, model_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Classes of each author's posts of the last seven days in the streamed feed."""
    return watch.author_moods(
        _scored_events(spark, folder, "author_mood", base, model_path, max_files_per_trigger, days=7))
