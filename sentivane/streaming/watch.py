"""Watching the live feed: backlash alerts per keyword and hour, and the recent posts of each author.

Rows may be delivered more than once and days late. Alerts therefore count each
post through Spark's de-duplication state, and the counts of all hours, a small
table, are brought up to date after each micro-batch. Sittings and moods of
authors depend on rows in any order, so the stream only scores and files the
posts by day, and both are computed from these rows when they are asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivane.functions.records import utc_date
from sentivane.functions.text import keyword_hits
from sentivane.operators.bayes import NaiveBayesModel
from sentivane.operators.filters import language_filter, nonempty_filter
from sentivane.session import own_dir, remove_run_dir

HOUR_SECONDS = 3600

#: The name under which every kept row counts, so that the first hour of the feed is known.
ANY_POST = ""


def keyword_mentions(stream: DataFrame, model: NaiveBayesModel, keywords: Sequence[Sequence[str]],
                     lang: str = "en") -> DataFrame:
    """Each post that mentions a keyword once per keyword and hour, and once more if it is negative.

    ``kind`` is ``post`` or ``negative``. Spark's state remembers what was
    counted, for good: a repeated delivery may come at any time. The state is
    spread by post, so no keyword or hour is a hot one.
    """
    kept = nonempty_filter(language_filter(stream, lang)).select(
        "post_id", "text", F.floor(F.unix_seconds("created_at") / HOUR_SECONDS).alias("hour"),
        keyword_hits(F.col("text"), keywords).alias("hits"))
    # Posts without a keyword are not scored.
    scored = model.predict(kept.withColumn("text", F.when(F.size("hits") > 0, F.col("text"))))
    kinds = F.when(F.col("prediction") == 0, F.array(F.lit("post"), F.lit("negative"))).otherwise(F.array(F.lit("post")))
    named = scored.select("post_id", "hour", kinds.alias("kinds"),
                          F.explode(F.concat("hits", F.array(F.lit(ANY_POST)))).alias("keyword"))
    every = F.col("keyword") == ANY_POST
    return (named.select("hour", "keyword", F.when(~every, F.col("post_id")).alias("post_id"),
                         F.explode(F.when(every, F.array(F.lit("post"))).otherwise(F.col("kinds"))).alias("kind"))
            .dropDuplicates(["keyword", "hour", "post_id", "kind"]))


COUNTS_SCHEMA = "keyword string, hour long, posts long, negative long"


def add_mentions(counts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Hourly counts per keyword with those of further mentions added."""
    more = mentions.groupBy("keyword", "hour").agg(F.count_if(F.col("kind") == "post").alias("posts"),
                                                   F.count_if(F.col("kind") == "negative").alias("negative"))
    return counts.unionByName(more).groupBy("keyword", "hour").agg(F.sum("posts").alias("posts"),
                                                                   F.sum("negative").alias("negative"))


def backlash_alerts(counts: DataFrame, least: int = 5, times: float = 2.0) -> DataFrame:
    """Alerts from hourly counts: many negative posts, and more than ``times`` the usual number.

    ``expected`` is the mean number of negative posts at the same hour of the
    seven days before. It is null in the feed's first week, which raises no alert.
    """
    first = counts.agg(F.min("hour")).first()[0]
    day = F.floor(F.col("hour") / 24)
    week = Window.partitionBy("keyword", F.pmod("hour", F.lit(24))).orderBy(day).rangeBetween(-7, -1)
    mean = F.coalesce(F.sum("negative").over(week), F.lit(0)) / 7
    compared = (counts.where(F.col("keyword") != ANY_POST).withColumn("mean", mean)
                .withColumn("expected", F.when(F.col("hour") >= F.lit(first) + 7 * 24, F.col("mean"))))
    alert = (F.col("negative") >= least) & (F.col("negative") > times * F.col("expected"))
    return compared.select("keyword", F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour"), "posts",
                           "negative", "expected", F.coalesce(alert, F.lit(False)).alias("alert"))


def latest_version(spark: SparkSession, path: str, schema: str | T.StructType, before: int | None = None) -> DataFrame:
    """The newest version of a small table kept as ``path/version=N``, or an empty table."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        found = found.where(F.col("version") < before)
    newest = found.agg(F.max("version")).first()[0]
    return found.where(F.col("version") == F.lit(newest)).drop("version")


def alert_writer(base: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings hourly counts and alerts up to date.

    Batch N adds its mentions to the counts of the version before and writes
    both tables as version N. A replayed batch writes the same version again.
    Of the versions that this run wrote, the last two are kept.
    """
    base = base.rstrip("/")
    written: list[list[str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = add_mentions(latest_version(spark, f"{base}/counts", COUNTS_SCHEMA, before=batch_id), batch)
        folders = [own_dir(f"{base}/{table}/version={batch_id}") for table in ("counts", "alerts")]
        # Both are small once computed. Coalescing would also compute all their partitions in one task.
        counts.repartition(1).write.mode("overwrite").parquet(folders[0])
        backlash_alerts(spark.read.parquet(folders[0])).repartition(1).write.mode("overwrite").parquet(folders[1])
        written.append(folders)
        if len(written) > 2:
            for folder in written.pop(0):
                remove_run_dir(spark, folder)

    return write


EVENTS_SCHEMA = "user_id long, post_id long, created_at timestamp, label double, day date"


def scored_posts(stream: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Every streamed row with its class; rows without text have none."""
    text = F.when(F.col("text") != "", F.col("text"))
    scored = model.predict(stream.select("user_id", "post_id", "created_at", text.alias("text")))
    return scored.select("user_id", "post_id", "created_at", F.col("prediction").alias("label"),
                         utc_date("created_at").alias("day"))


def day_writer(path: str, days: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that files rows under ``path/day=D/batch_id=N``.

    A replayed batch replaces its own folders. With ``days``, the folders that
    this run wrote for days longer ago, before the latest day of all rows, are deleted.
    """
    base = path.rstrip("/")
    kept: dict[dt.date, set[str]] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            (batch.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch_id").parquet(base))
            found = [r["day"] for r in batch.select("day").distinct().collect()] if days is not None else []
        finally:
            batch.unpersist()
        for day in found:
            kept.setdefault(day, set()).add(own_dir(f"{base}/day={day}/batch_id={batch_id}"))
        for day in [d for d in kept if d < max(kept) - dt.timedelta(days=days or 0)]:
            for folder in kept.pop(day):
                remove_run_dir(spark, folder)

    return write


def author_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each author's sittings: runs of posts with at most ``gap`` from one to the next.

    Time is cut into cells as long as the gap. All posts of a cell belong to one
    sitting, so only the first and last times of an author's cells have to be put
    in order, even for an author who writes a large part of the feed.
    """
    length = gap // dt.timedelta(microseconds=1)
    rows = (events.select("user_id", "post_id", F.unix_micros("created_at").alias("at"), "label").distinct()
            .withColumn("cell", F.col("at") - F.pmod("at", F.lit(length))))
    cells = rows.groupBy("user_id", "cell").agg(F.min("at").alias("start"), F.max("at").alias("end"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > length, F.lit(True))
    placed = (cells.withColumn("begins", begins)
              .withColumn("session", F.max(F.when(F.col("begins"), F.col("start"))).over(in_order)))
    return (rows.join(placed.select("user_id", "cell", "session"), ["user_id", "cell"])
            .groupBy("user_id", "session").agg(
                F.max("at").alias("end"), F.count_distinct("post_id").alias("posts"),
                F.count_distinct(F.when(F.col("label") == 0, F.col("post_id"))).alias("negative"))
            .select("user_id", F.timestamp_micros("session").alias("started"), F.timestamp_micros("end").alias("ended"),
                    "posts", "negative"))


def author_moods(events: DataFrame, span: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Classes of each author's posts with text in the ``span`` before the latest post of all."""
    clock = events.agg(F.unix_micros(F.max("created_at"))).first()[0]
    after = F.timestamp_micros(F.lit(clock - span // dt.timedelta(microseconds=1) if clock is not None else None))
    recent = events.where((F.col("day") >= utc_date(after)) & (F.col("created_at") > after))

    def posts_of(label: float) -> Column:
        return F.count_distinct(F.when(F.col("label") == label, F.col("post_id")))

    return recent.where(F.col("label").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("post_id").alias("posts"), posts_of(0.0).alias("negative"), posts_of(1.0).alias("positive"),
        posts_of(2.0).alias("neutral"), F.max("created_at").alias("last_post"))
