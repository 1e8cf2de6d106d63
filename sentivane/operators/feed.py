"""Health and volume reports over the incoming post feed.

Each report is one or two aggregations keyed by day, language or post. Keys
with a hot value (the ``en`` tag, the promotional author's days) aggregate
partially on the map side, and distinct counts are rewritten by Spark into
a two-level aggregation keyed by the distinct column, so no single task
receives a whole hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentivane.functions.records import utc_date
from sentivane.functions.text import java_trim, keyword_hits
from sentivane.operators.bayes import NaiveBayesModel
from sentivane.operators.filters import nonempty_filter

POST_COLUMNS = ["post_id", "user_id", "created_at", "received_at", "lang", "text",
                "latitude", "longitude"]


def _delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6


def late_arrivals(posts: DataFrame, lateness: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per UTC creation day: deliveries, late deliveries and the largest delay in seconds."""
    limit = lateness.total_seconds()
    return (posts.select(utc_date("created_at").alias("day"), _delay_seconds().alias("delay"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("delay") > limit).alias("late"),
                                F.max("delay").alias("max_delay_s")))


def duplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Posts delivered more than once: deliveries, exact copies and the arrival spread."""
    cols = [c for c in POST_COLUMNS if c in posts.columns]
    per_post = posts.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*cols)).alias("_distinct_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return (per_post.where(F.col("deliveries") > 1)
            .select("post_id", "deliveries",
                    (F.col("deliveries") - F.col("_distinct_rows")).alias("exact_copies"),
                    "first_received", "last_received"))


def language_mix(posts: DataFrame) -> DataFrame:
    """Per language tag (null is its own group): distinct posts, authors and empty posts."""
    empty = F.col("text").isNull() | (java_trim("text") == "")
    return posts.groupBy("lang").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.count_distinct(F.when(empty, F.col("post_id"))).alias("empty"))


def approx_daily_authors(posts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct authors per UTC creation day.

    One HyperLogLog sketch of ``2**precision`` registers per day, in one pass;
    small sketches hold their values as they are, so small days are exact.
    """
    daily = posts.select(utc_date("created_at").alias("day"), "user_id")
    return daily.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).alias("authors"))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post id: its earliest delivery (ties broken by the other columns).

    One shuffle by post id and a sort within each partition; a post has only
    a handful of deliveries, so no window partition is large.
    """
    cols = [c for c in POST_COLUMNS if c in posts.columns and c not in ("post_id", "received_at")]
    order = Window.partitionBy("post_id").orderBy(
        F.col("received_at").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in cols])
    ranked = posts.withColumn("_n", F.row_number().over(order))
    return ranked.where(F.col("_n") == 1).drop("_n")


def score_feed(posts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Each distinct post with non-empty text, from its first delivery that has text, scored."""
    firsts = first_deliveries(nonempty_filter(posts.select("post_id", "user_id", "created_at",
                                                           "received_at", "lang", "text")))
    scored = model.predict(firsts, text_col="text")
    return scored.select("post_id", "user_id", "created_at", "lang", "prediction",
                         "p_negative", "p_positive", "p_neutral")


def write_scored_feed(scored: DataFrame, path: str) -> None:
    """Write scored posts partitioned by UTC creation date, replacing only rewritten dates.

    Rows are gathered by date first, so a date has few files; Spark splits large dates.
    """
    (scored.withColumn("created_date", utc_date("created_at"))
     .hint("rebalance", "created_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_date").parquet(path))


def confidence_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the winning-class probability per predicted class."""
    confidence = (F.when(F.col("prediction") == 0.0, F.col("p_negative"))
                  .when(F.col("prediction") == 1.0, F.col("p_positive"))
                  .when(F.col("prediction") == 2.0, F.col("p_neutral")))
    q = F.percentile_approx(confidence, [0.25, 0.5, 0.75], accuracy)
    return (scored.groupBy("prediction").agg(q.alias("_q"))
            .select("prediction", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def rescore_drift(stored: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Stored labels against the current model's predictions for the same texts."""
    scored = model.predict(nonempty_filter(stored.select("label", "text")), text_col="text")
    return (scored.groupBy(F.col("label").alias("stored_label"),
                           F.col("prediction").alias("new_label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def keyword_class_daily(posts: DataFrame, model: NaiveBayesModel,
                            keywords) -> DataFrame:
    """Per tracked keyword and UTC creation day: predictions of its distinct posts by class.

    Each post is scored once (its first delivery with text); a post naming two keywords
    counts for both. The grouping key is small (keywords x days) and hot
    keywords aggregate partially on the map side.
    """
    firsts = first_deliveries(nonempty_filter(posts.select("post_id", "received_at",
                                                           "created_at", "text")))
    scored = model.predict(firsts.select("post_id", "created_at", "text"), text_col="text")
    hits = (scored.select(utc_date("created_at").alias("day"), "prediction",
                          F.explode_outer(keyword_hits(F.col("text"), keywords)).alias("keyword"))
            .where(F.col("keyword").isNotNull()))
    return hits.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("prediction") == 0.0).alias("negative"),
        F.count_if(F.col("prediction") == 1.0).alias("positive"),
        F.count_if(F.col("prediction") == 2.0).alias("neutral"))


def stored_label_daily(stored: DataFrame) -> DataFrame:
    """Per UTC day of stored stream posts: rows and the share of each stored label.

    Rows of the single-author layout carry no time and are left out.
    """
    dated = stored.where(F.col("dtm").isNotNull()).select(utc_date("dtm").alias("day"), "label")
    counted = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0.0).alias("_neg"),
        F.count_if(F.col("label") == 1.0).alias("_pos"),
        F.count_if(F.col("label") == 2.0).alias("_neu"))
    return counted.select("day", "rows",
                          (F.col("_neg") / F.col("rows")).alias("negative_share"),
                          (F.col("_pos") / F.col("rows")).alias("positive_share"),
                          (F.col("_neu") / F.col("rows")).alias("neutral_share"))
