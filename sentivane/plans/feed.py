"""Filters and reports over the post feed, and whole-feed batch scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sentivane.operators import feed as fd
from sentivane.operators import filters as fl
from sentivane.plans.common import Inputs, busiest_author_window, trained_model
from sentivane.session import run_dir
from sentivane.sources.stored import read_stored_posts


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts mentioning any tracked keyword as whole words."""
    inputs = Inputs(spark, folder)
    kept = fl.keyword_filter(inputs.posts, inputs.keywords)
    return kept.select("post_id", "user_id", "created_at", "lang", "text")


def language_filter(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Posts tagged with language ``lang``."""
    return fl.language_filter(Inputs(spark, folder).feed, lang).select("post_id", "lang", "text")


def author_capture(spark: SparkSession, folder: str, user_ids=None,
                   start: dt.datetime | None = None,
                   duration: dt.timedelta | None = None) -> DataFrame:
    """The posts around some authors in a window: their own, and answers to and reposts of them.

    By default the busiest author's first week.
    """
    inputs = Inputs(spark, folder)
    posts = inputs.feed
    if user_ids is None or start is None or duration is None:
        author, first, span = busiest_author_window(posts)
        user_ids = [author] if user_ids is None else user_ids
        start = first if start is None else start
        duration = span if duration is None else duration
    kept = fl.author_capture(posts, user_ids, start, duration, inputs.table("post_links"))
    return kept.select("post_id", "user_id", "created_at", "text")


def nonempty_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text is neither null nor empty."""
    return fl.nonempty_filter(Inputs(spark, folder).feed).select("post_id", "text")


def post_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring fields of every post."""
    return fl.post_projection(Inputs(spark, folder).feed)


def scored_post_record(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's creation time and location in stored-record form."""
    return fl.scored_post_record(Inputs(spark, folder).feed, keep=["post_id"])


def late_arrivals(spark: SparkSession, folder: str,
                  lateness: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per creation day: deliveries, late deliveries and the largest delay."""
    return fd.late_arrivals(Inputs(spark, folder).feed, lateness)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Posts delivered more than once."""
    return fd.duplicate_deliveries(Inputs(spark, folder).feed)


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts, authors and empty posts per language tag."""
    return fd.language_mix(Inputs(spark, folder).feed)


def approx_daily_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors of keyword posts per day."""
    inputs = Inputs(spark, folder)
    return fd.approx_daily_authors(fl.keyword_filter(inputs.posts, inputs.keywords))


def score_feed_batch(spark: SparkSession, folder: str, output: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Score every distinct post once, write it by creation date and read it back."""
    inputs = Inputs(spark, folder)
    scored = fd.score_feed(inputs.feed, trained_model(inputs, model_path=model_path))
    target = output or run_dir(spark, "scored_feed")
    fd.write_scored_feed(scored, target)
    return spark.read.parquet(target).drop("created_date")


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the winning probability per predicted class."""
    inputs = Inputs(spark, folder)
    return fd.confidence_quantiles(fd.score_feed(inputs.feed, trained_model(inputs)))


def rescore_stored_drift(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Stored labels against the current model's predictions."""
    inputs = Inputs(spark, folder)
    return fd.rescore_drift(inputs.stored, trained_model(inputs, model_path=model_path))


def scored_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label and text of stored posts of either layout, read by column name."""
    return read_stored_posts(spark, [Inputs(spark, folder).path("stored_posts")])



# Reference SQL (DuckDB) stating the same results over the tables as views.

KEYWORD_FILTER_SQL = r"""
WITH kw AS (
  SELECT DISTINCT regexp_extract_all(lower(regexp_replace(keyword,
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '[\p{L}\p{Nd}]+') AS words
  FROM tracked_keywords),
posts AS (
  SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS pw FROM post_feed)
SELECT post_id, user_id, created_at, lang, text FROM posts
WHERE text IS NOT NULL
  AND EXISTS (SELECT 1 FROM kw WHERE len(kw.words) > 0 AND list_has_all(posts.pw, kw.words))
"""

LANGUAGE_FILTER_SQL = r"""
SELECT post_id, lang, text FROM post_feed WHERE lang = 'en'
"""

NONEMPTY_FILTER_SQL = r"""
SELECT post_id, text FROM post_feed WHERE text IS NOT NULL AND text <> ''
"""

POST_PROJECTION_SQL = r"""
SELECT post_id, text, created_at, latitude, longitude FROM post_feed
"""

AUTHOR_CAPTURE_SQL = r"""
WITH busiest AS (SELECT user_id FROM post_feed GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1),
own AS (SELECT post_id FROM post_feed WHERE user_id IN (FROM busiest)),
answers AS (SELECT post_id FROM post_links
            WHERE target_user_id IN (FROM busiest) OR target_post_id IN (FROM own)),
start AS (SELECT min(created_at) AS t0 FROM post_feed)
SELECT post_id, user_id, created_at, text FROM post_feed, start
WHERE created_at >= t0 AND created_at < t0 + INTERVAL 7 DAY
  AND (user_id IN (FROM busiest) OR post_id IN (FROM answers))
"""

LATE_ARRIVALS_SQL = r"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 600000000) AS late,
       max((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS max_delay_s
FROM post_feed GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = r"""
SELECT post_id, count(*) AS deliveries,
       count(*) - count(DISTINCT (user_id, created_at, received_at, lang, text, latitude, longitude))
         AS exact_copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM post_feed GROUP BY post_id HAVING count(*) > 1
"""

LANGUAGE_MIX_SQL = r"""
SELECT lang, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors,
       count(DISTINCT CASE WHEN text IS NULL
             OR regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = ''
             THEN post_id END) AS empty
FROM post_feed GROUP BY lang
"""

SCORED_PARQUET_SCAN_SQL = r"""
SELECT label, text FROM stored_posts
"""


def keyword_class_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked keyword and day, the feed's distinct posts by predicted class."""
    inputs = Inputs(spark, folder)
    return fd.keyword_class_daily(inputs.feed, trained_model(inputs), inputs.keywords)


def stored_label_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of each label among stored stream posts (model drift watch)."""
    return fd.stored_label_daily(Inputs(spark, folder).stored)
