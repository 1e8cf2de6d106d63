"""Row filters and projections over posts and counted phrases.

All of them are plain ``where``/``select`` expressions, so Catalyst pushes the
column comparisons (language, author, time) into the Parquet scan and prunes
unread columns. Keyword matching runs after the scan on the text column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivane.functions.records import geo_string
from sentivane.functions.text import keyword_match


def keyword_filter(posts: DataFrame, keywords: Sequence[Sequence[str]],
                   text_col: str = "text") -> DataFrame:
    """Posts whose words include every word of at least one tracked keyword.

    Words are runs of Unicode letters and digits compared case-insensitively,
    so ``#lumo``, ``LUMO!`` and ``lumo's`` match ``lumo`` while ``lumophone``
    does not. Null text never matches.
    """
    return posts.where(keyword_match(text_col, keywords))


def language_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose source language tag equals ``lang`` exactly; no detection."""
    return posts.where(F.col("lang") == F.lit(lang))


def _as_timestamp(value: dt.datetime | str):
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def answers_to(links: DataFrame, posts: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Ids of the posts that answer or repost any of the authors, however they are linked.

    A link names the author it goes to, or one of the author's posts, or both.
    """
    ids = sorted(set(int(u) for u in user_ids))
    own = posts.where(F.col("user_id").isin(ids)).select(F.col("post_id").alias("target_post_id"))
    by_name = links.where(F.col("target_user_id").isin(ids)).select("post_id")
    return by_name.union(links.join(own, "target_post_id", "left_semi").select("post_id")).distinct()


def author_capture(posts: DataFrame, user_ids: Iterable[int], start: dt.datetime,
                   duration: dt.timedelta = dt.timedelta(seconds=90), links: DataFrame | None = None) -> DataFrame:
    """The posts of some authors created in ``[start, start + duration)``.

    With ``links`` (which post answers or reposts which), the answers to and
    reposts of these authors are captured too. Any language and null text are
    kept, each delivery once; arrival time is not used.
    """
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    ids = sorted(set(int(u) for u in user_ids))
    inside = posts.where((F.col("created_at") >= _as_timestamp(start))
                         & (F.col("created_at") < _as_timestamp(start + duration)))
    own = F.coalesce(F.col("user_id").isin(ids), F.lit(False))
    if links is None:
        return inside.where(own)
    return inside.where(own).union(inside.where(~own).join(answers_to(links, posts, ids), "post_id", "left_semi")
                                   .select(*posts.columns))


def nonempty_filter(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop null and exactly empty text; whitespace-only text stays."""
    return df.where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))


def post_projection(posts: DataFrame) -> DataFrame:
    """The fields scoring needs: id, text, creation time and location."""
    return posts.select("post_id", "text", "created_at", "latitude", "longitude")


def scored_post_record(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stored record form: ``dtm`` timestamp and ``loc`` geo string."""
    return df.select(*keep, F.col("created_at").alias("dtm"),
                     geo_string("latitude", "longitude").alias("loc"))


def phrase_threshold(counts: DataFrame, min_count: int = 1, min_words: int = 1) -> DataFrame:
    """Phrases with at least ``min_count`` occurrences and ``min_words`` words."""
    return counts.where((F.col("occurrences") >= min_count) & (F.col("n_words") >= min_words))
