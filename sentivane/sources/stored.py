"""Reading stored scored posts written by either scoring job.

The single-author job stores ``(label, text)`` and the stream job stores
``(label, text, dtm, loc)``. Both layouts are read with one declared schema
and columns are taken by name, so rows of the shorter layout simply have
null ``dtm`` and ``loc``, whether the layouts share a folder or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sentivane.sources.tables import STORED_SCHEMA


def read_stored_posts(spark: SparkSession, paths: Sequence[str], full: bool = False) -> DataFrame:
    """``label, text`` (or all four columns with ``full=True``) from one or more folders."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(*paths)
    return stored if full else stored.select("label", "text")
