"""Numbering rows in file order without moving them.

Labelled files have no row id, yet evaluation reports rows "in file order"
and repeated rows must stay apart. ``with_file_order_number`` gives each row
its 1-based position in file order (files by path, then their offsets) the
way ``zipWithIndex`` does, but with DataFrame operations:

1. Inside one task the rows of a file split arrive in file order, so
   ``monotonically_increasing_id`` numbers them consecutively.
2. A small table of split sizes (one row per file split) gives each split's
   offset through a running sum.
3. Offsets join back on the split key; the big side is never shuffled.

The split table holds one row of four longs per input split (the file path
enters only as a 64-bit hash), so its size is bounded by the input size over
the split size: 100 TB in 128 MB splits is under a million rows, about 30 MB.
It is therefore always broadcast and the numbered side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_order_number(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name``: the 1-based position of each row in file order.

    ``df`` must come straight from a file scan (possibly filtered and
    projected, not shuffled), because the split key is read from the
    ``_metadata`` column.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_split_file"),
        F.xxhash64("_metadata.file_path").alias("_split_hash"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = (tagged.groupBy("_split_file", "_split_hash", "_split_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq")))
    running = Window.orderBy("_split_file", "_split_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = splits.select(
        "_split_hash", "_split_start", "_first_seq",
        (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), ["_split_hash", "_split_start"])
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias(name),
    )
