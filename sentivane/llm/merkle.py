"""A Merkle manifest of a dataset: digests that prove which rows it holds.

Each row is a leaf. Per source, the leaves in order of their key are hashed in
runs of ``FANOUT``, level by level, up to one root; the roots of all sources
form a tree of the same kind. Whoever keeps the last root can check a single
row with the digests beside its way up.

Every node is labelled with the interval of leaf ranks that it covers. A node's
ancestor one level higher covers its interval, and its siblings are what remains
of that ancestor's interval without its own. Joins on the level's buckets of
ranks therefore find both, and pass the way up from the root to the leaves.

All steps are built-in functions and shuffles. Leaves are ranked in key ranges,
so a source with a third of all rows is spread like the others; no task holds
more than a run of siblings together.

Defined results for odd input: a null field is hashed as ``-``; null sources
are a source of their own, which comes first; rows with equal keys are in order
of their digests, so repeated rows are leaves side by side; an empty table
gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentivane.session import written

#: Nodes that are hashed together.
FANOUT = 16


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes so that no two rows read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def ranked(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` in its ``tree`` and the tree's ``size``.

    Rows are sorted in ranges of (tree, key). The ranks then follow from the
    rows' places in their range and the sizes of the ranges before it.
    """
    order = ["tree", "key", "digest"]
    placed, _ = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("place", F.monotonically_increasing_id()), "leaves")
    # The upper bits of a place are the number of its range.
    placed = placed.withColumn("range", F.shiftright("place", 33))
    stretches = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    starts = stretches.select(
        F.col("tree").alias("its_tree"), F.col("range").alias("its_range"), "first",
        (F.sum("rows").over(Window.partitionBy("tree").orderBy("range")) - F.col("rows")).alias("before"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    inside = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("range") == F.col("its_range"))
    return placed.join(starts, inside).select(
        "tree", "digest", "row", (F.col("place") - F.col("first") + F.col("before")).alias("rank"), "size")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The inner nodes of all trees, one table for each level, from the leaves' parents up.

    A node has its interval of ranks from ``low`` up to, but not including,
    ``high``, and its children with theirs. A tree has no nodes above its root.
    """
    nodes = ranked(leaves).select(
        "tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "row")
    levels: list[DataFrame] = []
    while True:
        width = FANOUT ** (len(levels) + 1)
        child = [c for c in ("low", "high", "digest", "row") if c in nodes.columns]
        runs = nodes.groupBy("tree", "size", F.floor(F.col("low") / width).alias("bucket")).agg(
            F.min("low").alias("low"), F.max("high").alias("high"),
            F.sort_array(F.collect_list(F.struct(*child))).alias("children"))
        # A lone leaf is its tree's root itself.
        digest = F.when(F.col("size") == 1, F.col("children")[0]["digest"]).otherwise(
            F.sha2(F.array_join("children.digest", ""), 256))
        level, _ = written(runs.withColumn("digest", digest), "nodes")
        levels.append(level)
        if level.where(F.col("size") > width).isEmpty():
            return levels
        nodes = level.where(F.col("size") > width).select("tree", "size", "low", "high", "digest")


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    found = [level.where(F.col("size") <= FANOUT ** (n + 1)).select("tree", "digest") for n, level in enumerate(levels)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def siblings(children: Column, low: Column, high: Column) -> Column:
    """What a parent covers to the left and to the right of one child, as joined digests."""
    return F.struct(F.array_join(F.transform(F.filter(children, lambda c: c["high"] <= low), lambda c: c["digest"]),
                                 "").alias("left"),
                    F.array_join(F.transform(F.filter(children, lambda c: c["low"] >= high), lambda c: c["digest"]),
                                 "").alias("right"))


def ways_up(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Each leaf with its siblings on every level up to the root, nearest first.

    ``above`` continues the ways: it has for each ``tree`` the ``way`` from its
    root on, and the ``top`` that this leads to.
    """
    parents = None
    for n in range(len(levels) - 1, -1, -1):
        width = FANOUT ** (n + 1)
        tops = levels[n].where(F.col("size") <= width).withColumn("root", F.col("digest"))
        if above is None:
            none = F.array().cast("array<struct<left: string, right: string>>")
            found = tops.withColumn("way", none).withColumn("top", F.col("digest"))
        else:
            named = above.withColumnRenamed("tree", "its_tree")
            found = tops.join(named, F.col("tree").eqNullSafe(F.col("its_tree"))).drop("its_tree")
        if parents is not None:
            inner, outer = levels[n].where(F.col("size") > width).alias("inner"), parents.alias("outer")
            covers = (F.col("inner.tree").eqNullSafe(F.col("outer.tree"))
                      & (F.floor(F.col("inner.low") / (width * FANOUT)) == F.col("outer.bucket"))
                      & (F.col("outer.low") <= F.col("inner.low")) & (F.col("inner.high") <= F.col("outer.high")))
            step = siblings(F.col("outer.children"), F.col("inner.low"), F.col("inner.high"))
            found = found.unionByName(inner.join(outer, covers).select(
                "inner.*", "outer.root", "outer.top", F.concat(F.array(step), F.col("outer.way")).alias("way")))
        parents = found
    leaves = parents.select("*", F.explode("children").alias("leaf"))
    step = siblings(F.col("children"), F.col("leaf.low"), F.col("leaf.high"))
    return leaves.select("leaf.row", F.col("leaf.digest").alias("digest"), "root", "top", F.when(
        F.col("size") == 1, F.col("way")).otherwise(F.concat(F.array(step), F.col("way"))).alias("way"))


def manifest(table: DataFrame, digest: Column | str, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Every row of ``table`` with its place in the tree over all rows.

    ``row`` holds the row's columns and ``digest`` its leaf. ``root`` is its
    source's root and ``top`` the root of all. ``way`` lists the siblings on
    each level up to there, as joined digests to the left and to the right.
    The table may not have columns of type map.
    """
    digest = F.col(digest) if isinstance(digest, str) else digest
    leaves = table.select(F.col(source).alias("tree"), F.col(key).alias("key"), digest.alias("digest"),
                          F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"))
    # Written first, because sorting into ranges reads its input twice, and the rows may be long texts.
    sources = tree_levels(written(leaves, "digests")[0])
    over = roots(sources).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest",
                                 F.struct(F.col("tree")).alias("row"))
    above = ways_up(tree_levels(over)).select("row.tree", "way", "top")
    return ways_up(sources, above)


def proof(way: Column | str) -> Column:
    """One digest of all siblings on a way up."""
    way = F.col(way) if isinstance(way, str) else way
    return F.sha2(F.array_join(F.transform(way, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(digest: Column | str, way: Column | str) -> Column:
    """The root that a leaf's digest leads to, with the siblings on its way up."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(way, digest, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))
