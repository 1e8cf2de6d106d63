"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivane.session import remove_run_dir, written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Replace each node's links by links to the smallest node it knows.

    ``links`` has ``a > b``. Neighbours of ``a`` (all of them smaller) and
    ``a`` itself are linked to the smallest neighbour.
    """
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").union(least.select("a", F.col("root").alias("b"))).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("root"))
    moved = both.where("b > a").join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(a, root)``.

    Nodes that are the smallest of their component have no row.

    ``links`` has two columns ``a`` and ``b`` of the same type; direction,
    repeats and links of a node to itself do not matter. Alternates two
    rewiring steps until every component is a star around its smallest node,
    which takes about as many rounds as the logarithm of the longest chain.
    Each step is written to the shared work folder, so no step is repeated
    when an executor is lost. Links stay distributed throughout.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, folder = written(links.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == seen:
            return now.select("a", F.col("b").alias("root"))
        seen = state
        for step in (_larger_to_smallest, _to_smallest):
            after, next_folder = written(step(now), "links")
            remove_run_dir(now.sparkSession, folder)
            now, folder = after, next_folder
