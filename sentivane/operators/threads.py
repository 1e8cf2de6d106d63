"""Conversations: the posts below each root, however deep, and how they took it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivane.session import remove_run_dir, written


def reply_parents(links: DataFrame) -> DataFrame:
    """The post that each answer belongs to: ``(post_id, parent)``. Of several targets the smallest counts."""
    return (links.where((F.col("kind") == "reply") & (F.col("target_post_id") != F.col("post_id")))
            .groupBy("post_id").agg(F.min("target_post_id").alias("parent")))


def thread_roots(parents: DataFrame) -> DataFrame:
    """The root above each post and the steps to it: ``(post_id, root, depth)``.

    Each step takes all posts to the ancestor of their ancestor, so the distance
    doubles, and a thread of a thousand answers needs ten steps. When a step
    finds no further root, the posts that are left are in or below a loop, which
    has no root; they have no row.
    """
    now, folder = written(parents.select("post_id", F.col("parent").alias("root"), F.lit(1).alias("depth"),
                                         F.lit(False).alias("done")), "threads")
    found = 0
    while True:
        above = now.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"),
                           F.col("done").alias("reached"))
        moved = now.where("not done").join(above, "root", "left").select(
            "post_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("reached", F.lit(True)).alias("done"))
        after, next_folder = written(now.where("done").union(moved), "threads")
        remove_run_dir(parents.sparkSession, folder)
        now, folder = after, next_folder
        reached = now.where("done").count()
        if reached == found:
            return now.where("done").drop("done")
        found = reached


def conversation_backlash(links: DataFrame, classes: DataFrame) -> DataFrame:
    """For each post that was answered: its class, and number, depth and classes of all posts below it.

    ``classes`` has the ``prediction`` of each ``post_id``; posts without one count as answers only.
    """
    below = thread_roots(reply_parents(links)).join(classes, "post_id", "left")
    counted = below.groupBy("root").agg(
        F.count("*").alias("replies"), F.max("depth").cast("int").alias("depth"),
        *[F.count_if(F.col("prediction") == c).alias(name) for c, name in enumerate(("negative", "positive", "neutral"))])
    own = classes.select(F.col("post_id").alias("root"), F.col("prediction").alias("root_label"))
    return counted.join(own, "root", "left").select(
        F.col("root").alias("root_post_id"), "root_label", "replies", "depth", "negative", "positive", "neutral")
