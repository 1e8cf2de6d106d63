"""Judging given labels: which are likely wrong, and what the truth is where labellers disagree."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentivane.functions.records import PROBABILITY_COLUMNS
from sentivane.session import written

#: Probabilities this close to a bar reach it.
TOLERANCE = 1e-9


def suspect_labels(scored: DataFrame) -> DataFrame:
    """Rows whose text speaks for another class than their label.

    ``scored`` has each row's ``label`` and probabilities under a model that
    did not see the row. A class is suggested if its probability is at least as
    high as it is on average for rows with that label; of several, the most
    likely one is (ties: the lowest label). Only classes that occur as labels count.
    """
    means = {r["label"]: r for r in scored.groupBy("label").agg(
        *[F.avg(p).alias(p) for p in PROBABILITY_COLUMNS.values()]).collect()}
    reached = [F.when(F.col(p) >= F.lit(means[c][p]) - TOLERANCE, F.struct(F.col(p).alias("p"), F.lit(-c).alias("c")))
               for c, p in PROBABILITY_COLUMNS.items() if c in means]
    best = F.array_max(F.array_compact(F.array(*reached))) if reached else F.lit(None).cast("struct<p:double,c:double>")
    return (scored.withColumn("best", best).where(F.col("label") != -F.col("best.c"))
            .withColumn("suggested", -F.col("best.c")).withColumn("confidence", F.col("best.p")).drop("best"))


def true_labels(votes: DataFrame, rounds: int = 20) -> DataFrame:
    """The most likely true class of each item, from labellers of unknown reliability.

    ``votes`` has ``item``, ``labeller`` and ``label`` (0, 1 or 2). How often each
    labeller calls a class by another one, and how common the classes are, is
    estimated together with the truth, in turns (the method of Dawid and Skene).
    The first estimate of an item's truth is the share of its votes.

    Items with the same votes have the same truth, so the turns work on the
    different combinations of votes, each with the number of its items. Every
    labeller is taken to be right a little more often than wrong before the first
    vote. Stops early when the classes' shares no longer move.
    """
    classes = list(PROBABILITY_COLUMNS)
    names = [f"p{int(c)}" for c in classes]
    counted = votes.where(F.col("label").isin(classes)).groupBy("item", "labeller", "label").agg(F.count("*").alias("n"))
    items, _ = written(counted.groupBy("item").agg(F.sort_array(F.collect_list(
        F.struct("labeller", "label", "n"))).alias("votes")), "votes")
    grouped = items.groupBy("votes").agg(F.count("*").alias("items")).select(
        F.monotonically_increasing_id().alias("group"), "votes", "items")
    groups, _ = written(grouped, "vote-groups")
    cast = groups.select("group", "items", F.explode("votes").alias("v")).select("group", "items", "v.*")
    truth = cast.groupBy("group", "items").agg(*[
        (F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)) / F.sum("n")).alias(p)
        for c, p in zip(classes, names)])
    truth, _ = written(truth, "truth")
    shares = None
    for _ in range(rounds):
        total = truth.agg(*[F.sum(F.col("items") * F.col(p)).alias(p) for p in names]).first()
        now = [(total[p] or 0) + 1 for p in names]
        now = [n / sum(now) for n in now]
        if shares and max(abs(a - b) for a, b in zip(shares, now)) < 1e-4:
            break
        shares = now
        # How often each labeller gives each label when the truth is class c.
        given = cast.join(truth.drop("items"), "group").groupBy("labeller", "label").agg(*[
            (F.sum(F.col("items") * F.col("n") * F.col(p)) + F.when(F.col("label") == c, 2.0).otherwise(1.0)).alias(p)
            for c, p in zip(classes, names)])
        # Labels that a labeller never gave count with what every label starts from.
        whole = Window.partitionBy("labeller")
        rates = given.select("labeller", "label", *[
            F.log(F.col(p) / (F.sum(p).over(whole) + (len(classes) - F.count("*").over(whole)))).alias(f"log_{p}")
            for p in names])
        logs = cast.join(rates, ["labeller", "label"]).groupBy("group", "items").agg(*[
            (F.sum(F.col("n") * F.col(f"log_{p}")) + math.log(s)).alias(p) for p, s in zip(names, shares)])
        top = F.greatest(*names)
        weights = logs.select("group", "items", *[F.exp(F.col(p) - top).alias(p) for p in names])
        truth, _ = written(weights.select("group", "items", *[
            (F.col(p) / sum(F.col(q) for q in names)).alias(p) for p in names]), "truth")
    likeliest = F.array_max(F.array(*[F.struct(F.round(p, 9).alias("p"), F.lit(-c).alias("c"))
                                      for c, p in zip(classes, names)]))
    named = groups.join(truth.select("group", likeliest.alias("best")), "group")
    return items.join(named, "votes").select(
        "item", (-F.col("best.c")).alias("label"), F.col("best.p").alias("confidence"),
        F.aggregate("votes", F.lit(0).cast("long"), lambda s, v: s + v["n"]).alias("votes"))
