"""Shifts and bursts in counts over time, found by dynamic programming over days or hours.

Posts are counted with Spark first. What remains has a row for each day or hour,
however many posts there are, and each series is worked off in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivane.functions.records import utc_date
from sentivane.functions.text import keyword_hits

#: Totals this close are equal, and the simpler answer wins.
TOLERANCE = 1e-9

HOUR = 3600


def best_bursts(gains: Sequence[float], cost: float) -> list[tuple[int, int]]:
    """First and last places of the runs with the largest total gain, less ``cost`` for each run.

    A model of two states, quiet and burst, is decoded from left to right. Of
    equal totals the one with the fewest places wins, then the earliest.
    """

    def better(a: tuple, b: tuple) -> tuple:
        """Each has its total, number of places, and its runs from the last back to the first."""
        if abs(a[0] - b[0]) > TOLERANCE:
            return a if a[0] > b[0] else b
        if a[1] != b[1]:
            return a if a[1] < b[1] else b
        return a if unrolled(a[2]) <= unrolled(b[2]) else b

    def unrolled(runs: tuple | None) -> list[tuple[int, int]]:
        found = []
        while runs:
            found.append(runs[:2])
            runs = runs[2]
        return found[::-1]

    quiet, burst = (0.0, 0, None), None
    for i, gain in enumerate(gains):
        begun = (quiet[0] - cost + gain, quiet[1] + 1, (i, i, quiet[2]))
        if burst is not None:
            longer = (burst[0] + gain, burst[1] + 1, (burst[2][0], i, burst[2][2]))
            quiet, burst = better(quiet, burst), better(longer, begun)
        else:
            burst = begun
    return unrolled((quiet if burst is None else better(quiet, burst))[2])


def keyword_bursts(posts: DataFrame, keywords: Sequence[Sequence[str]], cost: float = 2.0) -> DataFrame:
    """When each keyword was suddenly talked about: its bursts in the share of all posts.

    An hour's gain is the evidence that the keyword's odds have doubled.
    """
    every = ""  # stands for all posts
    hour = F.floor(F.unix_seconds("created_at") / HOUR)
    hits = posts.select(hour.alias("hour"), "post_id", F.explode(F.concat(
        keyword_hits(F.col("text"), keywords), F.array(F.lit(every)))).alias("keyword"))
    counts = hits.groupBy("keyword", "hour").agg(F.count_distinct("post_id").alias("n"))
    totals = counts.where(F.col("keyword") == every).select("hour", F.col("n").alias("all"))
    names = F.array(*[F.lit(" ".join(k)) for k in keywords]).cast("array<string>")
    series = (totals.select("hour", "all", F.explode(names).alias("keyword"))
              .join(counts, ["keyword", "hour"], "left").select("keyword", "hour", "all", F.coalesce("n", F.lit(0)).alias("n")))

    def bursts(hours: pd.DataFrame) -> pd.DataFrame:
        first = int(hours["hour"].min())
        seen, about = (np.zeros(int(hours["hour"].max()) - first + 1) for _ in range(2))
        at = hours["hour"].to_numpy() - first
        seen[at], about[at] = hours["all"], hours["n"]
        gains = about * math.log(2) - seen * math.log1p(about.sum() / seen.sum())
        name = hours["keyword"].iloc[0]
        return pd.DataFrame([(name, first + a, first + b, int(about[a:b + 1].sum()), float(gains[a:b + 1].sum()))
                             for a, b in best_bursts(gains.tolist(), cost)],
                            columns=["keyword", "first", "last", "posts", "gain"])

    found = series.groupBy("keyword").applyInPandas(bursts, "keyword string, first long, last long, posts long, gain double")
    return found.select("keyword", F.timestamp_seconds(F.col("first") * HOUR).alias("first_hour"),
                        F.timestamp_seconds(F.col("last") * HOUR).alias("last_hour"), "posts", "gain")


def best_periods(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the periods begin that fit rows of class counts best, less ``penalty`` for each period.

    All ways to cut are compared through the best cutting up to each row. Of
    equal totals the one with the fewest periods wins, then the earliest cuts.
    """
    until = np.vstack([np.zeros(counts.shape[1]), counts.cumsum(axis=0)])
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(until)):
        inside = until[end] - until[:end]
        size = inside.sum(axis=1, keepdims=True)
        fit = np.where(inside > 0, inside * np.log(np.where(inside > 0, inside, 1) / size), 0).sum(axis=1) - penalty
        totals = fit + np.array([b[0] for b in best])
        near = np.flatnonzero(totals >= totals.max() - TOLERANCE)
        chosen = min(near, key=lambda start: (best[start][1], [*best[start][2], int(start)]))
        best.append((float(totals[chosen]), best[chosen][1] + 1, [*best[chosen][2], int(chosen)]))
    return best[-1][2]


def label_change_points(stored: DataFrame) -> DataFrame:
    """Periods of days in which the stored labels have a steady mix, and their shares of the classes."""
    daily = (stored.where(F.col("dtm").isNotNull()).select("label", "text", "dtm", "loc").distinct()
             .groupBy(utc_date("dtm").alias("day"), "label").agg(F.count("*").alias("n")))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="day", columns="label", values="n").fillna(0).sort_index()
        counts = table.to_numpy(dtype=float)
        starts = best_periods(counts, counts.shape[1] / 2 * math.log(counts.sum()))
        found = []
        for a, b in zip(starts, [*starts[1:], len(table)]):
            inside = table.iloc[a:b].sum()
            found.append((table.index[a], table.index[b - 1], int(inside.sum()),
                          *[float(inside.get(c, 0) / inside.sum()) for c in (0.0, 1.0, 2.0)]))
        return pd.DataFrame(found, columns=["from_day", "to_day", "posts", "negative", "positive", "neutral"])

    return daily.groupBy().applyInPandas(
        periods, "from_day date, to_day date, posts long, negative double, positive double, neutral double")
