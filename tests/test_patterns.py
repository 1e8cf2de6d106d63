"""Groups, passages, threads, bursts, periods and calibration against exhaustive searches on made-up posts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from sentivane.operators import evaluation as ev
from sentivane.operators import series, threads
from sentivane.sources.tables import POST_SCHEMA, STORED_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    """Posts from (post_id, user_id, created after the start, text)."""
    return spark.createDataFrame([(p, u, START + after, START, "en", text, None, None) for p, u, after, text in rows],
                                 POST_SCHEMA)


def connected(links):
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_threads_equal_a_walk_up_and_leave_loops_out(spark):
    chance = random.Random(4)
    up = {i: chance.randrange(max(0, i - 3), i) for i in range(10, 200)}
    up |= {300: 301, 301: 302, 302: 300, 303: 301, 500: 499}
    links = [(p, "reply", t, None) for p, t in up.items()] * 2 + [(5, "repost", 1, None), (6, "reply", 6, None),
                                                                  (7, "reply", None, 3), (50, "reply", 10_000, None)]
    classes = spark.createDataFrame([(i, float(i % 3)) for i in range(0, 180)], "post_id long, prediction double")
    table = spark.createDataFrame(links, "post_id long, kind string, target_post_id long, target_user_id long")
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for post in up:
        at, steps = post, 0
        while at in up and steps < 500:
            at, steps = up[at], steps + 1
        if steps < 500:
            own = want[at]
            own[0], own[1] = own[0] + 1, max(own[1], steps)
            if post < 180:
                own[2 + post % 3] += 1
    got = {r.root_post_id: tuple(r)[1:] for r in threads.conversation_backlash(table, classes).collect()}
    assert got == {r: (float(r % 3) if r < 180 else None, *w) for r, w in want.items()}
    assert threads.conversation_backlash(table.limit(0), classes).count() == 0


def test_bursts_equal_an_exhaustive_search():
    chance = random.Random(5)
    for _ in range(300):
        gains = [chance.choice([-1.0, -0.5, 0.0, 1.0, 1.5, 2.0]) for _ in range(chance.randrange(9))]
        best = None
        for chosen in range(1 << len(gains)):
            inside = [i for i in range(len(gains)) if chosen >> i & 1]
            runs = [[i, i] for i in inside if i - 1 not in inside]
            for run in runs:
                while run[1] + 1 in inside:
                    run[1] += 1
            key = (-(sum(gains[i] for i in inside) - 2 * len(runs)), len(inside), [tuple(r) for r in runs])
            best = min(best or key, key)
        assert series.best_bursts(gains, 2.0) == best[2], gains


def test_planted_burst_is_found(spark):
    rows = [(h * 20 + i, 1, dt.timedelta(hours=h), "Lumo!" if i < (15 if 30 <= h < 33 else 2) else "else")
            for h in range(60) if h != 40 for i in range(20)]
    found = series.keyword_bursts(feed(spark, rows + rows[:50] + [(9999, 1, dt.timedelta(0), None)]), [["lumo"], ["vexa"]])
    assert [(r.keyword, r.first_hour, r.last_hour, r.posts) for r in found.collect()] == [
        ("lumo", *[(START + dt.timedelta(hours=h)).replace(tzinfo=None) for h in (30, 32)], 45)]


def test_periods_equal_an_exhaustive_search():
    rng = np.random.default_rng(6)
    for _ in range(60):
        counts = rng.integers(0, 9, (rng.integers(1, 8), 3)).astype(float) + np.array([1, 0, 0])

        def fit(part):
            sums = part.sum(axis=0)
            return sum(n * np.log(n / sums.sum()) for n in sums if n)

        ways = [[0, *cuts] for k in range(len(counts)) for cuts in combinations(range(1, len(counts)), k)]
        total = {tuple(w): sum(fit(counts[a:b]) - 2.0 for a, b in pairwise([*w, len(counts)])) for w in ways}
        want = min(total, key=lambda w: (-round(total[w], 8), len(w), w))
        assert tuple(series.best_periods(counts, 2.0)) == want


def test_shifted_labels_make_two_periods(spark):
    rows = [(float(i % 2 if day < 5 else 2), f"t{i}", START + dt.timedelta(days=day), None)
            for day in (0, 1, 2, 4, 5, 6, 9) for i in range(30)]
    found = series.label_change_points(spark.createDataFrame(rows + rows[:9] + [(0.0, "x", None, None)], STORED_SCHEMA))
    assert [(r.from_day.day, r.to_day.day, *tuple(r)[2:]) for r in found.orderBy("from_day").collect()] == [
        (2, 6, 120, 0.5, 0.5, 0.0), (7, 11, 90, 0.0, 0.0, 1.0)]
    assert series.label_change_points(spark.createDataFrame([], STORED_SCHEMA)).count() == 0


def test_honest_curve_is_the_closest_rising_one(spark):
    chance = random.Random(7)
    points = [(c := chance.randrange(340, 1001) / 1000, int(chance.random() < c ** 2)) for _ in range(400)]
    frame = spark.createDataFrame(points, "confidence double, right int")
    curve = ev.honest_curve(frame)
    levels = sorted({c for c, _ in points})
    sums = [(sum(r for c, r in points if c == level), sum(c == level for c, _ in points)) for level in levels]
    right, n = np.cumsum([[0, 0], *sums], axis=0).T
    for i, (level, value) in enumerate(curve):  # the closest rising curve, by its min-max formula
        want = max(min((right[b] - right[a]) / (n[b] - n[a]) for b in range(i + 1, len(levels) + 1)) for a in range(i + 1))
        assert level == levels[i] and value == pytest.approx(want)
    asked = spark.createDataFrame([(0.0,), (levels[0],), (levels[5] + 0.0001,), (1.0,)], "x double")
    assert [r[0] for r in asked.select(ev.calibrated(asked["x"], curve)).collect()] == [
        curve[0][1], curve[0][1], curve[5][1], curve[-1][1]]
    assert ev.honest_curve(frame.limit(0)) == []
