"""Streamed alerts, sittings and moods against direct computations, under any files, batches and restarts.

All posts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from sentivane.plans import streams
from sentivane.sources.tables import POST_SCHEMA
from sentivane.streaming import watch

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TABLES = {
    "train_posts": ([(p, str(i), None, None, None, text) for i, (p, text) in enumerate(
        [("0", "bad"), ("0", "bad awful"), ("4", "good"), ("4", "good great"), ("2", "plain")])],
        "polarity string, post_ref string, posted string, query string, handle string, text string"),
    "stop_words": ([("the",)], "word string"),
    "tracked_keywords": ([("Lumo",), ("LUMO ",), ("lumo pro",), ("vexa",)], "keyword string"),
}
CLASSES = {"bad": 0.0, "good": 1.0, "plain": 2.0}


def made_up_posts(seed, days=12, count=1500):
    """Posts with repeated deliveries, two texts under one id, missing texts and two busy hours."""
    chance, rows = random.Random(seed), []
    for i in range(count):
        busy = chance.random() < 0.2
        at = START + (dt.timedelta(days=9, hours=5, seconds=chance.randrange(3600)) if busy
                      else dt.timedelta(seconds=chance.randrange(days * 86400)))
        word = "bad" if busy else chance.choice(["bad", "good", "good", "plain"])
        text = chance.choice([f"{word} lumo!", f"{word} Lumo-pro", f"{word} VEXA", word, word, None, ""])
        rows.append((i - i % 50 // 49, chance.choice([1, 1, 1, 2, 3, 4, 5]), at, at, chance.choice(["en", "en", "en", "de"]),
                     text, None, None))
    return rows + [(r[0], r[1], r[2], r[3] + dt.timedelta(hours=1), *r[4:]) for r in rows[::7]]


def class_of(text):
    return CLASSES[text.split()[0]] if text else None


@pytest.fixture
def tables(spark, tmp_path):
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return tmp_path


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/post_feed.parquet")


def streamed(spark, tables, job, rows, **more):
    """Deliver rows in random order, in five files: three before the first run, two before a restart."""
    rows = rows[:]
    random.Random(1).shuffle(rows)
    for i in range(5):
        deliver(spark, tables, rows[i::5])
        if i == 2:
            job(spark, str(tables), base=f"{tables}/out", max_files_per_trigger=2, **more)
    return job(spark, str(tables), base=f"{tables}/out", max_files_per_trigger=2, **more).collect()


def test_alerts_are_added_up_in_many_tasks(spark, tmp_path):
    mentions = spark.range(500).selectExpr("id % 50 AS hour", "'lumo' AS keyword", "id AS post_id", "'post' AS kind")
    tracker = spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream with state
    spark.sparkContext.setJobGroup("alerts", "alerts")
    try:
        watch.alert_writer(str(tmp_path))(mentions, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [[tracker.getStageInfo(s).numTasks for s in sorted(tracker.getJobInfo(j).stageIds)]
              for j in sorted(tracker.getJobIdsForGroup("alerts"))]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(s[-2:] == [partitions, 1] for s in stages) >= 2
    assert spark.read.parquet(f"{tmp_path}/alerts").agg({"posts": "sum"}).first()[0] == 500


def expected_alerts(rows):
    posts, negative, hours = defaultdict(set), defaultdict(set), set()
    for post_id, _, at, _, lang, text, _, _ in rows:
        if lang != "en" or not text:
            continue
        hour = at.replace(minute=0, second=0, microsecond=0)
        hours.add(hour)
        words = text.lower().replace("-", " ").replace("!", " ").split()
        for keyword in ("lumo", "lumo pro", "vexa"):
            if set(keyword.split()) <= set(words):
                posts[keyword, hour].add(post_id)
                if class_of(text) == 0:
                    negative[keyword, hour].add(post_id)
    found = {}
    for keyword, hour in posts:
        bad = len(negative[keyword, hour])
        mean = sum(len(negative.get((keyword, hour - dt.timedelta(days=d)), ())) for d in range(1, 8)) / 7
        mean = None if hour < min(hours) + dt.timedelta(days=7) else mean
        found[keyword, hour] = (len(posts[keyword, hour]), bad, mean, mean is not None and bad >= 5 and bad > 2 * mean)
    return found


def test_alerts_follow_from_all_rows_however_they_are_delivered(spark, tables):
    rows = made_up_posts(1)
    got = {(r.keyword, r.hour.replace(tzinfo=dt.timezone.utc)): (r.posts, r.negative, r.expected, r.alert)
           for r in streamed(spark, tables, streams.live_backlash_alerts, rows)}
    want = expected_alerts(rows)
    assert got.keys() == want.keys() and any(w[3] for w in want.values())
    assert {k: (*v[:2], v[2] is None, v[3]) for k, v in got.items()} == {
        k: (*v[:2], v[2] is None, v[3]) for k, v in want.items()}
    assert all(v[2] == pytest.approx(want[k][2]) for k, v in got.items() if v[2] is not None)


def test_sittings_join_and_split_as_rows_come_in(spark, tables):
    rows = made_up_posts(2, days=3)
    edge = START + dt.timedelta(days=20)
    rows += [(9000 + i, 9, edge + dt.timedelta(minutes=30 * i, microseconds=i // 3), edge, "en", "bad", None, None)
             for i in range(5)]
    got = streamed(spark, tables, streams.stream_author_sessions, rows)
    want = set()
    for author in {r[1] for r in rows}:
        own, runs = sorted((r for r in rows if r[1] == author), key=lambda r: r[2]), []
        for row in own:
            if runs and row[2] - runs[-1][-1][2] <= dt.timedelta(minutes=30):
                runs[-1].append(row)
            else:
                runs.append([row])
        want |= {(author, run[0][2], run[-1][2], len({r[0] for r in run}),
                  len({r[0] for r in run if class_of(r[5]) == 0})) for run in runs}
    utc = dt.timezone.utc
    assert {(r[0], r[1].replace(tzinfo=utc), r[2].replace(tzinfo=utc), *r[3:]) for r in got} == want
    assert len(got) == len(want) and len([w for w in want if w[0] == 9]) == 2


def test_moods_cover_the_last_seven_days_only(spark, tables):
    rows = made_up_posts(3)
    silent = START + dt.timedelta(days=1)
    last = max(r[2] for r in rows) + dt.timedelta(minutes=1)
    rows += [(8000, 8, silent, silent, "en", "bad", None, None), (8001, 7, last, last, "en", None, None, None)]
    got = streamed(spark, tables, streams.stream_author_mood, rows)
    kept = [r for r in rows if r[5] and r[2] > last - dt.timedelta(days=7)]
    want = set()
    for author in {r[1] for r in kept}:
        own = [r for r in kept if r[1] == author]
        by_class = [len({r[0] for r in own if class_of(r[5]) == c}) for c in (0.0, 1.0, 2.0)]
        want.add((author, len({r[0] for r in own}), *by_class, max(r[2] for r in own)))
    assert {(*r[:5], r[5].replace(tzinfo=dt.timezone.utc)) for r in got} == want
    assert not {7, 8} & {r.user_id for r in got}


@pytest.mark.parametrize("job", [streams.live_backlash_alerts, streams.stream_author_sessions,
                                 streams.stream_author_mood])
def test_an_empty_feed_gives_no_rows(spark, tables, job):
    deliver(spark, tables, [])
    assert job(spark, str(tables)).count() == 0
