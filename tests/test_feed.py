"""Feed reports, whole-feed scoring output and the stored-posts sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sentivane.operators import feed as fd
from sentivane.operators.filters import keyword_filter
from sentivane.plans import feed, jobs
from sentivane.plans.common import Inputs, trained_model
from sentivane.session import run_dir
from sentivane.sources.stored import read_stored_posts


def test_daily_author_estimates_are_within_bounds(spark, sf001):
    inputs = Inputs(spark, sf001)
    kept = keyword_filter(inputs.feed, inputs.keywords)
    exact = {r["day"]: r["n"] for r in kept.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r["day"]: r["authors"] for r in feed.approx_daily_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_daily_authors_estimate_large_days_within_five_percent(spark):
    rows = spark.range(0, 200_000).select(
        F.to_timestamp(F.lit("2026-03-05 10:00:00")).alias("created_at"),
        (F.col("id") % 50_000).alias("user_id"))
    got = fd.approx_daily_authors(rows).first()["authors"]
    assert abs(got - 50_000) <= 0.05 * 50_000


def test_confidence_quartiles_have_small_rank_error(spark, sf001):
    inputs = Inputs(spark, sf001)
    scored = fd.score_feed(inputs.feed, trained_model(inputs))
    scored = scored.cache()
    got = {r["prediction"]: r for r in fd.confidence_quantiles(scored).collect()}
    names = {0.0: "p_negative", 1.0: "p_positive", 2.0: "p_neutral"}
    for label, row in got.items():
        values = sorted(r[0] for r in scored.where(F.col("prediction") == label)
                        .select(names[label]).collect())
        n = len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            rank_low = sum(v < row[col] for v in values)
            rank_high = sum(v <= row[col] for v in values)
            target = q * n
            assert rank_low - 0.01 * n - 1 <= target <= rank_high + 0.01 * n + 1
    scored.unpersist()


def test_scored_feed_is_written_by_date_and_rewrites_only_its_dates(spark, sf0001):
    target = run_dir(spark, "test-scored-feed")
    first = feed.score_feed_batch(spark, sf0001, output=target)
    n = first.count()
    assert n == first.select("post_id").distinct().count()
    days = sorted(d for d in os.listdir(target.replace("file:", "")) if d.startswith("created_date="))
    assert len(days) > 1
    one_day = spark.read.parquet(target).where(F.col("created_date") == days[0].split("=")[1])
    fd.write_scored_feed(one_day.drop("created_date"), target)
    assert spark.read.parquet(target).count() == n


def test_batch_sink_appends_label_and_text(spark, sf0001):
    target = run_dir(spark, "test-author-stored")
    once = jobs.scored_batch_sink(spark, sf0001, stored_path=target).count()
    assert once > 0
    jobs.author_scoring_job(spark, sf0001, stored_path=target)
    stored = read_stored_posts(spark, [target])
    assert stored.count() == 2 * once
    assert stored.columns == ["label", "text"]
    assert stored.where(F.col("text") == "").count() == 0


@pytest.mark.parametrize("lateness_minutes", [10, 60])
def test_late_arrivals_count_each_delivery(spark, sf0001, lateness_minutes):
    import datetime as dt

    report = feed.late_arrivals(spark, sf0001, dt.timedelta(minutes=lateness_minutes))
    total = report.agg(F.sum("rows")).first()[0]
    assert total == Inputs(spark, sf0001).feed.count()
    assert report.where(F.col("late") > F.col("rows")).count() == 0


def test_keyword_class_daily_counts_each_distinct_post(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    report = feed.keyword_class_daily(spark, sf0001).collect()
    for r in report:
        assert r["posts"] == r["negative"] + r["positive"] + r["neutral"]
    per_keyword = {}
    for r in report:
        per_keyword[r["keyword"]] = per_keyword.get(r["keyword"], 0) + r["posts"]
    for words in inputs.keywords:
        kept = keyword_filter(inputs.feed.where((F.col("text").isNotNull()) & (F.col("text") != "")),
                              [words])
        assert per_keyword.get(" ".join(words), 0) == kept.select("post_id").distinct().count()


def test_stored_label_daily_shares(spark, sf0001):
    stored = Inputs(spark, sf0001).stored.where(F.col("dtm").isNotNull()).toPandas()
    stored["day"] = stored["dtm"].dt.tz_localize(None).dt.date if stored["dtm"].dt.tz is None \
        else stored["dtm"].dt.tz_convert("UTC").dt.date
    got = {r["day"]: r for r in feed.stored_label_daily(spark, sf0001).collect()}
    assert sum(r["rows"] for r in got.values()) == len(stored)
    for day, group in stored.groupby("day"):
        row = got[day]
        assert row["rows"] == len(group)
        assert row["negative_share"] == pytest.approx((group["label"] == 0.0).mean())
        assert row["neutral_share"] == pytest.approx((group["label"] == 2.0).mean())


def test_post_whose_first_delivery_is_empty_is_scored(spark, sf0001):
    model = trained_model(Inputs(spark, sf0001))
    rows = [(1, 5, 0, 10, "en", ""), (1, 5, 0, 20, "en", "lumo is great"), (1, 5, 0, 30, "en", "later text"),
            (2, 5, 0, 10, "en", None), (3, 6, 0, 10, None, "fine")]
    posts = spark.createDataFrame(rows, "post_id long, user_id long, c long, r long, lang string, text string").select(
        "*", F.timestamp_seconds("c").alias("created_at"), F.timestamp_seconds("r").alias("received_at"))
    got = {r["post_id"]: r["prediction"] for r in fd.score_feed(posts, model).collect()}
    want = model.predict(posts.where("r = 20 OR post_id = 3").select("post_id", "text")).collect()
    assert got == {r["post_id"]: r["prediction"] for r in want}


def test_author_capture_includes_the_start_and_not_the_end(spark):
    from sentivane.operators.filters import author_capture

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame([(n, 7 if n < 4 else 8, start + dt.timedelta(seconds=s)) for n, s in
                                   enumerate([-1, 0, 89, 90, 5])], "post_id long, user_id long, created_at timestamp")
    kept = author_capture(posts, [7], start, dt.timedelta(seconds=90))
    assert sorted(r["post_id"] for r in kept.collect()) == [1, 2]
