"""The ready-made jobs on a small folder of tables, with results worked out by hand.

All posts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from sentivane.operators.bayes import FeatureSettings, NaiveBayesModel
from sentivane.plans import feed, jobs, model, streams
from sentivane.session import run_dir
from sentivane.sources.tables import POST_SCHEMA, STORED_SCHEMA, keyword_word_lists, stop_word_list

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
LINKS = "post_id long, kind string, target_post_id long, target_user_id long"
LABELLED = "polarity string, post_ref string, posted string, query string, handle string, text string"


def labelled(*rows):
    return [(polarity, str(i), None, None, None, text) for i, (polarity, text) in enumerate(rows)]


def post(post_id, user_id, minutes, text, lang="en"):
    at = START + dt.timedelta(minutes=minutes)
    return post_id, user_id, at, at, lang, text, None, None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    tables = {
        "train_posts": (labelled(("0", "Bad awful"), ("0", "bad awful"), ("4", "good great"), ("4", "good great"),
                                 ("5", "odd"), ("4", None)), LABELLED),
        "holdout_posts": (labelled(("0", "awful"), ("4", "great"), ("2", "good")), LABELLED),
        "post_feed": ([post(1, 7, 0, "good lumo"), post(2, 7, 59, "awful"), post(3, 7, 60, "great"),
                       post(4, 8, 5, "bad"), post(5, 7, 10, "")], POST_SCHEMA),
        "post_links": ([(4, "reply", 2, None), (4, "reply", 2, None), (1, "repost", None, 7)], LINKS),
        "stored_posts": ([(1.0, "good cameras", None, None), (1.0, "good cameras", None, None),
                          (0.0, "Awful the screen", None, None)], STORED_SCHEMA),
        "stop_words": ([("the",)], "word string"),
        "tracked_keywords": ([("Lumo",)], "keyword string"),
        "lemma_lexicon": ([("cameras", "camera")], "form string, lemma string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_training_below_the_threshold_fits_again_on_all_rows(spark, folder):
    saved = run_dir(spark, "test-model")
    row = jobs.train_job(spark, folder, model_path=saved).first()
    assert (row["train_rows"], row["test_rows"], row["rejected_rows"], row["retrained"]) == (4, 3, 2, True)
    assert row["holdout_accuracy"] == pytest.approx(200 / 3)
    classes = {r["label"]: (r["n_docs"], r["n_terms"]) for r in spark.read.parquet(f"{saved}/classes").collect()}
    assert classes == {0.0: (3, 7), 1.0: (3, 7), 2.0: (1, 1)}
    assert not jobs.train_job(spark, folder, threshold=50.0).first()["retrained"]


def test_author_capture_includes_the_start_and_not_the_end(spark, folder):
    got = feed.author_capture(spark, folder, [7], START, dt.timedelta(hours=1))
    assert sorted(r["post_id"] for r in got.collect()) == [1, 2, 4, 5]  # post 4 answers post 2


def test_author_job_scores_and_stores_posts_with_text(spark, folder):
    stored = run_dir(spark, "test-stored")
    got = jobs.author_scoring_job(spark, folder, 7, START, dt.timedelta(hours=1), stored_path=stored)
    assert {(r["post_id"], r["label"]) for r in got.collect()} == {(1, 1.0), (2, 0.0)}
    assert {tuple(r) for r in spark.read.parquet(stored).select("label", "text").collect()} == {
        (1.0, "good lumo"), (0.0, "awful")}


def test_captures_of_an_empty_feed_are_empty(spark, folder, tmp_path):
    spark.createDataFrame([], POST_SCHEMA).write.parquet(f"{tmp_path}/post_feed.parquet")
    spark.createDataFrame([], LINKS).write.parquet(f"{tmp_path}/post_links.parquet")
    assert feed.author_capture(spark, str(tmp_path)).count() == 0


def test_reports_name_the_class_of_each_post(spark, folder):
    want = {1: "positive", 2: "negative", 3: "positive", 4: "negative"}
    for report in (model.prediction_report, streams.stream_batch_report):
        assert {r["post_id"]: r["name"] for r in report(spark, folder).collect()} == want


def test_holdout_sample_shows_actual_and_predicted_classes(spark, folder):
    got = [(r["row_no"], r["actual"], r["predicted"])
           for r in model.holdout_sample(spark, folder).orderBy("row_no").collect()]
    assert got == [(1, "negative", "negative"), (2, "positive", "positive"), (3, "neutral", "positive")]


def test_order_sweep_counts_the_buckets_of_each_order(spark, folder):
    got = {r["ngram"]: (round(r["accuracy"], 2), r["buckets_used"])
           for r in model.ngram_order_sweep(spark, folder, (1, 2)).collect()}
    assert got == {1: (66.67, 4), 2: (66.67, 6)}


def test_word_lists_may_be_long(spark):
    words = spark.range(100_001).selectExpr("'w' || id AS word")
    assert len(stop_word_list(words)) == 100_001
    assert len(keyword_word_lists(words, "word")) == 100_001


def fitted_by_hand(examples):
    """Naive Bayes posteriors from ``(terms, {label: weight})``, and the weight of each class."""
    labels = sorted({c for _, weights in examples for c in weights})
    size = {c: sum(w[c] for _, w in examples if c in w) for c in labels}
    tf = {c: Counter() for c in labels}
    for terms, weights in examples:
        for c, w in weights.items():
            for term in terms:
                tf[c][term] += w

    def posterior(terms):
        score = {c: math.log(size[c] + 1) + sum(
            math.log(tf[c][t] + 1) - math.log(sum(tf[c].values()) + 2**20) for t in terms) for c in labels}
        total = sum(math.exp(s - max(score.values())) for s in score.values())
        return {c: math.exp(s - max(score.values())) / total for c, s in score.items()}

    return posterior, size


def test_unlabelled_posts_count_by_their_probability(spark, folder):
    settings = FeatureSettings(stop_words=("the",))

    def terms(*texts):
        rows = spark.createDataFrame([(t,) for t in texts], "text string").select(settings.terms("text").alias("t"))
        return [r["t"] for r in rows.collect()]

    known = list(zip(terms("bad awful", "bad awful", "good great", "good great"), [{0.0: 1}, {0.0: 1}, {1.0: 1}, {1.0: 1}]))
    unlabelled, holdout = terms("good lumo", "awful", "great", "bad"), terms("awful", "great", "good")
    saved = f"{run_dir(spark, 'test-model')}/model"
    got = jobs.semi_supervised_retrain(spark, folder, rounds=2, model_path=saved).orderBy("round").collect()
    posterior, size = fitted_by_hand(known)
    for number, row in enumerate(got):
        if number:
            posterior, size = fitted_by_hand(known + [(t, posterior(t)) for t in unlabelled])
        right = sum(max(p, key=p.get) == c for p, c in zip(map(posterior, holdout), (0.0, 1.0, 2.0)))
        assert tuple(row) == pytest.approx((number, size[0.0], size[1.0], 0, 100 * right / 3))
    assert len(got) == 3
    loaded = NaiveBayesModel.load(spark, saved).predict(spark.createDataFrame([("good lumo",)], "text string")).first()
    assert loaded["p_positive"] == pytest.approx(posterior(unlabelled[0])[1.0])
