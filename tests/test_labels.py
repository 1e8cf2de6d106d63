"""Suspect labels and latent truth, on made-up labels with known errors."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentivane.operators.labels import suspect_labels, true_labels
from sentivane.plans import labels as plans

SCORED = "id int, label double, p_negative double, p_positive double, p_neutral double"


def test_suspects_are_rows_whose_text_reaches_another_class(spark):
    rows = [(1, 0.0, 0.9, 0.1, 0.0), (2, 0.0, 0.7, 0.3, 0.0), (3, 1.0, 0.1, 0.9, 0.0), (4, 1.0, 0.8, 0.2, 0.0),
            (5, 0.0, 0.1, 0.3, 0.6), (6, 0.0, 0.3, 0.55, 0.15)]
    # On average 0.5 for label 0 and 0.55 for label 1; no row has label 2.
    got = suspect_labels(spark.createDataFrame(rows, SCORED)).select("id", "suggested", "confidence").collect()
    assert sorted(map(tuple, got)) == [(4, 0.0, 0.8), (6, 1.0, 0.55)]
    assert suspect_labels(spark.createDataFrame([], SCORED)).count() == 0


def test_truth_is_found_better_than_by_majority(spark):
    chance = random.Random(7)
    truth = {i: chance.choices([0.0, 1.0, 2.0], [0.5, 0.3, 0.2])[0] for i in range(1500)}
    right = {"careful": 0.95, "hasty": 0.55, "lazy": 0.5, "random": 0.34, "biased": None}
    votes = []
    for item, label in truth.items():
        for labeller, share in right.items():
            if share is None:  # says negative for every neutral item
                given = 0.0 if label == 2.0 else label if chance.random() < 0.8 else 1 - label
            else:
                given = label if chance.random() < share else chance.choice([c for c in (0.0, 1.0, 2.0) if c != label])
            votes.append((item, labeller, given))
    got = {r.item: r for r in true_labels(spark.createDataFrame(votes, "item int, labeller string, label double")).collect()}
    by_item = defaultdict(Counter)
    for item, _, given in votes:
        by_item[item][given] += 1
    majority = sum(c.most_common(1)[0][0] == truth[i] for i, c in by_item.items()) / len(truth)
    found = sum(got[i].label == truth[i] for i in truth) / len(truth)
    assert len(got) == len(truth) and found > 0.93 and found > majority + 0.05
    assert all(r.votes == 5 and 1 / 3 <= r.confidence <= 1 for r in got.values())


def test_odd_votes_have_defined_truths(spark):
    votes = spark.createDataFrame([(1, "a", 0.0), (1, "a", 0.0), (1, "b", 4.0), (2, None, 1.0)],
                                  "item int, labeller string, label double")
    assert true_labels(votes.limit(0)).count() == 0
    assert {r.item: r.votes for r in true_labels(votes.where("labeller is not null")).collect()} == {1: 2}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("labels")
    schema = "polarity string, post_ref string, posted string, query string, handle string, text string"
    rows = [("0" if i % 2 else "4", str(i), None, None, None, "bad awful" if i % 2 else "good great") for i in range(60)]
    rows += [("4", "71", None, "q", None, "Bad awful"), ("4", "71", None, "q", None, "Bad awful"),
             ("0", "73", None, None, None, "bad awful"), ("4", "73", None, "q", None, "bad awful")]
    for name in ("train_posts", "holdout_posts"):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{root}/stop_words.parquet")
    return str(root)


def test_audit_sets_wrong_labels_aside_and_fits_without_them(spark, folder, tmp_path):
    found = plans.label_audit_job(spark, folder, f"{tmp_path}/q", f"{tmp_path}/m", f"{tmp_path}/r")
    assert sorted((r.post_ref, r.text, r.label, r.suggested) for r in found.collect()) == [
        ("71", "bad awful", 1.0, 0.0)] * 2 + [("73", "bad awful", 1.0, 0.0)]
    assert {r.label: r.n_docs for r in spark.read.parquet(f"{tmp_path}/m/classes").collect()} == {0.0: 31, 1.0: 30}
    assert spark.read.parquet(f"{tmp_path}/r").where("accuracy > 90").count() == 2


def test_posts_with_contradicting_labels_get_the_one_that_fits(spark, folder):
    found = {r.post_ref: r for r in plans.true_post_labels(spark, folder).collect()}
    assert len(found) == 62
    assert (found["73"].label, found["73"].labels, found["73"].disputed) == (0.0, 2, True)
    assert found["1"].label == 0.0 and found["2"].label == 1.0 and not found["2"].disputed


def test_folds_follow_the_last_digit(spark):
    refs = spark.createDataFrame([("17",), ("x",), ("",), (None,)], "post_ref string")
    assert [r[0] for r in refs.select(plans.fold_of(F.col("post_ref"))).collect()] == [7, 0, 0, 0]
