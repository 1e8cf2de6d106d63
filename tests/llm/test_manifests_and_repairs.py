"""Merkle manifests, conversation repairs and quality scores against direct computations."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentivane.llm import dialogues, merkle, quality


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_of(leaves):
    """Levels of digests from the leaves to the root, computed in one go."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + 16])) for i in range(0, len(below), 16)])
    return levels


def beside(levels, at):
    found = []
    for level in levels[:-1]:
        first = at // 16 * 16
        found.append("".join(d for i, d in enumerate(level[first:first + 16], first) if i != at))
        at //= 16
    return "".join(found)


SIZES = {None: 3, "": 1, "a": 300, "b": 17, "ä": 16, "c": 257}


def test_manifest_equals_a_tree_built_in_one_go(spark):
    rows = [(source, i * 7 - 40, f"text {i} of {source}") for source, size in SIZES.items() for i in range(size)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame([(*r, "kept") for r in rows], "source string, doc_id long, text string, tree string")
    placed = merkle.manifest(table.withColumn("size", merkle.leaf_digest("doc_id", "text")), "size")
    found = {(r.source, r.doc_id): r for r in placed.select(
        "row.*", "digest", "root", "top", merkle.proof("way").alias("proof"),
        merkle.fold("digest", "way").alias("folded")).collect()}
    assert len(found) == len(rows)
    sources = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([sha(f"{len(str(i))}:{i}{len(t.encode())}:{t}") for own, i, t in sorted(
        r for r in rows if r[0] == s)]) for s in sources}
    over = tree_of([trees[s][-1][0] for s in sources])
    for s in sources:
        above = beside(over, sources.index(s))
        for at, (_, i, _) in enumerate(sorted(r for r in rows if r[0] == s)):
            r = found[s, i]
            assert (r.digest, r.root, r.top) == (trees[s][0][at], trees[s][-1][0], over[-1][0])
            assert r.proof == sha(beside(trees[s], at) + above)
            assert r.folded == r.top and r.tree == "kept"


def test_manifest_of_odd_tables(spark):
    leaf = merkle.leaf_digest("doc_id", "text")
    one = spark.createDataFrame([("a", 1, None)], "source string, doc_id long, text string")
    row = merkle.manifest(one, leaf).select("*", merkle.proof("way").alias("proof")).first()
    assert row.digest == row.root == row.top == sha("1:1-") and row.proof == sha("")
    assert merkle.manifest(one.limit(0), leaf).count() == 0
    same = merkle.manifest(one.union(one).union(one.withColumn("doc_id", F.lit(None).cast("long"))), leaf)
    assert {r.ok for r in same.select((merkle.fold("digest", "way") == F.col("top")).alias("ok")).collect()} == {True}
    assert same.count() == 3


def best_edits(codes):
    """The cheapest edits by comparing all ways, as (cost, letters)."""

    @lru_cache(None)
    def best(i, place, inserted):
        ways = [(0, "")] if i == len(codes) and place in (0, 3) else []

        def after(letter, cost, *state):
            if (rest := best(*state)) is not None:
                ways.append((cost + rest[0], letter + rest[1]))

        onward = {0: 2, 1: 2, 2: 3, 3: 2}[place]
        if inserted < 2:
            after("I", 3, i, onward, inserted + 1)
        if i < len(codes):
            fault, role = divmod(codes[i], 4)
            after("D", 4, i + 1, place, 0)
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                after("R", extra + 3, i + 1, onward, 0)
                if role == 0 and place == 0:
                    after("K", extra, i + 1, 1, 0)
                if role in (1, 2) and role + 1 == onward:
                    after("K", extra, i + 1, onward, 0)
        return min(ways, default=None)

    return best(0, 0, 0)


def test_edits_are_the_cheapest_and_first_in_order():
    chance = random.Random(4)
    for _ in range(2000):
        codes = bytes(chance.choice((0, 1, 1, 2, 2, 3, 5, 10, 13, 14)) for _ in range(chance.randrange(12)))
        assert dialogues.cheapest_edits(codes) == best_edits(codes), codes
    long = bytes(chance.choice((1, 2, 5, 13)) for _ in range(120))
    assert dialogues.cheapest_edits(long) == best_edits(long)


#: Made-up chat lines: conversation, turn, role, text.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hello!"), (1, 4, "user", "Hello?"),
    (2, None, "user", None), (2, 5, "user", "cut of"), (2, 5, "user", "cut of"), (2, 9, None, "Who am I?\n"),
    (None, 0, "assistant", "No question."), (3, 0, "user", " \t\n"),
]


def test_conversations_are_repaired_as_reported(spark):
    table = spark.createDataFrame([(*r, 0) for r in CHAT],
                                  "conv_id long, turn long, role string, text string, code int")
    edits = dialogues.find_edits(table)
    assert {r.conv_id: tuple(r)[1:] for r in edits.collect()} == {
        1: (1, 0, 1, 0, 0, 4, "KKKD"), 2: (3, 1, 1, 1, 3, 14, "DKDR"),
        None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 1, 0, 0, 0, 4, "D")}
    lines = dialogues.repaired(table, edits)
    found = {}
    for r in lines.collect():
        found.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert found[1] == ["system:Be kind.", "user:Hello?", "assistant:Hello!"]
    assert found[2] == ["user:cut of", "assistant:Who am I?\n"]
    assert found[None] == ["user:", "assistant:No question."] and 3 not in found
    assert {r.conv_id: r.sha256 for r in dialogues.digests(lines).collect()} == {
        c: sha("\n".join(own)) for c, own in found.items()}
    assert dialogues.find_edits(table.limit(0)).count() == 0
    assert dialogues.repaired(table.limit(0), edits.limit(0)).count() == 0


def test_very_long_conversations_are_streamed(spark):
    table = spark.range(30_001).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("line "), F.col("id").cast("string"), F.lit(".")).alias("text"))
    report = dialogues.find_edits(table).collect()
    assert [(r.gaps, r.illegal, r.cost, r.audit) for r in report] == [(0, 0, 3, "K" * 30_001 + "I")]


def test_quality_is_learned_from_labels_that_are_not_held_out(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghiklmnorstu", k=chance.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(600):
        good = i % 3 > 0
        chosen = chance.choices(words, k=chance.randrange(5, 200))
        rows.append((i, " ".join(chosen) if good else " | ".join(w.upper() + "!!" for w in chosen), int(good)))
    rows += [(None, "no id", 1), (1000, None, 1), (1001, "", 0)]
    docs = spark.createDataFrame([(*r[:2], 0) for r in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows + rows[:5]], "doc_id long, quality int")
    flipped = labels.select("doc_id", F.when(quality.held_out("doc_id"), 1 - F.col("quality")).otherwise(
        F.col("quality")).alias("quality"))
    model = quality.fit_quality(docs, labels)
    assert model == quality.fit_quality(docs, flipped)
    scores = docs.select("doc_id", quality.held_out("doc_id").alias("out"), quality.quality_score("text", model).alias(
        "score")).collect()
    truth = {r[0]: r[2] for r in rows}
    judged = [(r.score >= 0.3) == truth[r.doc_id] for r in scores if r.out and r.doc_id < 1000]
    assert len(judged) > 80 and np.mean(judged) > 0.95
    assert all(0 <= r.score <= 1 for r in scores)
    nothing = quality.fit_quality(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score("text", nothing)).collect()} == {0.5}
    assert docs.limit(0).select(quality.quality_score("text", model)).count() == 0


@pytest.mark.parametrize("text", ["", "a", "é" * 5000])
def test_pieces_come_from_the_whole_text(text):
    found = quality.pieces(text)
    assert len(found) <= 3 * quality.BLOCK + 2 and (len(found) > 0) == bool(text)
