"""Near copies, shards, fingerprints, benchmark passages and token files on small tables."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentivane.llm import bpe, decontamination, idcoder, imatch, sharding, simhash, tokenfiles
from sentivane.operators.components import component_roots

DOCS = "doc_id long, text string, component string, fp int"


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (60, 61), (61, 60)]
    found = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    want = roots_of({n for link in links for n in link}, links)
    assert {r.a: r.root for r in found} == {a: root for a, root in want.items() if a != root}


@pytest.mark.parametrize("cell", [8, 4096])
def test_close_links_connect_what_all_pairs_connect(spark, cell):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    prints = {int(c) for c in centres}
    for c in centres:
        for flips in rng.integers(0, 64, (25, 3)):
            value = int(c) & (2**64 - 1)
            for f in flips:
                value ^= 1 << int(f)
            prints.add(value - 2**64 if value >> 63 else value)
    want = roots_of(prints, [(a, b) for a, b in combinations(prints, 2)
                             if ((a ^ b) & (2**64 - 1)).bit_count() <= 4])
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, cell=cell).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in links)
    assert roots_of(prints, [(r.a, r.b) for r in links]) == want


def test_near_duplicate_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base), (3, base + " end"), (9, "quite another text about nothing"), (None, base), (4, None), (5, " \n"),
            (9, "quite another text about nothing"), (None, "alone without an id here")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], DOCS)
    groups = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.id), str(r.component)) for r in groups) == sorted([
        ("7", "3"), ("3", "3"), ("None", "3"), ("9", "9"), ("9", "9"), ("4", "4"), ("5", "4"), ("None", "None")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "9", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_cheapest_flow_moves_least():
    assert sharding.cheapest_flow([10, 2], [6, 6], lambda i, j: int(i != j)) == {(0, 0): 6, (0, 1): 4, (1, 1): 2}
    # The dear first choice is taken back when it blocks a cheaper whole.
    costs = [[1, 2], [1, 9]]
    flow = sharding.cheapest_flow([5, 5], [5, 5], lambda i, j: costs[i][j])
    assert flow == {(0, 1): 5, (1, 0): 5}


def test_flow_of_many_files_costs_as_little_as_any_other():
    def least(sizes, room):
        """The fewest bytes that move, over all ways to send single bytes."""
        if not sizes:
            return 0
        i, rest = len(sizes) - 1, sizes[:-1]
        ways = [tuple(d) for d in np.ndindex(*[sizes[-1] + 1] * len(room)) if sum(d) == sizes[-1]]
        return min((sum(n for j, n in enumerate(d) if j != i) + least(rest, tuple(r - n for r, n in zip(room, d)))
                    for d in ways if all(n <= r for n, r in zip(d, room))), default=1000)

    rng = np.random.default_rng(8)
    for _ in range(25):
        sizes = rng.integers(1, 4, rng.integers(1, 5)).tolist()
        room = np.bincount(rng.integers(0, 2, sum(sizes) + 1), minlength=2).tolist()
        sent = sharding.flow_of_files(sizes, room, lambda i, j: int(i != j))
        assert [sum(sent[i].values()) for i in range(len(sizes))] == sizes
        assert all(sum(to.get(j, 0) for to in sent.values()) <= room[j] for j in range(2))
        assert sum(n for i, to in sent.items() for j, n in to.items() if i != j) == least(sizes, tuple(room))
    many = rng.integers(1, 10**9, 100_000).tolist()
    room = [sum(many) // 8 + 1] * 8
    sent = sharding.flow_of_files(many, room, lambda i, j: int(i != j))
    assert sum(map(len, sent.values())) <= len(many) + 8


def test_reshard_keeps_every_row_and_gapless_slots(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, F.repeat(
        F.lit("é"), (F.col("id") % 37).cast("int"))).alias("text"), F.lit("x").alias("slot"),
        *[F.col("id").alias(name) for name in ("block", "file", "first_slot", "_row", "row", "own")])
    docs.repartition(5, "doc_id").write.parquet(str(tmp_path / "t"))
    layout = sharding.reshard(spark, str(tmp_path / "t"), shards=4).toPandas()
    assert sorted(layout.doc_id) == list(range(500))
    assert (layout[["block", "file", "first_slot", "_row", "row", "own"]].eq(layout.doc_id, axis=0)).all(axis=None)
    sizes = layout.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 10
    for _, shard in layout.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_reshard_leaves_fitting_files_alone_and_takes_empty_tables(spark, tmp_path):
    for n in range(3):
        spark.createDataFrame([(n, "same size")], "doc_id int, text string").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "t"))
    layout = sharding.reshard(spark, str(tmp_path / "t"), shards=3)
    assert {f.split("/t/")[0] for f in layout.inputFiles()} == {f"file://{tmp_path}"}
    assert sorted((r.shard, r.slot) for r in layout.collect()) == [(0, 0), (1, 0), (2, 0)]
    spark.createDataFrame([], "doc_id int, text string").write.parquet(str(tmp_path / "none"))
    assert sharding.reshard(spark, str(tmp_path / "none"), shards=3).count() == 0


def test_equal_texts_have_equal_fingerprints_and_edits_change_a_part(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text if i % 2 else text.replace("w1 ", "new ")) for i in range(6)],
                                 "doc_id long, text string")
    signed = docs.select("doc_id", imatch.signature("text", imatch.band_lexicon(docs, commonest=1.0)).alias("s"))
    signs = {r.doc_id: r.s for r in signed.collect()}
    assert signs[1] == signs[3] and signs[0] == signs[4]
    differing = sum(a != b for a, b in zip(signs[0], signs[1]))
    assert 0 < differing <= 2


def test_only_equal_texts_without_common_terms_are_fully_alike(spark):
    texts = ["Der Hund, bellt!! (laut)", "der hund bellt laut", "rare words", "words rare", "quite another", "!!!", "??",
             "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = imatch.band_lexicon(docs.where("doc_id < 2"), commonest=1.0)
    assert len(lexicon) == 4
    signed = docs.select("doc_id", imatch.signature("text", lexicon).alias("s"))
    pairs = signed.alias("a").join(signed.alias("b"), F.expr("a.doc_id < b.doc_id")).select(
        "a.doc_id", "b.doc_id", imatch.likeness(F.col("a.s"), F.col("b.s"))).collect()
    assert {(a, b) for a, b, alike in pairs if alike == 1} == {(0, 1), (7, 8)}


def test_tiling_finds_reordered_passages(spark):
    words = [f"term{i}" for i in range(20)]
    item = " ".join(words)
    docs = spark.createDataFrame([
        (1, "before " + " ".join(words[10:]) + " between " + " ".join(words[:10]) + " after", "x", 0),
        (2, " ".join(words[:15]), "x", 0), (3, " ".join(words[::-1]), "x", 0), (4, None, "x", 0), (5, "", "x", 0),
        (6, item.upper() + "!", "x", 0), (7, "short one", "x", 0)], DOCS)
    items = spark.createDataFrame([(10, item), (11, "Short, one"), (12, None), (13, "")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [
        (1, 10, 1.0, 2), (6, 10, 1.0, 1), (7, 11, 1.0, 1)]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2, 3, 4, 5]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_tiles_equal_a_direct_search():
    rng = np.random.default_rng(9)
    for _ in range(150):
        item, doc = (rng.integers(low, 6, rng.integers(2, 20)).astype(np.uint64) for low in (1, 0))
        taken_item, taken_doc, want = set(), set(), []
        for width in range(min(len(item), len(doc)), 1, -1):
            for j in range(len(doc) - width + 1):
                for i in range(len(item) - width + 1):
                    own = set(range(i, i + width)), set(range(j, j + width))
                    if (item[i:i + width] == doc[j:j + width]).all() and not own[0] & taken_item and not own[1] & taken_doc:
                        taken_item, taken_doc = taken_item | own[0], taken_doc | own[1]
                        want.append((i, j, width))
        assert decontamination.tiles(item, doc, 2) == want


@pytest.mark.parametrize("ids", [[], [5], [0] * 9000, list(range(5000)), [7, 8, 9, 50_000] * 3000])
def test_coded_ids_come_back(ids):
    coded = idcoder.encode(np.array(ids, np.uint32))
    assert idcoder.decode(coded).tolist() == ids


def test_damage_is_noticed_and_named():
    coded = bytearray(idcoder.encode(np.arange(9000) % 977))
    coded[-40] ^= 255
    with pytest.raises(ValueError, match=r"damaged blocks: \[2\]"):
        idcoder.decode(bytes(coded))


def test_token_files_hold_all_documents_in_order(spark):
    tokenizer = bpe.shipped(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = tokenfiles.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = [None, "", "it's  two\n\n words ", "a\x1cb", "<|endoftext|> x", "naïve　😀 ", "\t tab"]
    rows = [(50 - i, t, "x", 0) for i, t in enumerate(texts * 3)] + [(None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = tokenfiles.read_documents(tokenfiles.write_segments(docs, tokenizer)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    text_of, at = dict(r[:2] for r in rows), 0
    for r in found:
        assert r.start == at and r.n_tokens == len(r.ids)
        assert r.ids == whole.encode(text_of[r.doc_id] or "", add_special_tokens=False).ids + [0]
        at += r.n_tokens


def test_new_words_are_encoded_together_with_the_same_ids():
    encoder = tokenfiles.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **how):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **how)

    encoder.tokenizer = Counting()
    letters = random.Random(5)
    words = ["".join(letters.choices("abcdeéöT", k=9)) for _ in range(4000)]
    marks = ["", ",", "...", "'s", "!x", "_", "\n\n", "  ", "½", "\u0301", "漢.", "<|endoftext|>"]
    texts = [" ".join(words), "".join(f" {w}{letters.choice(marks)}" for w in words), "Ġa Ġ. é,é"]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        if text is texts[0]:
            assert len(given) < 100


def test_known_words_are_not_encoded_again_beside_other_marks():
    encoder = tokenfiles.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode(["Plum pear fig&&& x\nPlum ###"])
    whole, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **how):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **how)

    encoder.tokenizer = Counting()
    text = "Plum&&& pear&&&\nPlum fig pear"
    assert encoder.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert not given


def test_texts_of_odd_characters_have_the_ids_of_the_whole_text():
    encoder = tokenfiles.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), remembered=500)
    some = random.Random(3)
    # Texts made up for the test, from words, marks and many kinds of white space.
    parts = ["a", "the", "don't", "'s", "Z9", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", "&&", "_", "é", "à", "漢", "😀", "½", "×", "\u0301",
             *"\x00\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u2029\u205f\u3000\u200b"]
    for _ in range(10):
        texts = [None, "", *("".join(some.choices(parts, k=some.randrange(30))) for _ in range(200))]
        want = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(texts)] == want


@pytest.mark.parametrize("repeats", [1, 6])
def test_uneven_ids_come_back_from_many_blocks(repeats):
    ids = np.tile(np.random.default_rng(2).zipf(1.2, 40_000) % 50_257, repeats)
    assert np.array_equal(idcoder.decode(idcoder.encode(ids)), ids)
