"""The corpus pipeline, stage by stage, on made-up documents with missing, repeated and planted texts."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp int, root string"
chance = random.Random(11)


def prose(seed, count=80):
    words = random.Random(seed)
    return " ".join("".join(words.choices("aeioulnrst", k=words.randrange(2, 9))) for _ in range(count))


#: Made-up abuse, benchmark item and credential.
ABUSE = "you are a worthless idiot, you pathetic moron. "
ITEM = prose(500, 30)
SECRET = "password = hunter2hunter2"
TEXTS = {1: prose(1), 2: prose(1) + " end", 3: prose(3), 4: prose(4) + " " + ABUSE * 3, 5: f"{prose(5)} {ITEM} {prose(6)}",
         6: f"{prose(7)}\n{SECRET}\n{prose(8)}", 7: None, 8: "", 9: prose(3)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "s", len(t or ""), 0, "x") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_each_stage_keeps_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 5, 6, 7, 8, 9], [1, 3, 5, 6, 7], [1, 3, 6, 7], [1, 3, 6, 7]]
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert texts[1][0] == TEXTS[1] and "hunter2" not in texts[6][0] and texts[6][1] == len(texts[6][0])
    ids = {r.doc_id: r.ids for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()}
    assert ids[7] == [] and len(ids[1]) > 80
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(ids)


def test_an_empty_table_passes_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
