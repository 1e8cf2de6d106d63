"""Turn the documents of a folder into token ids for training, stage by stage.

Abusive documents go first, then near copies, then documents that contain
benchmark passages. Credentials in what remains are blotted out, and the last
stage encodes the texts. Each stage takes ``(spark, docs, folder)``; all but
the last return the columns of ``docs``, whatever other columns these have.

Defined results for odd input: a null or empty text is no abuse and holds no
benchmark item or credential; it stays null or empty, one such document is kept
as the others' near copy, and it has no ids. Of repeated rows one is kept. An empty
table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.llm import bpe, decontamination, secrets, simhash, toxicity
from sentivane.llm.queries import TOXIC_FROM
from sentivane.session import spread, written
from sentivane.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches the limit."""
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return spread(docs).where(toxicity.toxicity_score("text", model) < TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(spread(docs), width=4, distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(spread(docs), read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blot out credentials; ``n_chars``, if there is one, follows the new text."""
    clean = spread(docs).withColumn("text", secrets.redact_secrets("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, by the rank file in ``TOKENIZER_DIR``."""
    ranks = bpe.shipped(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return spread(docs).select("doc_id", bpe.token_ids("text", ranks).alias("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = written(stage(spark, docs, sf_dir), name)
    return docs
