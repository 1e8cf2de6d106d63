"""The operations of this package applied to whole tables, with production settings.

Each function takes a session and a folder of tables and returns one row per
document (or page) unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivane.llm import (
    bpe,
    decontamination,
    licences,
    quality,
    secrets,
    sharding,
    simhash,
    tokenfiles,
    toxicity,
    urls,
)
from sentivane.session import spread
from sentivane.sources.tables import read_table, table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and whole texts of all documents, spread over the cores."""
    return spread(read_table(spark, folder, "documents").select("doc_id", "text"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each text: counts and digest of the base kinds, and all spans."""
    return (documents(spark, folder).select("doc_id", secrets.secret_report("text").alias("found"))
            .select("doc_id", "found.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id in its group of near copies."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), width=4, distance=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def encode_bytes(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each text's ids and of the bytes decoded from them.

    ``vocabulary`` is a folder of tokenizer files, by default ``TOKENIZER_DIR``.
    """
    ranks = bpe.shipped(spark, f"{vocabulary or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return (documents(spark, folder).select("doc_id", bpe.round_trip_digest("text", ranks).alias("d"))
            .select("doc_id", "d.*"))


#: From this score on a text counts as abusive.
TOXIC_FROM = 0.7


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's toxicity by a model fitted on the labels that are not held out."""
    model = toxicity.fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = documents(spark, folder).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"),
        toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


#: From this score on a text counts as good.
GOOD_FROM = 0.3


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's quality by a model fitted on the labels that are not held out."""
    model = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = documents(spark, folder).select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest site rule, else by its terms."""
    pages = spread(read_table(spark, folder, "pages").select("page_id", "url"))
    parts = pages.select("page_id", "url", urls.host("url").alias("host"), urls.path("url").alias("path"))
    ruled = parts.select("*", urls.site_rule(F.col("host"), F.col("path")).alias("by_site"),
                         urls.vocabulary_verdict("url").alias("by_terms"))
    return ruled.select("page_id", "host", "path", F.col("by_site.rule").alias("rule"),
                        F.coalesce("by_site.verdict", "by_terms.verdict").alias("verdict"),
                        F.col("by_terms.n_strict").alias("n_strict"), F.col("by_terms.n_soft").alias("n_soft"))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, moving as few bytes as possible."""
    layout = sharding.reshard(spark, table_path(folder, "documents"), shards=8)
    return layout.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Set phrases and licence texts found in each document."""
    docs = documents(spark, folder)
    return (docs.select("doc_id", licences.licence_report("text", licences.rare_first(docs)).alias("found"))
            .select("doc_id", "found.*"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item whose words it contains, in any order of passages."""
    return decontamination.contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as coded token ids in the order of ids, and read the files back."""
    tokenizer = bpe.shipped(spark, f"{vocabulary or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    segments = tokenfiles.write_segments(read_table(spark, folder, "documents"), tokenizer)
    return tokenfiles.read_documents(segments, with_ids=False)
