"""Reading the input tables and the three small word lists.

Posts and labelled posts are large and stay distributed. The stop list, the
tracked keywords and the lemma lexicon are kept by hand and do not grow with the
posts. They are compiled into plan literals (a hashed ``InSet``, a small map),
which needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivane.functions.text import java_trim, keyword_words

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

STORED_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("dtm", T.TimestampType()),
    T.StructField("loc", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """The post feed with its declared schema."""
    return spark.read.schema(POST_SCHEMA).parquet(path)


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Distinct stop words, sorted, exactly as stored (comparison is case-sensitive)."""
    rows = stop_words.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def keyword_word_lists(keywords: DataFrame, column: str = "keyword") -> list[list[str]]:
    """Each distinct tracked keyword as its list of lower-cased words.

    Keywords are trimmed; case variants and repeats collapse into one entry.
    A keyword with several words matches only posts containing all of them.
    """
    words = keywords.select(keyword_words(java_trim(column)).alias("words"))
    rows = words.where(F.size("words") > 0).distinct().collect()
    return sorted({tuple(r[0]) for r in rows})


def lemma_map(lexicon: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """One lemma per form: both trimmed and lower-cased, the smallest lemma wins."""
    return (lexicon.select(F.lower(java_trim(form)).alias("form"), F.lower(java_trim(lemma)).alias("lemma"))
            .where(F.col("form").isNotNull() & (F.col("form") != "") & F.col("lemma").isNotNull())
            .groupBy("form").agg(F.min("lemma").alias("lemma")))
