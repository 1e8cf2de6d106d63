"""Hashed term-frequency features.

Terms come from :func:`sentivane.functions.text.extract_terms`; each term
falls in one of ``num_buckets`` buckets (:func:`term_bucket`). Buckets are
counted within each row, so long-format features ``(id, bucket, tf)`` need no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentivane.functions.hashing import NUM_BUCKETS, term_bucket
from sentivane.functions.text import bind, extract_terms


def term_buckets(terms: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Array of the bucket of every term, in term order."""
    terms = F.col(terms) if isinstance(terms, str) else terms
    return F.transform(terms, lambda t: term_bucket(t, num_buckets))


def bucket_counts(buckets: Column) -> Column:
    """Array of ``(bucket, tf)``, one for each distinct bucket of the array.

    Equal buckets stand together once sorted, so a count is the distance
    between the ends of two neighbouring runs.
    """
    def runs(b: Column) -> Column:
        places = F.when(F.size(b) > 0, F.sequence(F.lit(1), F.size(b)))
        last = F.filter(places, lambda i: (i == F.size(b)) | (F.get(b, i - 1) != F.get(b, i)))
        return bind(last, lambda ends: F.transform(ends, lambda end, n: F.struct(
            F.get(b, end - 1).alias("bucket"),
            (end - F.coalesce(F.get(ends, n - 1), F.lit(0))).cast("long").alias("tf"))))

    return bind(F.array_sort(buckets), runs)


def hashing_tf(df: DataFrame, id_cols: Sequence[str], terms_col: str = "terms",
               num_buckets: int = NUM_BUCKETS, outer: bool = False) -> DataFrame:
    """Counts per row and bucket, with the row's ``id_cols``; terms that collide in a bucket add up.

    With ``outer=True`` a row without terms keeps one row with null bucket
    and null ``tf`` (so it still counts as a document).
    """
    # explode_outer plus a filter on the generated column keeps the optimizer
    # from inferring a size filter that would copy the terms expression below.
    counts = bucket_counts(term_buckets(terms_col, num_buckets))
    exploded = df.select(*id_cols, F.explode_outer(counts).alias("_count"))
    if not outer:
        exploded = exploded.where(F.col("_count").isNotNull())
    return exploded.select(*id_cols, "_count.bucket", "_count.tf")


def post_terms(posts: DataFrame, stop_words: Sequence[str], ngram: int = 2,
               text_col: str = "text", name: str = "terms") -> DataFrame:
    """Add the classifier terms of each post; null text gives null terms."""
    return posts.withColumn(name, extract_terms(text_col, stop_words, ngram))


def labelled_examples(rows: DataFrame, stop_words: Sequence[str], ngram: int = 2,
                      num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Numbered labelled rows to ``row_no, label, text, bucket, tf``.

    ``rows`` holds ``row_no, label, text`` (text already normalised). A row
    without terms keeps one row with null bucket and tf.
    """
    with_terms = rows.select("row_no", "label", "text",
                             extract_terms("text", stop_words, ngram).alias("terms"))
    return hashing_tf(with_terms, ["row_no", "label", "text"], "terms", num_buckets, outer=True)
