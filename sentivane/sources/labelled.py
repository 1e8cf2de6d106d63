"""Labelled posts: six string fields, validated into ``(label, text)`` examples.

Labelled files hold ``polarity, post_ref, posted, query, handle, text`` and
are always read with that declared schema, never by header or inference.
Rows are accepted when the trimmed polarity is one of the known codes and
the trimmed text is not empty; everything else goes to a quarantine table
with a reason, so bad rows are counted rather than crashing a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentivane.functions.text import java_trim, normalize_text
from sentivane.sources.ordering import with_file_order_number

LABELLED_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("polarity", "post_ref", "posted", "query", "handle", "text")
])

# Polarity codes and the class each stands for: 0 negative, 1 and 4 positive, 2 neutral.
DEFAULT_LABEL_MAP = {"0": 0.0, "1": 1.0, "2": 2.0, "4": 1.0}


def read_labelled(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read labelled rows with the six-string schema from Parquet or quoted CSV.

    CSV follows RFC 4180 quoting: doubled quotes inside a field and quoted
    commas, tabs and newlines stay part of the field. Short rows get nulls.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.schema(LABELLED_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(*paths)
    if fmt == "csv":
        return reader.options(header=False, quote='"', escape='"', multiLine=True,
                              mode="PERMISSIVE").csv(paths)
    raise ValueError(f"unsupported labelled format: {fmt}")


def _polarity_label(polarity: F.Column, label_map: Mapping[str, float]) -> F.Column:
    code = java_trim(polarity)
    expr = None
    for key, value in label_map.items():
        expr = F.when(code == key, F.lit(float(value))) if expr is None else \
            expr.when(code == key, F.lit(float(value)))
    return expr


def _accepted_condition(label: F.Column, text: F.Column) -> F.Column:
    return label.isNotNull() & text.isNotNull() & (java_trim(text) != "")


def labelled_rows(raw: DataFrame, label_map: Mapping[str, float] = DEFAULT_LABEL_MAP,
                  numbered: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted rows as ``post_ref, label, text`` (text trimmed and lower-cased) and the columns ``keep``.

    With ``numbered=True`` a ``row_no`` column gives each accepted row's
    1-based position in file order; ``raw`` must then come straight from
    :func:`read_labelled`.
    """
    label = _polarity_label(F.col("polarity"), label_map)
    accepted = raw.where(_accepted_condition(label, F.col("text")))
    if numbered:
        accepted = with_file_order_number(accepted, "row_no")
        return accepted.select("row_no", "post_ref", label.alias("label"),
                               normalize_text("text").alias("text"), *keep)
    return accepted.select("post_ref", label.alias("label"), normalize_text("text").alias("text"), *keep)


def labelled_rejects(raw: DataFrame, source: str,
                     label_map: Mapping[str, float] = DEFAULT_LABEL_MAP) -> DataFrame:
    """Rows that cannot become examples, with ``source`` and a ``reason``.

    ``missing_text``: text is null (short or wholly empty rows).
    ``bad_polarity``: the trimmed polarity is not a known code.
    ``empty_text``: the polarity is valid but the trimmed text is empty.
    """
    label = _polarity_label(F.col("polarity"), label_map)
    reason = (F.when(F.col("text").isNull(), "missing_text")
              .when(label.isNull(), "bad_polarity")
              .when(java_trim("text") == "", "empty_text"))
    return (raw.select(F.lit(source).alias("source"), "polarity", "post_ref", "text",
                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def union_examples(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Bag union of accepted training and hold-out rows, tagged by ``source``."""
    return (train.select(F.lit("train").alias("source"), "post_ref", "label", "text")
            .unionByName(holdout.select(F.lit("holdout").alias("source"),
                                        "post_ref", "label", "text")))
