"""Batch sinks: stored scored posts and the opinion digest text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sentivane.operators.filters import nonempty_filter


def append_scored_posts(scored: DataFrame, path: str, label_col: str = "label",
                        text_col: str = "text") -> None:
    """Append ``(label, text)`` rows to a Parquet folder; empty text is not written.

    Append mode only adds new files, so earlier runs' files are never rewritten.
    """
    rows = nonempty_filter(scored.select(scored[label_col].cast("double").alias("label"),
                                         scored[text_col].alias("text")))
    rows.write.mode("append").parquet(path)


def write_opinion_digest(opinions: DataFrame, path: str) -> None:
    """Write each class name, a newline, then its comma-joined phrases, as text.

    The digest has one row per class, so a single file is written. An
    existing folder at ``path`` is an error rather than being replaced.
    """
    from sentivane.operators.opinions import opinion_digest_lines

    opinion_digest_lines(opinions).coalesce(1).write.text(path)
