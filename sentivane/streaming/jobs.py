"""Streaming jobs: featurise, score, report, de-duplicate and count the live feed.

Scoring on a stream reuses the batch scorer unchanged: featurisation is a
set of column expressions and the model is applied by ``mapInArrow`` with
the model table broadcast when the query starts, so the model stays fixed
for the life of the query. Writes go through per-batch ``foreachBatch``
folders that a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentivane.functions.records import geo_string
from sentivane.functions.text import keyword_hits
from sentivane.operators.bayes import FeatureSettings, NaiveBayesModel
from sentivane.operators.evaluation import prediction_report
from sentivane.operators.features import hashing_tf
from sentivane.operators.filters import keyword_filter, language_filter, nonempty_filter
from sentivane.streaming.feed import batch_writer

#: Micro-batch interval of the live scoring job.
LIVE_TRIGGER = "30 seconds"


FEATURE_KEYS = ["file", "seq", "post_id", "created_at", "latitude", "longitude"]


def stream_terms(stream: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Streamed rows with non-empty text and their classifier terms."""
    return nonempty_filter(stream).select(*FEATURE_KEYS, settings.terms("text").alias("terms"))


def featurize_batch(batch: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Bucket counts of one micro-batch: ``(file, seq, post_id, created_at, geo, bucket, tf)``.

    Runs inside ``foreachBatch`` and counts within each row; a row without
    terms keeps one row with null bucket and tf.
    """
    return hashing_tf(batch, FEATURE_KEYS, "terms", settings.num_buckets, outer=True)


def predict_stream(stream: DataFrame, model: NaiveBayesModel,
                   keep: Sequence[str] = ("post_id", "text", "created_at")) -> DataFrame:
    """Every streamed row with non-empty text, scored with the model fixed at start-up."""
    return model.predict(nonempty_filter(stream).select(*keep), text_col="text")


def stored_record(scored: DataFrame) -> DataFrame:
    """The stored stream layout: ``label, text, dtm, loc``."""
    return scored.select(F.col("prediction").alias("label"), "text",
                         F.col("created_at").alias("dtm"),
                         geo_string("latitude", "longitude").alias("loc"))


def start_scored_sink(scored: DataFrame, stored_path: str, report_path: str | None,
                      checkpoint: str, trigger: str | None = LIVE_TRIGGER,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Write each scored micro-batch as stored records, plus its prediction report.

    Both outputs of a batch go to ``batch_id=N`` folders that a replay
    overwrites, and the checkpoint records which batches are complete.
    """
    write_stored = batch_writer(stored_path, stored_record, files_per_batch)
    write_report = batch_writer(report_path, prediction_report) if report_path else None

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_stored(batch, batch_id)
            if write_report is not None:
                write_report(batch, batch_id)
        finally:
            batch.unpersist()

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def live_scoring(stream: DataFrame, model: NaiveBayesModel, keywords: Sequence[Sequence[str]],
                 lang: str = "en") -> DataFrame:
    """The live job's scored rows: English, non-empty, keyword-matching posts."""
    kept = keyword_filter(nonempty_filter(language_filter(stream, lang)), keywords)
    return model.predict(kept.select("post_id", "text", "created_at", "latitude", "longitude"),
                         text_col="text")


def keyword_posts(stream: DataFrame, keywords: Sequence[Sequence[str]]) -> DataFrame:
    """A row for each delivery and tracked keyword that it mentions."""
    return (stream.select("post_id", "received_at", "file_time", "file", "seq",
                          F.explode(keyword_hits(F.col("text"), keywords)).alias("keyword"))
            .where(F.col("keyword").isNotNull()))
