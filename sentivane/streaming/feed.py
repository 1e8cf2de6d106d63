"""Streaming reads of the post feed and exactly-once Parquet output.

The feed is read as a file stream with its declared schema; files are taken
in arrival order and progress is tracked in a checkpoint, so a restarted
query resumes where it stopped and delivers no file twice.

Output goes through ``foreachBatch``: each micro-batch overwrites its own
``batch_id=N`` folder. A batch replayed after a crash rewrites the same
folder instead of appending a second copy, and readers of the parent folder
see every batch as a partition.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sentivane.session import local_path
from sentivane.sources.tables import POST_SCHEMA

BATCH_COLUMN = "batch_id"


def post_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None,
                with_position: bool = False) -> DataFrame:
    """The post feed as an unbounded stream with the declared post schema.

    ``folder`` is watched for new files; ``file_glob`` restricts which file
    names belong to the feed (for a folder shared with other tables). With
    ``with_position=True`` each row also has its 0-based position ``seq`` in
    its file, the ``file`` and the time ``file_time`` at which that was written.
    """
    reader = spark.readStream.schema(POST_SCHEMA)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if with_position:
        stream = stream.select(F.col("_metadata.row_index").alias("seq"),
                               F.col("_metadata.file_path").alias("file"),
                               F.col("_metadata.file_modification_time").alias("file_time"),
                               *POST_SCHEMA.names)
    return stream


def feed_location(path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a feed stored at ``path``.

    A feed written as a folder of files is watched as it is; a feed that is a
    single local file is watched through its parent folder, restricted to
    that file name.
    """
    local = local_path(path)
    if "://" in path and not path.startswith("file:"):
        return path, None
    if os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return path, None


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 files_per_batch: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``, replacing it."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        if files_per_batch is not None:
            out = out.coalesce(files_per_batch)
        out.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every batch written by :func:`batch_writer`, without the batch column.

    A stream that never produced a batch leaves no folder; with ``schema``
    given that reads as an empty table.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields)
                                            + [T.StructField(BATCH_COLUMN, T.LongType())]))
    try:
        return reader.parquet(path).drop(BATCH_COLUMN)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


HOUR_COLUMN = "received_hour"


def first_only_writer(path: str, keys: list[str], within_hours: int = 6) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes only the first row ever delivered for ``keys``.

    Within a batch, the first row is the one in the earliest file and place.
    Keys that earlier batches wrote are left out. Deliveries of one key are at
    most ``within_hours`` apart in ``received_at``, and output is filed by that
    hour first and by batch below it, so only the folders of the hours around the
    batch's own rows are listed and read again, however many batches there were.
    Nothing depends on the order in which files arrive, and a replayed batch
    replaces its own output.
    """
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = [c for c in batch.columns if c not in ("seq", "file", "file_time")]
        hour = F.floor(F.unix_seconds("received_at") / 3600)
        firsts = (batch.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct("file_time", "file", "seq")).alias("r"))
                  .select("r.*").withColumn(HOUR_COLUMN, hour))
        hours = batch.select(hour.alias("hour")).distinct().collect()
        near = {h["hour"] + i for h in hours if h["hour"] is not None for i in range(-within_hours, within_hours + 1)}
        names = ",".join([*map(str, sorted(near)), "__HIVE_DEFAULT_PARTITION__"])
        schema = T.StructType([*firsts.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        try:
            earlier = (spark.read.schema(schema).option("basePath", base)
                       .parquet(f"{base}/{HOUR_COLUMN}={{{names}}}").where(F.col(BATCH_COLUMN) < batch_id))
            firsts = firsts.join(earlier.select(*keys), keys, "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        (firsts.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(HOUR_COLUMN, BATCH_COLUMN).parquet(base))

    return write


def run_first_trigger(query: StreamingQuery) -> None:
    """Stop a query once its first trigger, which takes all that is available, is done."""
    try:
        while query.isActive and query.status["message"] != "Waiting for next trigger":
            time.sleep(0.1)
    finally:
        query.stop()
    if (error := query.exception()) is not None:
        raise error


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop (raising the query's error, if any)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
