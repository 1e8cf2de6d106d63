"""Session settings, the shared work folder and intermediate tables.

Every job in the package runs on a caller-owned ``SparkSession``. The helpers
here only read its settings, with one exception: a local session that has no
``spark.checkpoint.dir`` gets a fresh folder under the system temp directory,
which is what tests and single-machine runs want. On a cluster an unset
checkpoint folder is an error, because intermediate tables must live on
storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Intermediate folders made by this process and not yet removed.
_MADE: set[str] = set()

#: Settings this package is tuned for. AQE coalesces the many small shuffle
#: partitions of the model tables and splits skewed ones (the promotional
#: author); UTC keeps day boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sentivane",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="sentivane-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of ``name``."""
    base = work_dir(spark).rstrip("/")
    folder = f"{base}/{name}-{uuid.uuid4().hex}"
    _MADE.add(folder)
    return folder


def own_dir(folder: str) -> str:
    """Note that this run is about to make ``folder``, so that it may delete it later."""
    _MADE.add(folder)
    return folder


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``run_dir`` made in this process, on whatever store it lies."""
    if folder not in _MADE:
        raise ValueError(f"{folder} was not made by this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.discard(folder)


def remove_run_dirs(spark: SparkSession) -> None:
    """Delete every intermediate folder this process still has.

    Call it when no DataFrame returned by a job is needed any more: results
    may still read the tables in these folders.
    """
    for folder in list(_MADE):
        remove_run_dir(spark, folder)


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new shared folder and read it back: ``(table, folder)``.

    This cuts the lineage like a checkpoint but computes ``df`` only once,
    and the table survives the loss of any executor.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def spread(df: DataFrame, scan: DataFrame | None = None,
           min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before CPU-heavy work.

    A scan yields one task per file split, and a small file with a single
    row group is a single split. When the file scan ``scan`` (``df`` itself
    by default) has fewer splits than the cluster has cores, the rows of
    ``df`` are dealt round-robin across that many partitions; a large input
    already has more splits than cores and is left as it is, so no shuffle
    is added at scale. Counting a plain scan's splits runs no job.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if (scan if scan is not None else df).rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
