"""Spark session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import uuid
import zipfile
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "postwave",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and aggregations from runtime sizes, merges small
    shuffle partitions and splits skewed ones, so hot accounts and hot languages do not
    pin a single task. Times are handled as UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Shuffle partitions sized from runtime statistics rather than a fixed count.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        # Window and deduplication state lives in RocksDB (off-heap, spills to disk)
        # and checkpoints only its changes.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_SETTING, checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs live below it, so that a lost
    executor or a restarted driver finds them again. On a cluster the folder must be set on
    the session and name a distributed file system. A single-machine session without one
    gets a new folder on its own disk. ``DataFrame.checkpoint`` uses the same folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its local disk is the whole cluster's storage.
        import tempfile
        root = tempfile.mkdtemp(prefix="postwave-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a shared folder "
            "before running jobs that checkpoint or write results")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/postwave/{job_name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a path pattern, in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Change settings of the session inside this block; they are restored on leaving it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def bound_batches(spark: SparkSession) -> None:
    """From now on Python workers of this session get about 8 MB at once, unless the session has a limit of its own.

    Spark's usual 64 MB, held several times over by each task and its worker, are too much where rows are whole texts.
    """
    if not spark.conf.get(BATCH_SETTING, None):
        spark.conf.set(BATCH_SETTING, "8m")


def stored(df: DataFrame, job_name: str) -> DataFrame:
    """``df`` written once to a new folder of the job and read back, for tables that are used again."""
    path = run_folder(df.sparkSession, job_name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Send this package to all Python workers, once per session, so that it need not be installed there."""
    package = os.path.dirname(os.path.abspath(__file__))
    name = f"{os.path.basename(package)}.zip"
    if not os.path.isdir(package) or any(path.endswith(f"/{name}") for path in spark.sparkContext.listFiles):
        return
    # Spark's own scratch folder, which it clears at the end of the session.
    folder = os.path.join(SparkFiles.getRootDirectory(), "packages")
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as archive:
        for parent, _, files in os.walk(package):
            for file in sorted(files):
                if not file.endswith(".pyc"):
                    path = os.path.join(parent, file)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(os.path.join(folder, name))
