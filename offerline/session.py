"""Session settings and output locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for all date text, and adaptive
# execution so that joins on skewed keys are split and small sides are
# broadcast only after their real size is known. Rows can hold long texts, so
# batches for Python are bounded by size; executors and Python workers hold
# several at a time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


# The folder behind each DataFrame that ``materialize`` returned and that is still in use.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Snapshots, streaming checkpoints and lineage cuts all live below it, so
    that every executor sees the same files. The cluster configuration owns
    the setting. Only a local-mode session without it gets a scratch folder
    of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not be visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "snapshots and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="offerline-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(root: str, kind: str) -> str:
    """A fresh, never reused folder below ``root`` for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it read back.

    Used where one expensive intermediate (parsed observations, a loop's
    state) feeds many branches or rounds: it is computed once, and a lost
    executor resumes from the written files instead of the raw landings.
    Unlike ``DataFrame.checkpoint`` this computes the data a single time.
    """
    spark = df.sparkSession
    folder = new_run_dir(checkpoint_root(spark), "materialized")
    df.write.parquet(folder)
    written = spark.read.parquet(folder)
    _written[written] = folder
    return written


def write_result(df: DataFrame, name: str) -> DataFrame:
    """Write a job's result table to a new folder ``<name>/<run>`` below the
    shared checkpoint folder, and return it read back. The folder is the
    job's output, so it stays."""
    spark = df.sparkSession
    folder = new_run_dir(checkpoint_root(spark), name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def discard(*frames: DataFrame) -> None:
    """Delete the files that ``materialize`` wrote for these DataFrames.

    For intermediates that no later step reads, neither directly nor through
    a DataFrame made from them. Any other DataFrame is left alone.
    """
    for frame in frames:
        folder = _written.pop(frame, None)
        if folder:
            spark = frame.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
