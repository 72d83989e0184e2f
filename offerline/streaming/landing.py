"""A checkpointed stream of landings folded into complete snapshots.

Landed page and response files are read as file streams. Each micro-batch
first writes its own landings to ``landed/<source>/microbatch=<id>`` (overwritten
if the batch is replayed, so a replay lands the same rows once), then
builds the outputs from everything landed so far and writes them as a new
snapshot ``snapshots/batch=<id>/<attempt>`` whose manifest is written last.
The build is told which runs the batch touched and where the previous
complete snapshot is, so work that depends on one run only (parsing its
pages and responses into observations) is redone only for those runs.

Results are rebuilt from arrival-independent rules (every winner is chosen
by ``seq``), so any grouping of arrivals into batches, late landings of
older pulls, or a stop and restart from the checkpoint give the same final
snapshot as a batch run over the same landings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerline import session as sess
from offerline.sources.tables import read_if_present, snapshot_complete, write_snapshot

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
OFFER_RESPONSES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("requested", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
SCHEMAS = {"feed_pages": FEED_PAGES_SCHEMA, "offer_responses": OFFER_RESPONSES_SCHEMA}

# Every source travels in one envelope so that one stream carries them all.
ENVELOPE = [
    ("run_id", "bigint"), ("page", "int"), ("batch", "int"), ("requested", "array<string>"),
    ("fetched_at", "timestamp"), ("status", "int"), ("body", "string"),
]

@dataclass
class BatchContext:
    """What a micro-batch knows besides the landings: its id, the runs its
    landings belong to, and the latest complete snapshot before it."""

    batch_id: int
    touched_runs: DataFrame
    previous: str | None


Build = Callable[[SparkSession, dict[str, DataFrame], BatchContext], dict[str, DataFrame]]


def _envelope(df: DataFrame, source: str) -> DataFrame:
    cols = [
        (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in ENVELOPE
    ]
    return df.select(F.lit(source).alias("source"), *cols)


def landing_stream(spark: SparkSession, paths: dict[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """One stream of landings from file sources named by ``paths``."""
    stream = None
    for source, path in paths.items():
        reader = spark.readStream.schema(SCHEMAS[source])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        part = _envelope(reader.parquet(path), source)
        stream = part if stream is None else stream.unionByName(part)
    return stream


def landed(spark: SparkSession, root: str, sources: list[str]) -> dict[str, DataFrame]:
    """Everything landed so far, per source, in the source's own columns."""
    out = {}
    for source in sources:
        names = SCHEMAS[source].fieldNames()
        df = read_if_present(spark, f"{root}/landed/{source}")
        if df is None:
            out[source] = spark.createDataFrame([], SCHEMAS[source])
        else:
            out[source] = df.select(*[F.col(n).cast(SCHEMAS[source][n].dataType) for n in names])
    return out


def latest_snapshot(
    spark: SparkSession, root: str, names: list[str], before_batch: int | None = None
) -> str | None:
    """The complete snapshot of the highest batch id (below ``before_batch``
    when given), if any."""
    manifests = read_if_present(spark, f"{root}/snapshots/*/*/_manifest")
    if manifests is None:
        return None
    listing = manifests.select(F.input_file_name().alias("f")).distinct().collect()

    def batch_of(folder: str) -> int:
        return int(folder.split("batch=")[1].split("/")[0])

    folders = sorted({r["f"].split("/_manifest")[0] for r in listing}, key=batch_of)
    if before_batch is not None:
        folders = [f for f in folders if batch_of(f) < before_batch]
    for folder in reversed(folders):
        if snapshot_complete(spark, folder, names):
            return folder
    return None


def fold_batch(spark: SparkSession, root: str, sources: list[str], build: Build, outputs: list[str]):
    """The foreachBatch function: land the batch, then write a snapshot."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        for source in sources:
            rows = batch.filter(F.col("source") == source).drop("source")
            rows.write.mode("overwrite").parquet(f"{root}/landed/{source}/microbatch={batch_id}")
        everything = landed(spark, root, sources)
        context = BatchContext(
            batch_id=batch_id,
            touched_runs=sess.materialize(batch.select("run_id").distinct()),
            previous=latest_snapshot(spark, root, outputs, before_batch=batch_id),
        )
        outputs_df = build(spark, everything, context)
        folder = f"{root}/snapshots/batch={batch_id}/{uuid.uuid4().hex}"
        write_snapshot(spark, outputs_df, folder)

    return handle


def run(
    spark: SparkSession,
    paths: dict[str, str],
    root: str,
    build: Build,
    outputs: list[str],
    files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> str:
    """Process every landing available now and return the latest snapshot.

    ``root`` holds the stream checkpoint, the landed batches and the
    snapshots; running again with the same ``root`` resumes from the
    checkpoint and processes only new files.
    """
    stream = landing_stream(spark, paths, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(fold_batch(spark, root, list(paths), build, outputs))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if query.awaitTermination(timeout_seconds) is False:
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_seconds} s; run it again to resume")
    if query.exception() is not None:
        raise query.exception()
    folder = latest_snapshot(spark, root, outputs)
    if folder is None:
        raise ValueError(f"no complete snapshot under {root}")
    return folder
