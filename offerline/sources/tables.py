"""Reading and writing the relational tables and landed responses.

Tables are Parquet datasets named ``<folder>/<table>.parquet``. A snapshot
is a folder holding one dataset per table plus a ``_manifest`` dataset that
is written last: readers treat a snapshot as complete only when the manifest
lists every table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerline import session as sess

LANDED_TABLES = ("feed_pages", "offer_responses", "photo_files")
STORED_TABLES = (
    "stored_items",
    "stored_deals",
    "stored_brands",
    "stored_categories",
    "stored_deal_categories",
    "stored_item_brands",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; the session is set to UTC first."""
    sess.prepare(spark)
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = sess.prepare(spark)
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def write_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, parallel_writes: int = 4
) -> str:
    """Write every table under ``folder`` and then the manifest.

    Tables are written as concurrent Spark jobs (up to ``parallel_writes``
    at a time) so that small tables do not leave the cluster idle. Each
    table is written in full before the manifest, so a reader that finds
    the manifest finds every table complete. ``folder`` must be new.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("errorifexists").parquet(table_path(folder, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        list(pool.map(write, tables.items()))
    manifest = spark.createDataFrame([(name,) for name in tables], "table string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/_manifest")
    return folder


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if no such path exists. Any other
    failure is raised, so unreadable data is never taken for missing data."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def snapshot_complete(spark: SparkSession, folder: str, names: Iterable[str]) -> bool:
    """True when the snapshot's manifest exists and lists every name."""
    manifest = read_if_present(spark, f"{folder.rstrip('/')}/_manifest")
    return manifest is not None and set(names) <= {r["table"] for r in manifest.collect()}


def read_snapshot(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read a complete snapshot; raise when it is incomplete."""
    names = list(names)
    if not snapshot_complete(spark, folder, names):
        raise ValueError(f"snapshot {folder} is incomplete")
    return {name: read_table(spark, folder, name) for name in names}
