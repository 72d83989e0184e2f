"""Store tables over JDBC, for stores kept in a relational database.

Reads are split into ``partitions`` range queries on the integer ``id`` so
that executors read in parallel; writes append through Spark's batched JDBC
writer. The driver jar of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_store_table(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel slices of its ``id`` range."""
    return spark.read.jdbc(
        url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
        numPartitions=partitions, properties=properties or {},
    )


def write_store_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> None:
    """Append ``df`` to ``table`` with batched inserts from every partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
