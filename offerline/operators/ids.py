"""Surrogate ids and report positions without a single-partition sort.

New keys get increasing integer ids above every stored id, in the order of
the observation that first brought them. A global ``row_number`` would pull
every key into one task, so numbering is done level by level: keys are
counted per pull and per page, the pull counts are accumulated over the
(small) table of pulls, the page counts within each pull, and keys are
numbered only within their page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline import session as sess


def _preceding_sum(count: Column, window: Window) -> Column:
    return F.coalesce(
        F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).cast("long")


def assign_ids(keys: DataFrame, first: str, base: Column | int, id_col: str = "id") -> DataFrame:
    """Number ``keys`` from ``base + 1`` in the order of the struct ``first``.

    ``first`` is a struct column whose leading fields are ``run_id`` and
    ``page`` followed by finer order fields (for example ``pos`` and
    ``idx``); it must be distinct per row.
    """
    fields = keys.schema[first].dataType.fieldNames()
    finer = [F.col(first)[f] for f in fields[2:]]
    run, page = F.col(first)["run_id"], F.col(first)["page"]
    tagged = keys.withColumn("_run", run).withColumn("_page", page)

    per_page = tagged.groupBy("_run", "_page").agg(F.count(F.lit(1)).alias("_n"))
    per_run = per_page.groupBy("_run").agg(F.sum("_n").alias("_rn"))
    run_offsets = per_run.select(
        "_run", _preceding_sum(F.col("_rn"), Window.orderBy("_run")).alias("_run_off")
    )
    page_offsets = per_page.select(
        "_run", "_page",
        _preceding_sum(F.col("_n"), Window.partitionBy("_run").orderBy("_page")).alias("_page_off"),
    )
    within = Window.partitionBy("_run", "_page").orderBy(*finer)
    base_col = F.lit(base) if isinstance(base, int) else base
    return (
        tagged.withColumn("_k", F.row_number().over(within))
        .join(page_offsets, ["_run", "_page"])
        .join(run_offsets, "_run")
        .withColumn(id_col, (base_col + F.col("_run_off") + F.col("_page_off") + F.col("_k")).cast("long"))
        .drop("_run", "_page", "_k", "_page_off", "_run_off")
    )


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest id of a table, 0 when empty (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``, which must be a total order.

    The data is range-partitioned and sorted across tasks; each row records
    its partition and its place in the partition, and the result is written
    to the shared checkpoint folder so that these tags are fixed. Each
    partition's row count (one row per partition, a table bounded by the
    partition count and so safe to broadcast) gives its starting offset.
    """
    tagged = sess.materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid", "_first", _preceding_sum(F.col("_n"), Window.orderBy("_pid")).alias("_before")
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_before")
    )
