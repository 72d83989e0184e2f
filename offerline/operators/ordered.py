"""Order-dependent steps within a key, without putting a key in one task.

A window partitioned by a key sends every row of that key to one task, so a
key holding a third of the rows (a recurring item) would make one task do a
third of the work. Here rows are range-partitioned on (key, order) instead,
which splits a hot key across consecutive partitions, and the step is done
within each partition. The only information that crosses a partition
boundary is each partition's last row, a table with one row per partition
that is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline import session as sess


def sorted_slices(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted on (key, order), written once so
    that each row keeps its partition ``_pid`` and place ``_mid``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sess.materialize(
        df.repartitionByRange(n, *key, *order)
        .sortWithinPartitions(*key, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )


def _same_key(key: list[str], other: str) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col(other)[k])
    return cond


def _structs_equal(key: list[str], a: str, b: str) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(a)[k].eqNullSafe(F.col(b)[k])
    return cond


def previous_values(df: DataFrame, key: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of
    the same key in (order) sequence, and ``has_prev``."""
    t = sorted_slices(df, key, order)
    w = Window.partitionBy("_pid", *key).orderBy("_mid")
    local = t.select(
        "*",
        *[F.lag(c).over(w).alias("_lag_" + c) for c in cols],
        (F.row_number().over(w) == 1).alias("_head"),
    )
    last = t.groupBy("_pid").agg(F.max_by(F.struct(*key, *cols), "_mid").alias("_last"))
    before = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_pl"))
    joined = local.join(F.broadcast(before), "_pid", "left")
    carry = F.col("_head") & F.col("_pl").isNotNull() & _same_key(key, "_pl")
    return joined.select(
        *df.columns,
        *[F.when(carry, F.col("_pl")[c]).otherwise(F.col("_lag_" + c)).alias("prev_" + c) for c in cols],
        (~F.col("_head") | carry).alias("has_prev"),
    )


def fill_forward(df: DataFrame, key: list[str], order: list[str], col: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``col`` of the same key up to and
    including each row, in (order) sequence."""
    t = sorted_slices(df, key, order)
    w = Window.partitionBy("_pid", *key).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = t.withColumn("_ff", F.last(col, ignorenulls=True).over(w))
    tails = local.groupBy("_pid").agg(
        F.max_by(F.struct(*key, "_ff"), "_mid").alias("_tail"),
        F.min_by(F.struct(*key), "_mid").alias("_headkey"),
    ).withColumn("_tailkey", F.struct(*[F.col("_tail")[k].alias(k) for k in key]))
    # Per partition: the last non-NULL value of its tail key over every
    # partition up to it (a key's partitions are consecutive). The value
    # carried into a partition is its predecessor's, when the predecessor
    # ended with the partition's head key.
    upto = tails.withColumn(
        "_upto",
        F.last(F.col("_tail")["_ff"], ignorenulls=True).over(
            Window.partitionBy("_tailkey").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    by_pid = Window.orderBy("_pid")
    into = upto.select(
        "_pid", "_headkey",
        F.lag("_tailkey").over(by_pid).alias("_prevtail"),
        F.lag("_upto").over(by_pid).alias("_prevupto"),
    ).select(
        "_pid", "_headkey",
        F.when(
            F.col("_prevtail").isNotNull() & _structs_equal(key, "_headkey", "_prevtail"),
            F.col("_prevupto"),
        ).alias("_in"),
    )
    joined = local.join(F.broadcast(into), "_pid", "left")
    is_head_key = _same_key(key, "_headkey")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_ff"), F.when(is_head_key, F.col("_in"))).alias(out),
    )


def rank_within(df: DataFrame, key: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each key in (order) sequence (ties in
    ``order`` get distinct consecutive numbers)."""
    t = sorted_slices(df, key, order)
    w = Window.partitionBy("_pid", *key).orderBy("_mid")
    local = t.withColumn("_local", F.row_number().over(w))
    per_part = local.groupBy("_pid").agg(
        F.max_by(F.struct(*key, "_local"), "_mid").alias("_tail"),
        F.min_by(F.struct(*key), "_mid").alias("_headkey"),
    ).withColumn("_tailkey", F.struct(*[F.col("_tail")[k].alias(k) for k in key]))
    # Rows of the tail key accumulated over consecutive partitions ending
    # with that key; a partition whose head key is the previous partition's
    # tail key starts counting after them.
    upto = per_part.withColumn(
        "_upto",
        F.sum(F.col("_tail")["_local"]).over(
            Window.partitionBy("_tailkey").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    by_pid = Window.orderBy("_pid")
    into = upto.select(
        "_pid", "_headkey",
        F.lag("_tailkey").over(by_pid).alias("_prevtail"),
        F.lag("_upto").over(by_pid).alias("_prevupto"),
    ).select(
        "_pid", "_headkey",
        F.when(
            F.col("_prevtail").isNotNull() & _structs_equal(key, "_headkey", "_prevtail"),
            F.col("_prevupto"),
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(into), "_pid", "left")
    offset = F.when(_same_key(key, "_headkey"), F.coalesce(F.col("_offset"), F.lit(0))).otherwise(F.lit(0))
    return joined.select(*df.columns, (F.col("_local") + offset).cast("long").alias(out))


def totals_before(df: DataFrame, key: list[str], order: list[str], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running totals of each key over the rows before each row, in (order) sequence.

    ``totals`` maps a new column to ("sum", "min" or "max", column). Each total is
    associative, so every slice is totalled by itself, and what a slice adds is
    handed on to the slices after it that go on with the same key. Without rows
    before, sums are 0 and other totals NULL.
    """
    merge = {"sum": lambda a, b: a + b, "min": F.least, "max": F.greatest}
    whole = {"sum": F.sum, "min": F.min, "max": F.max}
    blank = {"sum": lambda c: F.coalesce(c, F.lit(0)), "min": lambda c: c, "max": lambda c: c}
    t = sorted_slices(df, key, order)
    earlier = Window.partitionBy("_pid", *key).orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = t.select("*", *[blank[kind](whole[kind](c).over(earlier)).alias(out) for out, (kind, c) in totals.items()])
    # The total of the last key of each slice, then over all slices that key goes back to.
    per_key = t.groupBy("_pid", *key).agg(
        F.max("_mid").alias("_last"), *[blank[kind](whole[kind](c)).alias(out) for out, (kind, c) in totals.items()]
    )
    tails = per_key.groupBy("_pid").agg(
        F.max_by(F.struct(*totals), "_last").alias("_tail"), F.max_by(F.struct(*key), "_last").alias("_tailkey"),
        F.min_by(F.struct(*key), "_last").alias("_headkey"),
    )
    so_far = Window.partitionBy("_tailkey").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    by_pid = Window.orderBy("_pid")
    into = tails.select(
        "_pid", "_headkey", "_tailkey",
        F.struct(*[whole[kind](F.col("_tail")[out]).over(so_far).alias(out) for out, (kind, _) in totals.items()]).alias("_upto"),
    ).select("_pid", "_headkey", F.lag("_tailkey").over(by_pid).alias("_prevtail"), F.lag("_upto").over(by_pid).alias("_in")).filter(
        F.col("_prevtail").isNotNull() & _structs_equal(key, "_headkey", "_prevtail")
    ).drop("_prevtail")
    carried = F.col("_in").isNotNull() & _same_key(key, "_headkey")
    return local.join(F.broadcast(into), "_pid", "left").select(*df.columns, *[
        F.when(carried, merge[kind](F.col(out), F.col("_in")[out])).otherwise(F.col(out)).alias(out) for out, (kind, _) in totals.items()
    ])


def lower_median(df: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Per key, the lower median of the non-NULL ``value``s (the value at
    position ceil(n / 2) in ascending order), exactly, without gathering a
    key's values in one task."""
    present = df.filter(F.col(value).isNotNull()).select(*key, value)
    counts = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(present, key, [value], "_r")
    return (
        ranked.join(counts, key)
        .filter(F.col("_r") == F.ceil(F.col("_n") / 2))
        .select(*key, F.col(value).alias(out))
    )
