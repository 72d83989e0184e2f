"""Detail-request batching and the per-run offer cap.

Offers are requested in batches of 25 ids cut within each feed page, never
across pages. A run admits whole batches while fewer than ``cap`` offers came
before, so a run may overshoot the cap by up to one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_SIZE = 25
DEFAULT_CAP = 25


def batch_offers(entries: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per (run_id, page, batch) with its offer ids in feed order.

    A batch holds at most ``size`` ids, so collecting it is bounded."""
    return (
        entries.withColumn("batch", F.floor(F.col("pos") / size).cast("int"))
        .groupBy("run_id", "page", "batch")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "offer_id"))).alias("_ids"))
        .select(
            "run_id", "page", "batch",
            F.transform("_ids", lambda x: x["offer_id"]).alias("offer_ids"),
            F.size("_ids").cast("int").alias("size"),
        )
    )


def cap_offers(batches: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Batches admitted under the cap, with the offers that came before.

    The running total is a window per run over batch summaries (one small
    row per batch of 25 offers)."""
    before = Window.partitionBy("run_id").orderBy("page", "batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        batches.withColumn("offers_before", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long"))
        .filter(F.col("offers_before") < cap)
        .select("run_id", "page", "batch", "size", "offers_before")
    )


def batch_offers_sql(scan_sql: str) -> str:
    """Reference SQL (DuckDB) for the batches of a feed scan given as SQL."""
    return f"""
WITH scan AS ({scan_sql})
SELECT run_id, page, CAST(pos // {BATCH_SIZE} AS INTEGER) AS batch,
       list(offer_id ORDER BY pos) AS offer_ids, CAST(count(*) AS INTEGER) AS size
FROM scan GROUP BY run_id, page, pos // {BATCH_SIZE}
"""


def cap_offers_sql(scan_sql: str, cap: int = DEFAULT_CAP) -> str:
    """Reference SQL (DuckDB) for the batches admitted by the cap."""
    return f"""
WITH batches AS ({batch_offers_sql(scan_sql)}), counted AS (
    SELECT run_id, page, batch, size,
           CAST(coalesce(sum(size) OVER (PARTITION BY run_id ORDER BY page, batch
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offers_before
    FROM batches
)
SELECT * FROM counted WHERE offers_before < {cap}
"""
