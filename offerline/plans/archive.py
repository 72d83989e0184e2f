"""Archiving: long-ended deals leave the store together with what only they use."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.plans.ingest import stored_tables
from offerline.sources.tables import Tables, write_snapshot

ARCHIVED_TABLES = ["deals", "items", "deal_categories", "item_brands"]


def archive_store(stored: dict[str, DataFrame], before: datetime) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(archived, remaining) rows of the four tables that deals bring with them.

    Deals that expired before the given instant go, and so do items that only such deals
    offer, and the links of both. Deals without an expiry, items without deals and links that
    name no archived row stay. Each row is in exactly one of the two results, unchanged.
    """
    ended = F.coalesce(F.col("timestamp_expires") < F.timestamp_seconds(F.lit(before.timestamp())), F.lit(False))
    deals = stored["deals"]
    gone_deals = sess.materialize(deals.filter(ended).select("id"))
    unused = deals.groupBy(F.col("id_items").alias("id")).agg(F.bool_and(ended).alias("unused")).filter("unused")
    gone_items = sess.materialize(stored["items"].join(unused, "id", "left_semi").select("id"))
    archived, remaining = {"deals": deals.filter(ended)}, {"deals": deals.filter(~ended)}
    for name, column, gone in (("items", "id", gone_items), ("deal_categories", "id_deals", gone_deals), ("item_brands", "id_items", gone_items)):
        named = gone.select(F.col("id").alias(column))
        archived[name] = stored[name].join(named, column, "left_semi")
        remaining[name] = stored[name].join(named, column, "left_anti")
    return archived, remaining


def archive_store_job(
    spark: SparkSession, tables_dir: str, before: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Write the archived rows and the remaining store as two snapshots; returns what was archived."""
    archived, remaining = archive_store(stored_tables(Tables(spark, tables_dir)), before)
    root = sess.checkpoint_root(spark)
    folder = write_snapshot(spark, archived, sess.new_run_dir(root, "archive"))
    write_snapshot(spark, remaining, sess.new_run_dir(root, "archived_store"))
    rows = [spark.read.parquet(f"{folder}/{name}.parquet").select(F.lit(name).alias("target"), "id") for name in ARCHIVED_TABLES]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


# Reference SQL (DuckDB): the rows that the default date archives.
ARCHIVE_STORE_SQL = """
WITH deals AS (SELECT *, coalesce(timestamp_expires < TIMESTAMPTZ '2026-06-01 00:00:00+00', FALSE) AS ended FROM stored_deals),
items AS (
    SELECT id FROM stored_items i WHERE EXISTS (SELECT 1 FROM deals WHERE id_items = i.id AND ended)
    AND NOT EXISTS (SELECT 1 FROM deals WHERE id_items = i.id AND NOT ended)
)
SELECT 'deals' AS target, id FROM deals WHERE ended
UNION ALL SELECT 'items', id FROM items
UNION ALL SELECT 'deal_categories', id FROM stored_deal_categories WHERE id_deals IN (SELECT id FROM deals WHERE ended)
UNION ALL SELECT 'item_brands', id FROM stored_item_brands WHERE id_items IN (SELECT id FROM items)
"""
