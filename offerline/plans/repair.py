"""Repair of the store: rows that a unique key would have kept apart become one.

The stored tables enforce no keys, so earlier loads left the same item, deal, brand,
category or link on several rows, and references to rows that do not exist. Tables are
repaired in the order of their references: an id that is merged away is replaced
wherever another table names it, before the rows of that table are compared themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import merge
from offerline.plans.ingest import STORE_SCHEMAS, stored_tables
from offerline.sources.tables import Tables, write_snapshot

REMOVED_COLUMNS = ["target", "id", "reason", "kept_id"]


def merge_rows(table: DataFrame, key: list[str], latest: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row for each key, and (id, kept_id) of the rows merged into another.

    The row keeps the smallest id and that row's values, but for the ``latest``
    columns, which come from the largest id. Rows with a null in the key stay as they are.
    """
    whole = F.lit(True)
    for column in key:
        whole = whole & F.col(column).isNotNull()
    first = [c for c in table.columns if c not in (*key, *latest, "id")]
    # Written before the join, so that Spark can split a key that very many rows share.
    groups = sess.materialize(table.filter(whole).groupBy(*key).agg(
        F.min("id").alias("kept_id"), F.count("*").alias("n"),
        *([F.min_by(F.struct(*first), "id").alias("first")] if first else []),
        *([F.max_by(F.struct(*latest), "id").alias("last")] if latest else []),
    ))
    merged = groups.select(
        F.col("kept_id").alias("id"), *key, *[F.col("first")[c].alias(c) for c in first], *[F.col("last")[c].alias(c) for c in latest]
    )
    repeated = groups.filter("n > 1").select(*key, "kept_id")
    away = table.select("id", *key).join(repeated, key).filter("id != kept_id").select("id", "kept_id")
    return merged.unionByName(table.filter(~whole)), sess.materialize(away)


def follow(table: DataFrame, column: str, rows: DataFrame, away: DataFrame) -> DataFrame:
    """``column`` naming the kept row where it named a merged one, and null where it names none.

    ``rows`` are those that the column refers to, before they were merged.
    """
    known = sess.materialize(
        rows.select("id").join(away, "id", "left").select(F.col("id").alias(column), F.coalesce("kept_id", "id").alias("_kept"))
    )
    return table.join(known, column, "left").withColumn(column, F.col("_kept")).drop("_kept").select(*table.columns)


def repair_store(stored: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six repaired tables, and one row for each stored row removed.

    Items and deals are one row for each source id, brands and categories for each
    label key (see ``functions.label_key``), deal categories for each pair and item
    brands for each item. Links with a missing end are removed as ``dangling``, other
    references to missing rows become null. Repairing the result removes nothing.
    """
    removed = []

    def note(target: str, rows: DataFrame, reason: str) -> None:
        kept = F.col("kept_id") if reason == "merged" else F.lit(None).cast("bigint")
        removed.append(rows.select(F.lit(target).alias("target"), "id", F.lit(reason).alias("reason"), kept.alias("kept_id")))

    def merged(target: str, table: DataFrame, key: list[str], latest: list[str]) -> tuple[DataFrame, DataFrame]:
        result, away = merge_rows(table, key, latest)
        note(target, away, "merged")
        return result, away

    def linked(target: str, ends: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
        table = stored[target]
        for column, (rows, away) in ends.items():
            table = follow(table, column, rows, away)
        table = sess.materialize(table)
        broken = " OR ".join(f"{column} IS NULL" for column in ends)
        note(target, table.filter(broken), "dangling")
        return table.filter(f"NOT ({broken})")

    items, items_away = merged("items", stored["items"], ["source_item_id"], merge.ITEM_VALUE_COLUMNS)
    brands, brands_away = merged("brands", sess.materialize(merge.with_label_key(stored["brands"])), ["label_key"], ["label"])
    categories, categories_away = merged("categories", sess.materialize(merge.with_label_key(stored["categories"])), ["label_key"], [])
    categories = follow(categories, "id_parent_category", stored["categories"], categories_away)
    deals, deals_away = merged("deals", stored["deals"], ["source_offer_id"], merge.DEAL_LAST_COLUMNS)
    deals = follow(deals, "id_items", stored["items"], items_away)
    deal_categories, _ = merged("deal_categories", linked("deal_categories", {
        "id_deals": (stored["deals"], deals_away), "id_categories": (stored["categories"], categories_away),
    }), ["id_deals", "id_categories"], [])
    item_brands, _ = merged("item_brands", linked("item_brands", {
        "id_items": (stored["items"], items_away), "id_brands": (stored["brands"], brands_away),
    }), ["id_items"], ["id_brands"])
    result = {
        "items": items, "deals": deals, "brands": brands, "categories": categories,
        "deal_categories": deal_categories, "item_brands": item_brands,
    }
    report = removed[0]
    for rows in removed[1:]:
        report = report.unionByName(rows)
    return {name: table.select(*STORE_SCHEMAS[name]) for name, table in result.items()}, report


def repair_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a snapshot of the store without duplicate rows and broken links, and return what was removed."""
    repaired, removed = repair_store(stored_tables(Tables(spark, tables_dir)))
    write_snapshot(spark, repaired, sess.new_run_dir(sess.checkpoint_root(spark), "repaired"))
    return removed


_KEY = "lower(strip_accents(rtrim(label, ' ')))"

# Reference SQL (DuckDB): the rows that a repair removes.
REPAIR_STORE_SQL = f"""
WITH items AS (SELECT id, coalesce(min(id) FILTER (source_item_id IS NOT NULL) OVER (PARTITION BY source_item_id), id) AS kept FROM stored_items),
deals AS (SELECT id, coalesce(min(id) FILTER (source_offer_id IS NOT NULL) OVER (PARTITION BY source_offer_id), id) AS kept FROM stored_deals),
brands AS (SELECT id, coalesce(min(id) FILTER (label IS NOT NULL) OVER (PARTITION BY {_KEY}), id) AS kept FROM stored_brands),
categories AS (SELECT id, coalesce(min(id) FILTER (label IS NOT NULL) OVER (PARTITION BY {_KEY}), id) AS kept FROM stored_categories),
deal_links AS (
    SELECT l.id, d.kept AS a, c.kept AS b FROM stored_deal_categories l
    LEFT JOIN deals d ON d.id = l.id_deals LEFT JOIN categories c ON c.id = l.id_categories
), item_links AS (
    SELECT l.id, i.kept AS a, b.kept AS b FROM stored_item_brands l
    LEFT JOIN items i ON i.id = l.id_items LEFT JOIN brands b ON b.id = l.id_brands
), kept AS (
    SELECT 'items' AS target, * FROM items UNION ALL SELECT 'deals', * FROM deals
    UNION ALL SELECT 'brands', * FROM brands UNION ALL SELECT 'categories', * FROM categories
    UNION ALL SELECT 'deal_categories', id, min(id) OVER (PARTITION BY a, b) FROM deal_links WHERE a IS NOT NULL AND b IS NOT NULL
    UNION ALL SELECT 'item_brands', id, min(id) OVER (PARTITION BY a) FROM item_links WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT target, id, 'merged' AS reason, kept AS kept_id FROM kept WHERE id <> kept
UNION ALL SELECT 'deal_categories', id, 'dangling', NULL FROM deal_links WHERE a IS NULL OR b IS NULL
UNION ALL SELECT 'item_brands', id, 'dangling', NULL FROM item_links WHERE a IS NULL OR b IS NULL
"""
