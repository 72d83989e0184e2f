"""Ingest: fold landed pulls into the relational store as a new snapshot.

Accepted observations are applied to the stored tables through the keyed
merges in ``offerline.operators.merge``. Order never comes from execution:
every merge picks winners by arrival order ``seq``, so the result does not
depend on partitioning, and replaying the same pulls changes nothing.

The run writes every table under a fresh folder below the shared checkpoint
folder (``spark.checkpoint.dir``) and the manifest last. Intermediate tables
that feed later merges (observations, items, brands, categories, deals) are
written first and read back, which cuts their lineage: the JSON bodies are
parsed once, and a lost executor recomputes from the written files rather
than from the raw landings.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import merge
from offerline.operators import observations as ob
from offerline.sources.tables import Tables, read_table, table_path, write_snapshot

INGEST_COLUMNS = [
    "id", "source_offer_id", "source_item_id", "status", "price_expected", "price_discounted",
    "list_price", "sale_price", "timestamp_inserted", "timestamp_expires",
]

# Columns of each store table as written.
STORE_SCHEMAS = {
    "items": merge.ITEM_COLUMNS,
    "deals": merge.STORED_DEAL_COLUMNS,
    "brands": ["id", "timestamp_inserted", "label", "website", "relationship"],
    "categories": ["id", "timestamp_inserted", "id_parent_category", "label"],
    "deal_categories": ["id", "timestamp_inserted", "id_deals", "id_categories"],
    "item_brands": ["id", "timestamp_inserted", "id_items", "id_brands"],
}

Materialize = Callable[[str, DataFrame], DataFrame]


def _identity(name: str, df: DataFrame) -> DataFrame:
    return df


def merge_all(
    stored: dict[str, DataFrame],
    acc: DataFrame,
    run_ts: datetime | None = None,
    materialize: Materialize = _identity,
) -> dict[str, DataFrame]:
    """Apply accepted observations to the six store tables.

    ``stored`` maps store table names (items, deals, brands, categories,
    deal_categories, item_brands) to their current rows. ``materialize`` may
    write a result and return it read back; the default keeps it lazy.
    Results carry describing columns beyond the store schema.
    """
    # The three merges are independent, so they run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        items_f = pool.submit(materialize, "items", merge.upsert_items(stored["items"], ob.item_rows(acc), run_ts))
        brands_f = pool.submit(materialize, "brands", merge.upsert_brands(stored["brands"], ob.brand_rows(acc), run_ts))
        categories_f = pool.submit(
            materialize, "categories", merge.ensure_categories(stored["categories"], ob.category_rows(acc), run_ts)
        )
        items, brands, categories = items_f.result(), brands_f.result(), categories_f.result()
    deals = materialize("deals", merge.upsert_deals(stored["deals"], ob.deal_rows(acc), items))
    item_brands = merge.upsert_item_brands(
        stored["item_brands"], ob.brand_rows(acc), items, brands, run_ts
    )
    deal_categories = merge.link_categories(
        stored["deal_categories"], ob.category_rows(acc), deals, categories, run_ts
    )
    return {
        "items": items,
        "brands": brands,
        "categories": categories,
        "deals": deals,
        "item_brands": item_brands,
        "deal_categories": deal_categories,
    }


def stored_tables(tables: Tables) -> dict[str, DataFrame]:
    return {
        "items": tables.stored_items,
        "deals": tables.stored_deals,
        "brands": tables.stored_brands,
        "categories": tables.stored_categories,
        "deal_categories": tables.stored_deal_categories,
        "item_brands": tables.stored_item_brands,
    }


def ingest_view(deals: DataFrame) -> DataFrame:
    """The deals table in the column order the ingest job returns."""
    return deals.select(*INGEST_COLUMNS)


def _change_actions(
    target: str, stored: DataFrame, winners: DataFrame, key: str, compare: list[str]
) -> DataFrame:
    """``inserted`` / ``updated`` / ``unchanged`` per incoming merge key.

    ``winners`` has one row per incoming key with the winning values in
    columns prefixed ``w_``; ``stored`` holds the store rows before the
    load. A key is updated when any stored row with it changes value.
    """
    s = stored.filter(F.col(key).isNotNull()).select(key, *compare).withColumn("_s", F.lit(True))
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col("w_" + c))
    per_key = winners.join(s, key, "left").groupBy(key).agg(
        F.max(F.col("_s").isNotNull().cast("int")).alias("_known"),
        F.max(F.when(F.col("_s"), differs.cast("int")).otherwise(F.lit(0))).alias("_changed"),
    )
    return per_key.select(
        key,
        F.lit(target).alias("target"),
        F.when(F.col("_known") == 0, F.lit("inserted"))
        .when(F.col("_changed") == 1, F.lit("updated"))
        .otherwise(F.lit("unchanged")).alias("action"),
    )


def _item_winners(acc: DataFrame) -> DataFrame:
    rows = ob.item_rows(acc).filter(F.col("source_item_id").isNotNull())
    return rows.groupBy("source_item_id").agg(
        F.max_by(F.struct(*merge.ITEM_VALUE_COLUMNS), ob.seq_struct()).alias("w")
    ).select("source_item_id", *[F.col("w")[c].alias("w_" + c) for c in merge.ITEM_VALUE_COLUMNS])


def _deal_winners(acc: DataFrame) -> DataFrame:
    rows = ob.deal_rows(acc).filter(F.col("source_offer_id").isNotNull())
    return rows.groupBy("source_offer_id").agg(
        F.max_by(F.struct(*merge.DEAL_LAST_COLUMNS), ob.seq_struct()).alias("w")
    ).select("source_offer_id", *[F.col("w")[c].alias("w_" + c) for c in merge.DEAL_LAST_COLUMNS])


def deal_change_log(stored_deals: DataFrame, acc: DataFrame) -> DataFrame:
    """Per incoming offer id: inserted, updated or unchanged, and which of
    the last-write columns changed on some stored row with that key."""
    winners = _deal_winners(acc)
    s = stored_deals.filter(F.col("source_offer_id").isNotNull()).select(
        "source_offer_id", *merge.DEAL_LAST_COLUMNS
    ).withColumn("_s", F.lit(True))
    joined = winners.join(s, "source_offer_id", "left")
    flags = [
        F.max(F.when(F.col("_s"), (~F.col(c).eqNullSafe(F.col("w_" + c))).cast("int"))
              .otherwise(F.lit(0))).alias("_d_" + c)
        for c in merge.DEAL_LAST_COLUMNS
    ]
    per_key = joined.groupBy("source_offer_id").agg(
        F.max(F.col("_s").isNotNull().cast("int")).alias("_known"), *flags
    )
    changed = F.filter(
        F.array(*[F.when(F.col("_d_" + c) == 1, F.lit(c)) for c in merge.DEAL_LAST_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return per_key.select(
        "source_offer_id",
        F.when(F.col("_known") == 0, F.lit("inserted"))
        .when(F.size(changed) > 0, F.lit("updated"))
        .otherwise(F.lit("unchanged")).alias("change"),
        F.when(F.col("_known") == 0, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def ingest_counts(stored: dict[str, DataFrame], acc: DataFrame, obs: DataFrame) -> DataFrame:
    """Rows inserted, updated and unchanged per table, links added and
    replaced, and observations accepted and rejected."""
    items = _change_actions("items", stored["items"], _item_winners(acc), "source_item_id",
                            merge.ITEM_VALUE_COLUMNS)
    deals = _change_actions("deals", stored["deals"], _deal_winners(acc), "source_offer_id",
                            merge.DEAL_LAST_COLUMNS)
    brand_winners = ob.brand_rows(acc).groupBy("brand_key").agg(
        F.max_by("brand", ob.seq_struct()).alias("w_label")
    ).withColumnRenamed("brand_key", "label_key")
    brands = _change_actions("brands", merge.with_label_key(stored["brands"]), brand_winners,
                             "label_key", ["label"])
    cat_keys = ob.category_rows(acc).select("label_key").distinct()
    categories = _change_actions("categories", merge.with_label_key(stored["categories"]),
                                 cat_keys, "label_key", [])
    actions = [df.select("target", "action") for df in (items, deals, brands, categories)]
    per_key = actions[0]
    for df in actions[1:]:
        per_key = per_key.unionByName(df)
    counted = per_key.groupBy("target", "action").agg(F.count(F.lit(1)).alias("n"))
    observations = obs.select(
        F.lit("observations").alias("target"),
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("action"),
    ).groupBy("target", "action").agg(F.count(F.lit(1)).alias("n"))
    return counted.unionByName(observations)


def bridge_counts(item_brands: DataFrame, deal_categories: DataFrame, changed_links: DataFrame) -> DataFrame:
    """Links added to both bridges and items whose brand links were replaced."""
    added_links = deal_categories.filter("is_new").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("deal_categories").alias("target"), F.lit("inserted").alias("action"), "n"
    )
    item_links = changed_links.agg(
        F.count(F.lit(1)).alias("inserted"),
        F.sum(F.col("had_links").cast("long")).alias("replaced"),
    ).select(F.explode(F.array(
        F.struct(F.lit("item_brands").alias("target"), F.lit("inserted").alias("action"),
                 F.col("inserted").cast("long").alias("n")),
        F.struct(F.lit("item_brands").alias("target"), F.lit("replaced").alias("action"),
                 F.coalesce(F.col("replaced"), F.lit(0)).cast("long").alias("n")),
    )).alias("x")).select("x.*")
    return added_links.unionByName(item_links).filter(F.col("n") > 0)


def changed_item_brand_links(stored: dict[str, DataFrame], acc: DataFrame,
                             items: DataFrame, brands: DataFrame) -> DataFrame:
    rows = ob.brand_rows(acc)
    latest = rows.groupBy("source_item_id").agg(
        F.max_by("brand_key", ob.seq_struct()).alias("brand_key"),
    )
    links = (
        latest.join(merge.item_ids(items), "source_item_id")
        .join(merge.label_ids(brands, "id_brands"), latest["brand_key"] == F.col("label_key"), "left")
        .select("id_items", "id_brands")
    )
    return merge.changed_item_links(stored["item_brands"], links)


def all_counts(stored, acc, obs, result) -> DataFrame:
    changed = changed_item_brand_links(stored, acc, result["items"], result["brands"])
    return ingest_counts(stored, acc, obs).unionByName(
        bridge_counts(result["item_brands"], result["deal_categories"], changed)
    ).filter(F.col("n") > 0)


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    run_ts: datetime | None = None,
    feed_landings: DataFrame | None = None,
    offer_landings: DataFrame | None = None,
    stored: dict[str, DataFrame] | None = None,
    photo_landings: DataFrame | None = None,
) -> str:
    """Write a complete new snapshot of the store to ``out_dir``.

    Landed pulls default to the tables in ``tables_dir``; ``stored`` (for
    example a previous snapshot) defaults to its stored tables. Returns
    ``out_dir``; the snapshot counts only once its manifest is written.
    """
    tables = Tables(spark, tables_dir)
    feed_landings = tables.feed_pages if feed_landings is None else feed_landings
    offer_landings = tables.offer_responses if offer_landings is None else offer_landings
    stored = stored_tables(tables) if stored is None else stored
    work = f"{out_dir.rstrip('/')}/_work"

    def materialize(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(table_path(work, name))
        return read_table(spark, work, name)

    obs = materialize("observations", ob.build(feed_landings, offer_landings))
    acc = ob.accepted(obs)
    result = merge_all(stored, acc, run_ts, materialize)
    outputs = {name: result[name].select(*cols) for name, cols in STORE_SCHEMAS.items()}
    outputs["deal_brands"] = merge.derive_deal_brands(result["deals"], result["item_brands"])
    outputs["quarantine"] = ob.quarantine(obs)
    outputs["ingest_counts"] = all_counts(stored, acc, obs, result)
    if photo_landings is not None:
        from offerline.plans.photos import missing_photos, photo_fetch, write_photo_files

        fetched = sess.materialize(photo_fetch(acc, photo_landings))
        outputs["photos"] = fetched.drop("content")
        outputs["missing_photos"] = missing_photos(fetched)
        # Writing this table writes the photo files themselves.
        outputs["photo_files_written"] = write_photo_files(fetched, out_dir)
    return write_snapshot(spark, outputs, out_dir)


def ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ingest into a new snapshot below the checkpoint folder and return
    its deals table with each deal's item key."""
    out_dir = sess.new_run_dir(sess.checkpoint_root(spark), "ingest")
    tables = Tables(spark, tables_dir)
    folder = run_ingest(spark, tables_dir, out_dir, photo_landings=tables.photo_files)
    deals = read_table(spark, folder, "deals")
    items = read_table(spark, folder, "items")
    return ingest_view(merge.with_item_key(deals, items))


def _pure(spark: SparkSession, tables_dir: str):
    tables = Tables(spark, tables_dir)
    obs = sess.materialize(ob.build(tables.feed_pages, tables.offer_responses))
    return tables, obs, ob.accepted(obs)


def upsert_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored items after merging every accepted observation."""
    tables, _, acc = _pure(spark, tables_dir)
    items = merge.upsert_items(tables.stored_items, ob.item_rows(acc))
    return sess.write_result(items.select(*merge.ITEM_COLUMNS), "items")


def upsert_deals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored deals after merging every accepted observation."""
    tables, _, acc = _pure(spark, tables_dir)
    items = sess.materialize(merge.upsert_items(tables.stored_items, ob.item_rows(acc)))
    return sess.write_result(merge.upsert_deals(tables.stored_deals, ob.deal_rows(acc), items), "deals")


def upsert_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored brands after merging every branded observation."""
    tables, _, acc = _pure(spark, tables_dir)
    brands = merge.upsert_brands(tables.stored_brands, ob.brand_rows(acc))
    return sess.write_result(brands.select(*merge.BRAND_COLUMNS), "brands")


def ensure_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored categories plus one per unseen label key."""
    tables, _, acc = _pure(spark, tables_dir)
    categories = merge.ensure_categories(tables.stored_categories, ob.category_rows(acc))
    return sess.write_result(categories.select(*merge.CATEGORY_COLUMNS), "categories")


def upsert_item_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the item-brand links after the latest branded observation of each item."""
    tables, _, acc = _pure(spark, tables_dir)
    items = sess.materialize(merge.upsert_items(tables.stored_items, ob.item_rows(acc)))
    brands = sess.materialize(merge.upsert_brands(tables.stored_brands, ob.brand_rows(acc)))
    links = merge.upsert_item_brands(tables.stored_item_brands, ob.brand_rows(acc), items, brands)
    return sess.write_result(links.select(*merge.ITEM_BRAND_COLUMNS), "item_brands")


def link_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deal-category links after adding the observed pairs."""
    tables, _, acc = _pure(spark, tables_dir)
    items = sess.materialize(merge.upsert_items(tables.stored_items, ob.item_rows(acc)))
    deals = sess.materialize(merge.upsert_deals(tables.stored_deals, ob.deal_rows(acc), items))
    categories = sess.materialize(merge.ensure_categories(tables.stored_categories, ob.category_rows(acc)))
    links = merge.link_categories(tables.stored_deal_categories, ob.category_rows(acc), deals, categories)
    return sess.write_result(links.select(*merge.LINK_COLUMNS), "deal_categories")


def ingest_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one ingest inserts, updates and leaves unchanged, per table."""
    tables, obs, acc = _pure(spark, tables_dir)
    stored = stored_tables(tables)
    result = merge_all(stored, acc, None, lambda name, df: sess.materialize(df))
    return all_counts(stored, acc, obs, result)


def deal_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming offer id, how the deal upsert changed the store."""
    tables, _, acc = _pure(spark, tables_dir)
    return deal_change_log(tables.stored_deals, acc)


def refresh_deal_status(deals: DataFrame, at: datetime) -> DataFrame:
    """The deals with ``status`` as of ``at``, and ``old_status`` beside it.

    Only live and upcoming deals are judged; a null date fails its test."""
    moment = F.timestamp_seconds(F.lit(at.timestamp()))
    judged = (
        F.when(F.col("timestamp_expires") <= moment, "expired")
        .when(F.col("timestamp_inserted") > moment, "upcoming").otherwise("live")
    )
    return deals.withColumn("old_status", F.col("status")).withColumn(
        "status", F.when(F.col("status").isin("live", "upcoming"), judged).otherwise(F.col("status"))
    )


def refresh_deal_status_job(
    spark: SparkSession, tables_dir: str, at: datetime = datetime(2026, 8, 15, tzinfo=timezone.utc)
) -> DataFrame:
    """Write the deals table with statuses as of ``at``; loads never mark deals upcoming or expired."""
    refreshed = refresh_deal_status(Tables(spark, tables_dir).stored_deals, at)
    sess.write_result(refreshed.drop("old_status"), "refreshed_deals")
    return refreshed.select("id", "old_status", "status")


def reset_tables(stored: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Empty items and deals, keep the other tables; returns the new tables
    and a (target, rows_before, rows_after) summary."""
    after = dict(stored)
    for name in ("items", "deals"):
        after[name] = stored[name].sparkSession.createDataFrame([], stored[name].schema)
    summary = None
    for name in ("items", "deals", "brands", "categories", "deal_categories", "item_brands"):
        before = stored[name].agg(F.count(F.lit(1)).alias("rows_before"))
        row = before.select(
            F.lit(name).alias("target"), "rows_before",
            (F.col("rows_before") if name not in ("items", "deals") else F.lit(0)).cast("long").alias("rows_after"),
        )
        summary = row if summary is None else summary.unionByName(row)
    return after, summary


def reset_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a snapshot with empty items and deals and every other table
    kept, and report row counts before and after."""
    tables = Tables(spark, tables_dir)
    stored = stored_tables(tables)
    after, summary = reset_tables(stored)
    out_dir = sess.new_run_dir(sess.checkpoint_root(spark), "reset")
    write_snapshot(spark, after, out_dir)
    return summary


# Reference SQL (DuckDB): row counts before and after a reset.
RESET_TABLES_SQL = """
SELECT 'items' AS target, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after FROM stored_items
UNION ALL SELECT 'deals', count(*), 0 FROM stored_deals
UNION ALL SELECT 'brands', count(*), count(*) FROM stored_brands
UNION ALL SELECT 'categories', count(*), count(*) FROM stored_categories
UNION ALL SELECT 'deal_categories', count(*), count(*) FROM stored_deal_categories
UNION ALL SELECT 'item_brands', count(*), count(*) FROM stored_item_brands
"""


def _ingest_sql() -> str:
    from offerline.operators.merge import UPSERT_DEALS_SQL

    return f"""
SELECT id, source_offer_id, source_item_id, status, price_expected, price_discounted, list_price, sale_price,
       timestamp_inserted, timestamp_expires
FROM ({UPSERT_DEALS_SQL})
"""


# Reference SQL (DuckDB) for the deals an ingest returns; new ids follow the
# first sighting of each new offer, as the job assigns them.
INGEST_SQL = _ingest_sql()
