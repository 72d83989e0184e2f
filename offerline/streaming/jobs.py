"""Streaming jobs: incremental ingest and the feed monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import merge
from offerline.operators import observations as ob
from offerline.plans import ingest as batch_ingest
from offerline.plans.insights import price_changes
from offerline.plans.watches import shopper_notifications
from offerline.sources import feed
from offerline.sources.tables import Tables, read_table
from offerline.streaming import landing


def _paths(tables_dir: str, sources: list[str]) -> dict[str, str]:
    """Landing globs: every ``<source>*.parquet`` file or folder in the
    folder, so files the crawler adds later are picked up by the stream."""
    return {s: f"{tables_dir.rstrip('/')}/{s}*.parquet" for s in sources}


def feed_volume(feed_landings: DataFrame) -> DataFrame:
    """Entries, offers and runs per UTC hour of landing."""
    entries = feed.feed_scan(feed_landings)
    return entries.groupBy(F.window("observed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("offer_id").alias("offers"),
        F.count_distinct("run_id").alias("runs"),
    ).select(F.col("w.start").alias("window_start"), "entries", "offers", "runs")


def new_offer_alerts(acc: DataFrame) -> DataFrame:
    """One alert per offer, from its earliest accepted observation."""
    first = acc.filter(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.min_by(F.struct(*ob.SEQ, "title", F.col("sale_price_exact").alias("sale_price"), "brand_name"),
                 ob.seq_struct()).alias("f")
    )
    return first.select("offer_id", *[F.col("f")[c].alias(c) for c in
                                      [*ob.SEQ, "title", "sale_price", "brand_name"]])


def observations_for_batch(
    spark: SparkSession, landed: dict[str, DataFrame], context: landing.BatchContext
) -> DataFrame:
    """Observations of every run landed so far.

    A run's observations depend only on that run's landings, so only the
    runs this micro-batch touched are parsed again; the others are taken
    from the previous snapshot.
    """
    touched = context.touched_runs
    fresh = ob.build(
        landed["feed_pages"].join(touched, "run_id", "left_semi"),
        landed["offer_responses"].join(touched, "run_id", "left_semi"),
    )
    if context.previous is None:
        return sess.materialize(fresh)
    kept = read_table(spark, context.previous, "observations").join(touched, "run_id", "left_anti")
    return sess.materialize(kept.unionByName(fresh))


def _ingest_build(tables_dir: str):
    def build(
        spark: SparkSession, landed: dict[str, DataFrame], context: landing.BatchContext
    ) -> dict[str, DataFrame]:
        tables = Tables(spark, tables_dir)
        stored = batch_ingest.stored_tables(tables)
        obs = observations_for_batch(spark, landed, context)
        acc = ob.accepted(obs)
        result = batch_ingest.merge_all(stored, acc, None, lambda name, df: sess.materialize(df))
        outputs = {name: result[name].select(*cols) for name, cols in batch_ingest.STORE_SCHEMAS.items()}
        outputs["deal_brands"] = merge.derive_deal_brands(result["deals"], result["item_brands"])
        outputs["quarantine"] = ob.quarantine(obs)
        outputs["observations"] = obs
        return outputs

    return build


def incremental_ingest(spark: SparkSession, tables_dir: str, root: str,
                       paths: dict[str, str] | None = None, files_per_trigger: int | None = None) -> str:
    """Stream landed pages and responses into store snapshots; returns the
    latest complete snapshot folder."""
    paths = paths or _paths(tables_dir, ["feed_pages", "offer_responses"])
    return landing.run(spark, paths, root, _ingest_build(tables_dir),
                       list(batch_ingest.STORE_SCHEMAS), files_per_trigger)


def incremental_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over every landing available now and return
    the final deals table, as the batch ingest returns it."""
    root = sess.new_run_dir(sess.checkpoint_root(spark), "incremental_ingest")
    folder = incremental_ingest(spark, tables_dir, root)
    deals = read_table(spark, folder, "deals")
    items = read_table(spark, folder, "items")
    return batch_ingest.ingest_view(merge.with_item_key(deals, items))


def _monitor(spark: SparkSession, tables_dir: str, kind: str, sources: list[str], build_one, root: str | None) -> DataFrame:
    """Run a monitor over new landings. With the ``root`` of an earlier run it
    resumes from that run's checkpoint."""
    root = root or sess.new_run_dir(sess.checkpoint_root(spark), kind)

    def build(
        session: SparkSession, landed: dict[str, DataFrame], context: landing.BatchContext
    ) -> dict[str, DataFrame]:
        return {kind: build_one(landed)}

    folder = landing.run(spark, _paths(tables_dir, sources), root, build, [kind])
    return read_table(spark, folder, kind)


def feed_volume_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly feed volume, maintained from the streamed page landings."""
    return _monitor(spark, tables_dir, "feed_volume", ["feed_pages"],
                    lambda landed: feed_volume(landed["feed_pages"]), root)


def new_offer_alerts_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """First-sighting alerts, maintained from streamed pages and responses."""
    return _monitor(
        spark, tables_dir, "new_offer_alerts", ["feed_pages", "offer_responses"],
        lambda landed: new_offer_alerts(ob.accepted(ob.build(landed["feed_pages"], landed["offer_responses"]))), root,
    )


def price_change_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Sale-price change events, maintained from streamed pulls."""
    return _monitor(
        spark, tables_dir, "price_changes", ["feed_pages", "offer_responses"],
        lambda landed: price_changes(ob.accepted(ob.build(landed["feed_pages"], landed["offer_responses"]))), root,
    )


def _notify(tables_dir: str):
    """Notifications of the offers that a micro-batch touches; all others are carried over."""
    def build(
        spark: SparkSession, landed: dict[str, DataFrame], context: landing.BatchContext
    ) -> dict[str, DataFrame]:
        obs = observations_for_batch(spark, landed, context)
        seen = obs
        if context.previous is not None:  # a late page can also take an observation away
            seen = obs.unionByName(read_table(spark, context.previous, "observations"))
        touched = sess.materialize(seen.join(context.touched_runs, "run_id", "left_semi").select("offer_id").distinct())
        acc = sess.materialize(ob.accepted(obs).join(touched, "offer_id", "left_semi"))
        found = shopper_notifications(acc, read_table(spark, tables_dir, "watch_rules")).withColumn("status", F.lit("unseen"))
        if context.previous is not None:
            found = found.unionByName(read_table(spark, context.previous, "notifications").join(touched, "offer_id", "left_anti"))
        return {"notifications": found, "observations": obs}

    return build


def notify_shoppers(spark: SparkSession, tables_dir: str, root: str,
                    paths: dict[str, str] | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed pages and responses into the notifications table and return it.

    With the ``root`` of an earlier run it resumes from that run's checkpoint. A notification
    is in the table once, however often its landings arrive.
    """
    paths = paths or _paths(tables_dir, ["feed_pages", "offer_responses"])
    outputs = ["notifications", "observations"]
    return read_table(spark, landing.run(spark, paths, root, _notify(tables_dir), outputs, files_per_trigger), "notifications")


def shopper_notifications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations, changes and nearing ends of watched offers, maintained from streamed pulls."""
    root = sess.new_run_dir(sess.checkpoint_root(spark), "notifications")
    return notify_shoppers(spark, tables_dir, root).drop("status")


def _monitor_sql():
    from offerline.operators.observations import accepted_sql
    from offerline.sources.feed import FEED_SCAN_SQL

    volume = f"""
SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, count(*) AS entries,
       count(DISTINCT offer_id) AS offers, count(DISTINCT run_id) AS runs
FROM ({FEED_SCAN_SQL}) GROUP BY 1
"""
    acc = f"""acc AS (
    SELECT *, CAST(e_full->>'$.Items[0].SalePrice' AS DECIMAL(18,6)) AS s FROM ({accepted_sql()})
)"""
    alerts = f"""
WITH {acc}, firsts AS (
    SELECT offer_id, arg_min(struct_pack(run_id, page, pos, title, s, brand_name), (run_id, page, pos)) AS f
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
)
SELECT offer_id, f.run_id AS run_id, f.page AS page, f.pos AS pos, f.title AS title, f.s AS sale_price,
       f.brand_name AS brand_name
FROM firsts
"""
    changes = f"""
WITH {acc}, ordered AS (
    SELECT offer_id, run_id, page, pos, s AS new_price,
           lag(s) OVER (PARTITION BY offer_id ORDER BY run_id, page, pos) AS old_price,
           row_number() OVER (PARTITION BY offer_id ORDER BY run_id, page, pos) AS n
    FROM acc WHERE offer_id IS NOT NULL
)
SELECT offer_id, run_id, page, pos, old_price, new_price FROM ordered
WHERE n > 1 AND new_price IS DISTINCT FROM old_price
"""
    return volume, alerts, changes


# Reference SQL (DuckDB) for the final results of the streaming monitors.
FEED_VOLUME_SQL, NEW_OFFER_ALERTS_SQL, PRICE_CHANGES_SQL = _monitor_sql()
