"""Streaming ingest and monitors equal their batch versions, across a restart."""

import uuid

from pyspark.sql import functions as F

from offerline.operators import merge
from offerline.plans import ingest
from offerline.session import checkpoint_root
from offerline.sources.tables import Tables, read_table
from offerline.streaming import jobs
from tests.conftest import tables_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_restart_equals_batch(spark):
    folder = tables_dir("sf0.001")
    t = Tables(spark, folder)
    root = f"{checkpoint_root(spark)}/stream-test-{uuid.uuid4().hex}"
    land = f"{root}-landing"
    runs = sorted(r.run_id for r in t.feed_pages.select("run_id").distinct().collect())
    late, early = runs[len(runs) // 2:], runs[: len(runs) // 2]
    paths = {"feed_pages": f"{land}/feed_pages", "offer_responses": f"{land}/offer_responses"}
    # Newer pulls land first; the older ones arrive after a restart.
    for name in paths:
        t[name].filter(F.col("run_id").isin(late)).write.mode("append").parquet(paths[name])
    jobs.incremental_ingest(spark, folder, root, paths=paths, files_per_trigger=1)
    for name in paths:
        t[name].filter(F.col("run_id").isin(early)).write.mode("append").parquet(paths[name])
    final = jobs.incremental_ingest(spark, folder, root, paths=paths, files_per_trigger=1)
    streamed = ingest.ingest_view(merge.with_item_key(read_table(spark, final, "deals"), read_table(spark, final, "items")))
    batch_dir = f"{root}-batch"
    ingest.run_ingest(spark, folder, batch_dir)
    batch = ingest.ingest_view(merge.with_item_key(read_table(spark, batch_dir, "deals"), read_table(spark, batch_dir, "items")))
    assert _rows(streamed) == _rows(batch)


def test_feed_volume_counts_every_entry(spark):
    folder = tables_dir("sf0.001")
    volume = jobs.feed_volume_stream_job(spark, folder)
    from offerline.sources import feed

    assert volume.agg(F.sum("entries")).first()[0] == feed.feed_scan(Tables(spark, folder).feed_pages).count()


def test_replaying_a_micro_batch_changes_nothing(spark):
    from offerline.streaming import landing

    folder = tables_dir("sf0.001")
    t = Tables(spark, folder)
    root = f"{checkpoint_root(spark)}/replay-test-{uuid.uuid4().hex}"
    batch = landing._envelope(t.feed_pages, "feed_pages").unionByName(
        landing._envelope(t.offer_responses, "offer_responses")
    )
    names = list(ingest.STORE_SCHEMAS)
    handle = landing.fold_batch(spark, root, ["feed_pages", "offer_responses"], jobs._ingest_build(folder), names)
    handle(batch, 0)
    first = landing.latest_snapshot(spark, root, names)
    once = {n: _rows(read_table(spark, first, n)) for n in names}
    handle(batch, 0)
    again = {n: _rows(read_table(spark, f, n)) for n, f in
             ((n, landing.latest_snapshot(spark, root, names)) for n in names)}
    assert once == again
    assert spark.read.parquet(f"{root}/landed/feed_pages").count() == t.feed_pages.count()
