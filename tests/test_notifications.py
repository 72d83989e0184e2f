"""Notifications of watched offers: made-up histories, and streams in two orders."""

import uuid
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from offerline.operators import observations as ob
from offerline.plans.watches import shopper_notifications
from offerline.session import checkpoint_root
from offerline.sources.tables import Tables
from offerline.streaming import jobs
from tests.conftest import tables_dir

DAY = datetime(2026, 9, 1)
COLUMNS = ("offer_id string, run_id long, page int, pos int, sale_price_exact decimal(18,6), brand_name string, "
           "categories array<string>, is_sold_out boolean, observed_at timestamp, end_date string")


def test_history_of_followed_offers(spark):
    def seen(offer, run, price, sold=False, brand="Acme", end="2026-09-04T00:00:00Z"):
        return offer, run, 1, 0, None if price is None else Decimal(price), brand, ["HOME/Bath"], sold, DAY + timedelta(days=run), end

    acc = spark.createDataFrame([
        seen("a", 0, 30), seen("a", 1, 10, sold=True), seen("a", 2, 10), seen("a", 3, 10), seen("a", 4, None, sold=True),
        seen("b", 1, 10, end="2026-09-02T12:00:00Z"), seen("b", 2, 10, end="2026-09-03T12:00:00Z"), seen("b", 3, 9, end="nonsense"),
        seen("c", 1, 50), seen(None, 1, 1), seen("d", 1, 5, brand=None, end="2026-09-03T00:00:00Z"),
    ], COLUMNS)
    rules = spark.createDataFrame([
        (1, 7, "brand", "ACME", Decimal(20)), (2, 7, "brand", "acme", Decimal(20)), (3, 7, "category", "home", Decimal(15)), (4, 8, "brand", "acme", None),
    ], "id long, id_users long, kind string, label string, price_ceiling decimal(10,2)")
    rows = shopper_notifications(acc, rules).collect()
    assert sorted((r.id_users, r.offer_id, r.type, r.run_id) for r in rows) == [
        (7, "a", "deal recommendation", 2), (7, "a", "deal update", 4), (7, "a", "upcoming expiration", 3),
        (7, "b", "deal recommendation", 1), (7, "b", "deal update", 3), (7, "b", "upcoming expiration", 1),
        (7, "d", "deal recommendation", 1),
    ]
    assert {r.sale_price for r in rows if r.offer_id == "a" and r.type == "deal update"} == {None}


def test_late_pulls_after_a_restart_give_the_batch_result(spark):
    folder = tables_dir("sf0.001")
    t = Tables(spark, folder)
    root = f"{checkpoint_root(spark)}/notify-test-{uuid.uuid4().hex}"
    paths = {name: f"{root}-landing/{name}" for name in ("feed_pages", "offer_responses")}
    middle = t.feed_pages.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    for part in (F.col("run_id") > middle, F.col("run_id") <= middle):
        for name, path in paths.items():
            t[name].filter(part).write.mode("append").parquet(path)
        got = jobs.notify_shoppers(spark, folder, root, paths)
    want = shopper_notifications(ob.accepted(ob.build(t.feed_pages, t.offer_responses)), t.watch_rules)
    assert {r.status for r in got.collect()} == {"unseen"}
    assert sorted(map(repr, got.drop("status").collect())) == sorted(map(repr, want.collect())) != []
