"""Price watches and status refresh on small made-up rows."""

from datetime import datetime, timezone
from decimal import Decimal

from offerline.plans.ingest import refresh_deal_status
from offerline.plans.watches import price_alert_matches


def test_rules_match_brand_and_categories_below(spark):
    acc = spark.createDataFrame([
        ("a", 1, 1, 0, Decimal(5), "Café ", ["HOME/Bath/Mats", "HOME/Bath"], None),
        ("b", 1, 1, 1, Decimal(5), "", ["HOMEWARE"], True),
        ("b", 2, 1, 0, Decimal(30), None, ["home/bath"], True),
        ("c", 1, 1, 2, None, "Cafe", ["HOME"], False),
    ], "offer_id string, run_id long, page int, pos int, sale_price_exact decimal(18,6), brand_name string, "
       "categories array<string>, is_sold_out boolean")
    rules = spark.createDataFrame([
        (1, 7, "brand", "cafe", Decimal(5)), (2, 7, "category", "Home", Decimal(30)), (3, 8, "category", "HOME/Ba", Decimal(99)),
        (4, 8, "category", None, Decimal(99)), (5, 8, None, "cafe", Decimal(99)), (6, 8, "brand", "cafe", Decimal("4.99")),
        (7, 8, "category", "HOME", None),
    ], "id long, id_users long, kind string, label string, price_ceiling decimal(10,2)")
    got = sorted((r.rule_id, r.offer_id, r.status) for r in price_alert_matches(acc, rules).collect())
    assert got == [(1, "a", "live"), (2, "a", "live"), (2, "b", "sold out")]


def test_statuses_follow_the_dates(spark):
    day = lambda d: datetime(2026, 8, d, tzinfo=timezone.utc)
    deals = spark.createDataFrame([
        (1, "live", day(1), day(15)), (2, "live", day(16), day(20)), (3, "upcoming", day(15), None), (4, "sold out", day(1), day(2)),
        (5, None, day(1), day(2)), (6, "live", None, None),
    ], "id long, status string, timestamp_inserted timestamp, timestamp_expires timestamp")
    once = refresh_deal_status(deals, day(15))
    want = {1: "expired", 2: "upcoming", 3: "live", 4: "sold out", 5: None, 6: "live"}
    assert {r.id: r.status for r in once.collect()} == want
    again = refresh_deal_status(once.drop("old_status"), day(15))
    assert {r.id: r.status for r in again.collect()} == want
