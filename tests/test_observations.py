"""Scans, observations and the rows each upsert writes, on hand-built pulls."""

from decimal import Decimal

import pytest

from offerline.operators import batching
from offerline.operators import observations as ob
from offerline.sources import feed, offers
from tests.helpers import FEED_COLUMNS, OFFER_COLUMNS, entry, feed_row, offer, offer_row, page_body, variant

RUN = 2026090106000


@pytest.fixture(scope="module")
def pulls(spark):
    # Made-up landings: a failed page landing retried, a truncated body, an
    # empty stopping page followed by a stale page, and a second pull that
    # stops at a missing page.
    pages = spark.createDataFrame([
        feed_row(RUN, 1, None, status=503, minutes=0),
        feed_row(RUN, 1, page_body([entry("o1"), entry("o2"), entry(None)]), minutes=1),
        feed_row(RUN, 1, page_body([entry("o1"), entry("o2"), entry(None)]), minutes=1),
        feed_row(RUN, 2, '{"Items":[{"OfferId":"o9"', minutes=2),
        feed_row(RUN, 2, page_body([entry("o3", IsSoldOut=True, Categories=["A", "A", "B"])]), minutes=3),
        feed_row(RUN, 3, page_body([]), minutes=4),
        feed_row(RUN, 4, page_body([entry("stale")]), minutes=5),
        feed_row(RUN + 1, 1, page_body([entry("o1")]), minutes=700),
        feed_row(RUN + 1, 3, page_body([entry("o7")]), minutes=701),
    ], FEED_COLUMNS)
    responses = spark.createDataFrame([
        offer_row(RUN, 1, 0, [], requested=["o1", "o2", None], status=500, minutes=1),
        offer_row(RUN, 1, 0, [offer("o1", "i1", WriteUpBody=None, WriteupBody="alt body"), offer("o2", "i2", Items=[])],
                  requested=["o1", "o2", None], minutes=2),
        offer_row(RUN, 2, 0, [offer("o3", "i1", BrandName="ACME", OfferId="o3",
                                    Items=[variant("i1", attributes=[{"Key": "Color", "Value": ""},
                                                                     {"Key": "Color", "Value": "Red"}]),
                                           variant("i9")])], minutes=3),
        offer_row(RUN + 1, 1, 0, [offer("o1", "i1", Items=[variant("i1", list_price=None, sale_price=39.99)])],
                  minutes=702),
    ], OFFER_COLUMNS)
    return pages, responses


def test_feed_scan_stops_at_first_unusable_page(pulls):
    pages, _ = pulls
    rows = feed.feed_scan(pages).orderBy("run_id", "page", "pos").collect()
    assert [(r.run_id, r.page, r.pos, r.offer_id) for r in rows] == [
        (RUN, 1, 0, "o1"), (RUN, 1, 1, "o2"), (RUN, 1, 2, None), (RUN, 2, 0, "o3"), (RUN + 1, 1, 0, "o1"),
    ]
    assert rows[0].list_price_min == Decimal("20.000000")
    assert rows[3].is_sold_out is True


def test_offer_scan_and_lookup(pulls):
    _, responses = pulls
    scan = offers.offer_scan(responses).orderBy("run_id", "page", "batch", "idx").collect()
    assert [(r.id, r.n_variants) for r in scan] == [("o1", 1), ("o2", 0), ("o3", 2), ("o1", 1)]
    assert scan[0].description == "alt body"
    lookup = {(r.run_id, r.offer_id): (r.outcome, r.attempts, r.last_status)
              for r in offers.offer_lookup(responses).collect()}
    assert lookup[(RUN, "o1")] == ("found", 2, 200)


def test_quarantine_partitions_observations(pulls):
    pages, responses = pulls
    obs = ob.build(pages, responses)
    reasons = {(r.run_id, r.page, r.pos): r.reason for r in ob.quarantine(obs).collect()}
    assert reasons == {(RUN, 1, 1): "no_variant", (RUN, 1, 2): "no_detail"}
    assert obs.count() == feed.feed_scan(pages).count()
    assert ob.accepted(obs).count() + len(reasons) == obs.count()


def test_item_and_deal_rows(pulls):
    pages, responses = pulls
    acc = ob.accepted(ob.build(pages, responses))
    items = {(r.run_id, r.page, r.pos): r for r in ob.item_rows(acc).collect()}
    first = items[(RUN, 1, 0)]
    assert first.title == "Detail title o1"
    assert first.description == "alt body"
    assert first.features is None
    assert first.image_url == '["images/i1_photo0.jpg"]'
    assert first.condition == "New"
    o3 = [r for r in ob.item_rows(acc).collect() if r.page == 2][0]
    assert o3.color is None
    deals = {(r.run_id, r.page, r.pos): r for r in ob.deal_rows(acc).collect()}
    assert deals[(RUN, 2, 0)].status == "sold out"
    later = deals[(RUN + 1, 1, 0)]
    assert later.price_expected == Decimal(40) and later.price_discounted == Decimal(40)
    assert later.list_price is None and later.sale_price == Decimal("39.99")


def test_brand_and_category_rows(pulls):
    pages, responses = pulls
    acc = ob.accepted(ob.build(pages, responses))
    brands = sorted((r.brand, r.brand_key) for r in ob.brand_rows(acc).collect())
    assert brands == [("ACME", "acme"), ("Acme", "acme"), ("Acme", "acme")]
    cats = sorted((r.pos, r.idx, r.label) for r in ob.category_rows(acc).filter("page = 2").collect())
    assert cats == [(0, 0, "A"), (0, 1, "A"), (0, 2, "B")]


def test_batches_and_cap(spark):
    entries = spark.createDataFrame(
        [(1, 1, pos, f"o{pos}") for pos in range(60)]
        + [(2, p, pos, "x") for p, n in [(1, 24), (2, 30)] for pos in range(n)]
        + [(3, 1, pos, "y") for pos in range(100)],
        "run_id bigint, page int, pos int, offer_id string",
    )
    batches = batching.batch_offers(entries)
    sizes = sorted((r.page, r.batch, r.size) for r in batches.filter("run_id = 1").collect())
    assert sizes == [(1, 0, 25), (1, 1, 25), (1, 2, 10)]
    admitted = {}
    for r in batching.cap_offers(batches, 25).collect():
        admitted[r.run_id] = admitted.get(r.run_id, 0) + r.size
    assert admitted == {1: 25, 2: 49, 3: 25}
