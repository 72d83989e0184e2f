"""Keyed merges: winners by arrival order, stable ids, replays and split loads."""

from datetime import datetime
from decimal import Decimal

import pytest

from offerline.operators import merge
from offerline.session import materialize
from offerline.operators import observations as ob
from offerline.plans import ingest
from tests.helpers import FEED_COLUMNS, OFFER_COLUMNS, entry, feed_row, offer, offer_row, page_body

ITEM_SCHEMA = (
    "id bigint, timestamp_inserted timestamp, source_item_id string, title string, description string, "
    "condition string, image_url string, source_url string, source_start_date timestamp, "
    "source_end_date timestamp, asin string, color string, features string, specs string"
)
ROW_SCHEMA = (
    "run_id bigint, page int, pos int, source_item_id string, title string, description string, "
    "condition string, image_url string, source_url string, source_start_date timestamp, "
    "source_end_date timestamp, asin string, color string, features string, specs string"
)
TS = datetime(2026, 1, 1)


def item(id_, key, color):
    return (id_, TS, key, "t", None, None, "[]", None, None, None, None, color, None, None)


def row(seq, key, color):
    return (*seq, key, "t", None, None, "[]", None, None, None, None, color, None, None)


def test_upsert_items_last_write_wins_null_included(spark):
    stored = spark.createDataFrame(
        [item(1, "i1", "Red"), item(2, "i1", "Blue"), item(3, "i3", "Red"), item(4, None, "Red")], ITEM_SCHEMA
    )
    rows = spark.createDataFrame(
        [row((1, 1, 0), "i1", "Red"), row((1, 1, 1), "i1", None), row((1, 2, 0), "i5", "Gold"),
         row((1, 1, 5), "i6", "Teal")], ROW_SCHEMA
    )
    out = {r.id: (r.source_item_id, r.color) for r in merge.upsert_items(stored, rows).collect()}
    assert out == {1: ("i1", None), 2: ("i1", None), 3: ("i3", "Red"), 4: (None, "Red"),
                   5: ("i6", "Teal"), 6: ("i5", "Gold")}
    again = merge.upsert_items(merge.upsert_items(stored, rows), rows)
    assert sorted(again.collect()) == sorted(merge.upsert_items(stored, rows).collect())


def test_upsert_deals_first_and_last_writes(spark):
    stored = spark.createDataFrame(
        [(7, TS, "live", TS, Decimal(5), Decimal(4), "old", 1, None, None)],
        "id bigint, timestamp_inserted timestamp, status string, timestamp_expires timestamp, "
        "price_expected decimal(10,0), price_discounted decimal(10,0), source_offer_id string, "
        "id_items bigint, list_price decimal(10,2), sale_price decimal(10,2)",
    )
    items = spark.createDataFrame([item(1, "i1", None), item(2, "i2", None)], ITEM_SCHEMA)
    rows = spark.createDataFrame([
        (1, 1, 0, "new", "i1", datetime(2026, 9, 1), "live", Decimal(10), Decimal(8), datetime(2026, 9, 3), None, None),
        (1, 1, 1, "new", "i2", datetime(2026, 9, 2), "sold out", Decimal(11), Decimal(9), datetime(2026, 9, 4), None, None),
        (1, 1, 2, "old", "i2", datetime(2026, 9, 2), "sold out", Decimal(6), Decimal(3), datetime(2026, 9, 4), None, None),
    ], "run_id bigint, page int, pos int, source_offer_id string, source_item_id string, "
       "timestamp_inserted timestamp, status string, price_expected decimal(10,0), price_discounted decimal(10,0), "
       "timestamp_expires timestamp, list_price decimal(10,2), sale_price decimal(10,2)")
    out = {r.source_offer_id: r for r in merge.upsert_deals(stored, rows, items).collect()}
    assert out["new"].id == 8 and out["new"].id_items == 1 and out["new"].timestamp_inserted == datetime(2026, 9, 1)
    assert out["new"].status == "sold out" and out["new"].price_expected == Decimal(11)
    assert out["old"].id == 7 and out["old"].id_items == 1 and out["old"].timestamp_inserted == TS
    assert out["old"].price_discounted == Decimal(3) and out["old"].source_item_id == "i1"


def test_labels_match_by_key(spark):
    brands = spark.createDataFrame([(3, TS, "Bolt ", None, "standard")],
                                   "id bigint, timestamp_inserted timestamp, label string, website string, relationship string")
    rows = spark.createDataFrame(
        [(1, 1, 0, "i1", "Acme", "acme"), (1, 1, 1, "i2", "ACME", "acme"), (1, 1, 2, "i3", "bolt", "bolt")],
        "run_id bigint, page int, pos int, source_item_id string, brand string, brand_key string",
    )
    out = {r.label_key: (r.id, r.label) for r in merge.upsert_brands(brands, rows).collect()}
    assert out == {"bolt": (3, "bolt"), "acme": (4, "ACME")}
    cats = spark.createDataFrame([(1, TS, None, "Home")], "id bigint, timestamp_inserted timestamp, id_parent_category bigint, label string")
    crow = spark.createDataFrame(
        [(1, 1, 0, 0, "d", "Acme", "acme"), (1, 1, 1, 0, "d", "ACME", "acme"), (1, 1, 1, 1, "d", "HOME ", "home")],
        "run_id bigint, page int, pos int, idx int, source_offer_id string, label string, label_key string",
    )
    got = {r.label_key: (r.id, r.label) for r in merge.ensure_categories(cats, crow).collect()}
    assert got == {"home": (1, "Home"), "acme": (2, "Acme")}


@pytest.fixture(scope="module")
def two_pulls(spark):
    # Made-up pulls: the second repeats an offer with new prices and categories.
    pages = spark.createDataFrame([
        feed_row(10, 1, page_body([entry("a", Categories=["A", "A", "B"]), entry("b")]), minutes=0),
        feed_row(10, 2, page_body([]), minutes=1),
        feed_row(11, 1, page_body([entry("a", Categories=["C"]), entry("c")]), minutes=720),
        feed_row(11, 2, page_body([]), minutes=721),
    ], FEED_COLUMNS)
    responses = spark.createDataFrame([
        offer_row(10, 1, 0, [offer("a", "ia"), offer("b", "ib", BrandName="")], minutes=0),
        offer_row(11, 1, 0, [offer("a", "ia", BrandName="ACME"), offer("c", "ib")], minutes=720),
    ], OFFER_COLUMNS)
    return pages, responses


def _empty_store(spark):
    schemas = {
        "items": ITEM_SCHEMA,
        "deals": "id bigint, timestamp_inserted timestamp, status string, timestamp_expires timestamp, "
                 "price_expected decimal(10,0), price_discounted decimal(10,0), source_offer_id string, "
                 "id_items bigint, list_price decimal(10,2), sale_price decimal(10,2)",
        "brands": "id bigint, timestamp_inserted timestamp, label string, website string, relationship string",
        "categories": "id bigint, timestamp_inserted timestamp, id_parent_category bigint, label string",
        "deal_categories": "id bigint, timestamp_inserted timestamp, id_deals bigint, id_categories bigint",
        "item_brands": "id bigint, timestamp_inserted timestamp, id_items bigint, id_brands bigint",
    }
    return {k: spark.createDataFrame([], v) for k, v in schemas.items()}


def _load(stored, pages, responses):
    acc = ob.accepted(materialize(ob.build(pages, responses)))
    result = ingest.merge_all(stored, acc, None, lambda name, df: materialize(df))
    return {name: materialize(result[name].select(*cols)) for name, cols in ingest.STORE_SCHEMAS.items()}


def _snapshot(tables):
    return {k: sorted(tuple(r) for r in v.collect()) for k, v in tables.items()}


def test_split_loads_equal_one_load_and_replay_changes_nothing(spark, two_pulls):
    pages, responses = two_pulls
    store = _empty_store(spark)
    both = _load(store, pages, responses)
    first = _load(store, pages.filter("run_id = 10"), responses.filter("run_id = 10"))
    then = _load(first, pages.filter("run_id = 11"), responses.filter("run_id = 11"))
    assert _snapshot(then) == _snapshot(both)
    replay = _load(both, pages, responses)
    assert _snapshot(replay) == _snapshot(both)
    links = both["deal_categories"].collect()
    deal_a = [r.id for r in both["deals"].collect() if r.source_offer_id == "a"][0]
    assert sorted(r.id_categories for r in links if r.id_deals == deal_a) == [1, 2, 4]
    item_brands = both["item_brands"].collect()
    assert sorted((r.id_items, r.id_brands) for r in item_brands) == [(1, 1), (2, 1)]
