"""Repair of a small made-up store with every kind of duplicate and broken link."""

from datetime import datetime

from offerline.operators import merge
from offerline.plans import repair

T1, T2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
BLANK_ITEM = dict.fromkeys(merge.ITEM_VALUE_COLUMNS)


def store(spark):
    text = lambda names: ", ".join(f"{c} {'timestamp' if 'date' in c else 'string'}" for c in names)
    items = [
        {**BLANK_ITEM, "id": 1, "timestamp_inserted": T1, "source_item_id": "a", "title": "old", "color": "red"},
        {**BLANK_ITEM, "id": 4, "timestamp_inserted": T2, "source_item_id": "a", "title": "new"},
        {**BLANK_ITEM, "id": 2, "timestamp_inserted": T1, "source_item_id": None}, {**BLANK_ITEM, "id": 3, "timestamp_inserted": T1, "source_item_id": None},
        {**BLANK_ITEM, "id": 5, "timestamp_inserted": T1, "source_item_id": "A"},
    ]
    deals = [(1, None, "live", None, 5, 4, "x", 4, None, None), (2, T2, "sold out", T2, 6, None, "x", 99, None, None),
             (3, T1, "live", None, 1, 1, None, 2, None, None), (4, T1, "live", None, 1, 1, None, 99, None, None)]
    brands = [(1, T1, "Café ", "w1", None), (2, T2, "CAFE", "w2", "sponsor"), (3, T1, None, None, None), (4, T1, None, None, None)]
    categories = [(1, T1, None, "HOME"), (2, T1, None, "home "), (3, T1, 2, "HOME/Bath"), (4, T1, 77, "TOYS")]
    return {
        "items": spark.createDataFrame(items, f"id long, timestamp_inserted timestamp, source_item_id string, {text(merge.ITEM_VALUE_COLUMNS)}"),
        "deals": spark.createDataFrame(deals, "id long, timestamp_inserted timestamp, status string, timestamp_expires timestamp, price_expected int, "
                                              "price_discounted int, source_offer_id string, id_items long, list_price int, sale_price int"),
        "brands": spark.createDataFrame(brands, "id long, timestamp_inserted timestamp, label string, website string, relationship string"),
        "categories": spark.createDataFrame(categories, "id long, timestamp_inserted timestamp, id_parent_category long, label string"),
        "deal_categories": spark.createDataFrame(
            [(1, T1, 2, 2), (2, T1, 1, 1), (3, T1, 1, 3), (4, T1, 1, 50), (5, T1, None, 1), (6, T1, 1, 50)],
            "id long, timestamp_inserted timestamp, id_deals long, id_categories long"),
        "item_brands": spark.createDataFrame(
            [(1, T1, 4, 3), (2, T2, 1, 2), (3, T1, 9, 1), (4, T1, 1, None), (5, T1, 2, 2)],
            "id long, timestamp_inserted timestamp, id_items long, id_brands long"),
    }


def test_rows_merge_and_references_follow(spark):
    after, removed = repair.repair_store(store(spark))
    assert sorted(map(tuple, removed.collect())) == [
        ("brands", 2, "merged", 1), ("categories", 2, "merged", 1), ("deal_categories", 2, "merged", 1),
        ("deal_categories", 4, "dangling", None), ("deal_categories", 5, "dangling", None), ("deal_categories", 6, "dangling", None),
        ("deals", 2, "merged", 1), ("item_brands", 2, "merged", 1), ("item_brands", 3, "dangling", None),
        ("item_brands", 4, "dangling", None), ("items", 4, "merged", 1),
    ]
    rows = {name: {r.id: r for r in table.collect()} for name, table in after.items()}
    item = rows["items"][1]
    assert (item.timestamp_inserted, item.title, item.color) == (T1, "new", None)
    deal = rows["deals"][1]
    assert (deal.timestamp_inserted, deal.id_items, deal.status, deal.price_expected, deal.price_discounted) == (None, 1, "sold out", 6, None)
    assert rows["deals"][3].id_items == 2 and rows["deals"][4].id_items is None
    assert (rows["brands"][1].label, rows["brands"][1].website, rows["brands"][1].relationship) == ("CAFE", "w1", None)
    assert rows["categories"][1].label == "HOME"
    assert rows["categories"][3].id_parent_category == 1 and rows["categories"][4].id_parent_category is None
    assert {(r.id, r.id_deals, r.id_categories) for r in rows["deal_categories"].values()} == {(1, 1, 1), (3, 1, 3)}
    assert {(r.id, r.id_items, r.id_brands) for r in rows["item_brands"].values()} == {(1, 1, 1), (5, 2, 1)}


def test_second_repair_removes_nothing(spark):
    after, _ = repair.repair_store(store(spark))
    assert repair.repair_store(after)[1].count() == 0
