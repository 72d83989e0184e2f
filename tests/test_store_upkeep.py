"""Category parents, archiving, dump import and feature tables on made-up rows."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from offerline.plans import archive, category_parents, dump, item_features
from offerline.session import checkpoint_root, new_run_dir

T1 = datetime(2026, 1, 1)


def test_categories_form_ranges(spark):
    labels = {1: "HOME/Bath/Mats", 2: "home ", 3: "Home", 4: None, 5: "Café /x", 6: "/", 9: "HOME/Kitchen", 7: None}
    stored = spark.createDataFrame([(i, T1, 99, s) for i, s in labels.items()], "id long, timestamp_inserted timestamp, id_parent_category long, label string")
    linked = category_parents.link_category_parents(stored)
    rows = {r.id: r for r in linked.collect()}
    new = {r.label_key: (r.id, r.label) for r in rows.values() if r.is_new}
    assert {k: v[1] for k, v in new.items()} == {"home/bath": "HOME/Bath", "cafe": "Café", "": ""} and min(v[0] for v in new.values()) == 10
    parents = {1: new["home/bath"][0], 2: None, 3: None, 4: None, 5: new["cafe"][0], 6: new[""][0], 7: None, 9: 2, new["home/bath"][0]: 2}
    assert {i: rows[i].id_parent_category for i in parents} == parents
    assert rows[2].below == 3 and rows[3].below == 0 and len({r.first_no for r in rows.values()}) == len(rows)
    for p in rows.values():
        above = lambda r: r.id_parent_category is not None and (r.id_parent_category == p.id or above(rows[r.id_parent_category]))
        assert {r.id for r in rows.values() if above(r)} == {r.id for r in rows.values() if p.first_no < r.first_no <= p.last_no}
    again = {r.id: r for r in category_parents.link_category_parents(linked.select(*stored.columns)).collect()}
    assert {i: r.id_parent_category for i, r in again.items()} == {i: r.id_parent_category for i, r in rows.items()}
    assert category_parents.link_category_parents(stored.limit(0)).count() == 0


def test_archived_rows_leave_the_store_whole(spark):
    day = lambda d: datetime(2026, 5, d, tzinfo=timezone.utc)
    store = {
        "deals": spark.createDataFrame([(1, day(1), 1), (2, day(9), 1), (3, day(1), 2), (4, None, 3), (5, day(1), None), (6, day(1), 77), (7, day(5), 2)],
                                       "id long, timestamp_expires timestamp, id_items long"),
        "items": spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long"),
        "deal_categories": spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 88), (5, 1)], "id long, id_deals long"),
        "item_brands": spark.createDataFrame([(1, 1), (2, 2), (3, 77), (4, None)], "id long, id_items long"),
    }
    archived, kept = archive.archive_store(store, day(5))
    ids = lambda tables: {name: sorted(r.id for r in table.collect()) for name, table in tables.items()}
    assert ids(archived) == {"deals": [1, 3, 5, 6], "items": [], "deal_categories": [1, 5], "item_brands": []}
    archived, kept = archive.archive_store(store, day(6))
    assert ids(archived) == {"deals": [1, 3, 5, 6, 7], "items": [2], "deal_categories": [1, 5], "item_brands": [2]}
    assert ids(kept) == {"deals": [2, 4], "items": [1, 3, 4], "deal_categories": [2, 3, 4], "item_brands": [1, 3, 4]}
    assert not any(ids(archive.archive_store(kept, day(6))[0]).values())


@pytest.mark.parametrize("text, found", [
    ('{"Size": 1.10, "a": 1, "a": null, "": "x", "b": {"c": [1e999, "é"]}}', [("Size", "1.10"), ("a", None), ("b", '{"c": [1e999, "é"]}')]),
    ('["x", null, 3, "", "x"]', [("x", None), ("3", None), ("x", None)]), ('"one"', [("one", None)]), ("null", []), ("", []), (" \n", []),
    ("<ul><li>A &amp; B\n<li> <b>c</b>  d</li> x</ul>y<li></li>", [("A & B", None), ("c d", None)]),
    ("big < <i>small</i>&lt;b&gt;<![if x]>", [("big < small<b>", None)]), ('"\\ud800"', [("\\ud800", None)]),
])
def test_texts_split_into_features(text, found):
    assert item_features.split_features(text) == found


def test_feature_tables_hold_each_feature_once(spark):
    items = spark.createDataFrame([
        (1, "a", '["x", "y", "x"]'), (2, "a", '["z"]'), (3, "b", '{"x": "1"}'), (4, None, "x"), (5, "c", None), (6, "d", "x"),
    ], "id long, source_item_id string, features string")
    rows = item_features.item_features(items)
    tables = item_features.feature_tables(rows)
    names = {r.id: (r.label, r.value) for r in tables["features"].collect()}
    assert sorted(names.values(), key=str) == [("x", "1"), ("x", None), ("y", None)]
    links = sorted((r.id_items, r.sequence, *names[r.id_features]) for r in tables["item_features"].collect())
    assert links == [(1, 1, "x", None), (1, 2, "y", None), (1, 3, "x", None), (3, 1, "x", "1"), (6, 1, "x", None)]
