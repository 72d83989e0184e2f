"""Audits against their reference SQL on the shared tables."""

import os

import duckdb
import pytest

from offerline.plans import audits

TABLES = ["feed_pages", "offer_responses", "photo_files", "stored_items", "stored_deals", "stored_brands",
          "stored_categories", "stored_deal_categories", "stored_item_brands"]


def test_category_ancestors_on_made_up_pointers(spark):
    # Made-up pointers: a chain, a two-node cycle, a node leading into the
    # cycle and a pointer to a missing id.
    nodes = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99)],
        "id bigint, id_parent_category bigint",
    )
    got = {r.id: (r.status, r.root_id, r.depth, r.path_ids) for r in audits.category_ancestors(nodes).collect()}
    assert got[3] == ("root_reached", 1, 2, [3, 2, 1])
    assert got[1] == ("root_reached", 1, 0, [1])
    assert got[4] == ("cycle", None, None, None) and got[6] == ("cycle", None, None, None)
    assert got[7] == ("dangling", 7, 0, [7])
