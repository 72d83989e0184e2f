"""Whole pulls from a made-up service that runs out of pages and fails at times."""

import json
import sys

from pyspark import cloudpickle

from offerline.plans.ingest import stored_tables
from offerline.plans.pull import WebService, land_pages, pull
from offerline.sources.tables import Tables
from tests import helpers
from tests.conftest import tables_dir
from tests.helpers import entry, offer, page_body

# The service's functions run in tasks, which cannot import the tests.
for module in (helpers, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)

# Entries on each page of each pull; a pull fails where it has None.
PAGES = {1: [30, 2, 0, 9], 2: [1] * 6 + [None, 5], 3: [0], 4: [26, 26, 26, 0]}


def fetch_page(run_id, page):
    n = PAGES[run_id][page - 1]
    if n is None:
        raise TimeoutError("made up")
    return 200, page_body([entry(f"r{run_id}p{page}o{i}") for i in range(n)])


def fetch_batch(ids):
    if "r1p1o27" in ids:
        return 500, None
    return 200, json.dumps([offer(i, "item-" + i) for i in ids if i != "r1p2o1"])


def made(spark, tmp_path, **options):
    runs = spark.createDataFrame([(r,) for r in PAGES], "run_id bigint")
    stored = stored_tables(Tables(spark, tables_dir("sf0.001")))
    rows = pull(runs, WebService(fetch_page, fetch_batch), stored, str(tmp_path), first_wave=2, **options).collect()
    assert len(rows) == len({r[:3] for r in rows})
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_cap_ends_a_pull(spark, tmp_path):
    got = made(spark, tmp_path, cap=27)
    assert {k for k in got if k[0] in (1, 4)} == {
        (1, 1, None), (1, 1, 0), (1, 1, 1), (4, 1, None), (4, 2, None), (4, 1, 0), (4, 1, 1), (4, 2, 0),
    }


def test_no_pulls_land_nothing(spark, tmp_path):
    land_pages(spark.createDataFrame([], "run_id bigint"), WebService(fetch_page, fetch_batch), str(tmp_path))
    assert not list(tmp_path.iterdir())
