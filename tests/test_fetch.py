"""Live landing through injected fetch functions. All bodies are made up."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from offerline.operators import batching
from offerline.sources import feed, fetch, offers


# The fake fetchers below run on executors, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _page(page):
    # Made-up feed: two pages of offers, then an empty page.
    if page == 2:
        raise ConnectionError("made-up network failure")
    items = [] if page >= 3 else [{"OfferId": f"o{page}-{i}", "Title": "t"} for i in range(30)]
    return 200, json.dumps({"Items": items, "TotalPages": 2})


def _details(ids):
    return 200, json.dumps([{"Id": i, "Items": [{"Id": "item-" + i, "Photos": [{"Url": f"u/{i}"}]}]} for i in ids])


def _photo(url):
    return (404, None, None) if url.endswith("-0") else (200, "image/jpeg", url.encode())


def test_fetch_jobs_land_rows_the_scans_read(spark):
    pages = fetch.fetch_feed_pages(spark, 7, 4, _page, partitions=2)
    got = {r.page: r.status for r in pages.collect()}
    assert got == {1: 200, 2: -1, 3: 200, 4: 200}
    entries = feed.feed_scan(pages)
    assert entries.count() == 30
    batches = batching.batch_offers(entries)
    responses = fetch.fetch_offer_details(batches, _details)
    assert sorted(r.batch for r in responses.collect()) == [0, 1]
    assert offers.offer_scan(responses).count() == 30
    urls = offers.offer_records(responses).select(F.get(F.col("o")["Items"], 0)["Photos"][0]["Url"].alias("url"))
    photos = fetch.fetch_photos(urls, _photo).collect()
    assert len(photos) == 30
    assert sum(1 for r in photos if r.status == 200 and r.content == r.url.encode()) == 29
