"""Live landing: fetch feed pages, offer details and photos on executors.

The HTTP client is injected as a plain function, so the same jobs run
against the retailer's API in production and against files in tests. Every
request becomes one landed row shaped like the landed tables, failures
included (status -1 and a NULL body when the call raised), so a failed
request is recorded and retried later rather than failing the job. Rows
carry ``fetched_at``; landing them (``land``) appends to the landing folder
that the scans and the streaming jobs read.

Spark may run a task twice (retries, speculation); a repeated fetch only
adds an identical landing, which the scans already tolerate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The task functions below travel by value, so executors need no copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (status, body text) of one request; the body may be NULL.
PageFetch = Callable[[int], tuple[int, str | None]]
# The same for a page of a given pull.
PullPageFetch = Callable[[int, int], tuple[int, str | None]]
BatchFetch = Callable[[list[str]], tuple[int, str | None]]
# (status, content type, bytes) of one photo download.
PhotoFetch = Callable[[str], tuple[int, str | None, bytes | None]]

FEED_LANDING = "run_id bigint, page int, fetched_at timestamp, status int, body string"
OFFER_LANDING = (
    "run_id bigint, page int, batch int, requested array<string>, fetched_at timestamp, status int, body string"
)
PHOTO_LANDING = "url string, fetched_at timestamp, status int, content_type string, content binary"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _call(fetch, *args):
    try:
        return fetch(*args)
    except Exception:
        return None


def fetch_feed_pages(
    spark: SparkSession, run_id: int, pages: int, fetch_page: PageFetch, partitions: int | None = None
) -> DataFrame:
    """Request pages 1..``pages`` of one pull, spread over ``partitions`` tasks.

    The first empty page cannot be known in advance, so the page count comes
    from the feed's ``TotalPages`` or a limit; the scan stops at the first
    empty, failed or missing page whatever is fetched beyond it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["id"]:
                result = _call(fetch_page, int(page))
                status, body = result if result is not None else (-1, None)
                rows.append((run_id, int(page), _now(), int(status), body))
            yield pd.DataFrame(rows, columns=["run_id", "page", "fetched_at", "status", "body"])

    numbers = spark.range(1, pages + 1, numPartitions=partitions or min(pages, 64))
    return numbers.mapInPandas(run, FEED_LANDING)


def _entries(status: int, body: str | None) -> int:
    """How many entries a feed page holds; 0 for a failed one."""
    try:
        return len(json.loads(body)["Items"]) if status == 200 else 0
    except (TypeError, ValueError, KeyError, AttributeError):
        return 0


def fetch_pages_in_turn(asks: DataFrame, fetch_page: PullPageFetch) -> DataFrame:
    """Ask for pages of several pulls, each pull's pages one after another.

    A row of ``asks`` (run_id, first, last, room) stands for the pages ``first`` to ``last``
    of a pull. A page is asked for only if the one before it had entries, and if ``room``
    is NULL or exceeds the entries of the pages before.
    """
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for run_id, first, last, room in zip(part["run_id"], part["first"], part["last"], part["room"]):
                left = float("inf") if pd.isna(room) else room
                for page in range(int(first), int(last) + 1):
                    result = _call(fetch_page, int(run_id), page)
                    status, body = result if result is not None else (-1, None)
                    yield pd.DataFrame(
                        [(int(run_id), page, _now(), int(status), body)], columns=["run_id", "page", "fetched_at", "status", "body"]
                    )
                    found = _entries(status, body)
                    left -= found
                    if not found or left <= 0:
                        break

    return asks.select("run_id", "first", "last", "room").mapInPandas(run, FEED_LANDING)


def fetch_offer_details(batches: DataFrame, fetch_batch: BatchFetch) -> DataFrame:
    """One detail request per (run_id, page, batch) row with ``offer_ids``."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for run_id, page, batch, ids in zip(part["run_id"], part["page"], part["batch"], part["offer_ids"]):
                requested = list(ids) if ids is not None else []
                result = _call(fetch_batch, [i for i in requested if i is not None])
                status, body = result if result is not None else (-1, None)
                rows.append((int(run_id), int(page), int(batch), requested, _now(), int(status), body))
            yield pd.DataFrame(
                rows, columns=["run_id", "page", "batch", "requested", "fetched_at", "status", "body"]
            )

    return batches.select("run_id", "page", "batch", "offer_ids").mapInPandas(run, OFFER_LANDING)


def fetch_photos(urls: DataFrame, fetch_photo: PhotoFetch) -> DataFrame:
    """One download per distinct ``url``."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for url in part["url"]:
                result = _call(fetch_photo, url)
                status, content_type, content = result if result is not None else (-1, None, None)
                rows.append((url, _now(), int(status), content_type, content))
            yield pd.DataFrame(rows, columns=["url", "fetched_at", "status", "content_type", "content"])

    return urls.select("url").filter(F.col("url").isNotNull()).distinct().mapInPandas(run, PHOTO_LANDING)


def land(df: DataFrame, folder: str) -> None:
    """Append landed rows to a landing folder."""
    df.write.mode("append").parquet(folder)
