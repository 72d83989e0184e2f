"""A whole pull: ask for feed pages and their offers' details, land the answers, ingest them.

How many pages a pull has is known only once a page comes back empty. Pulls are
independent, so each is one row of work, and its pages are asked for in turn inside a
task. They are asked for in waves that double in length. A wave's answers are landed
before the next wave starts, so a lost executor repeats part of one wave.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators.batching import batch_offers, cap_offers
from offerline.plans.ingest import run_ingest
from offerline.sources import feed, offers
from offerline.sources.fetch import BatchFetch, PullPageFetch, fetch_offer_details, fetch_pages_in_turn, land
from offerline.sources.tables import read_table, table_path

FIRST_WAVE = 8


class Service(Protocol):
    """What a pull asks its questions. Failed requests are answers with another status than 200."""

    def pages(self, asks: DataFrame) -> DataFrame:
        """Page landings for ``asks``, see ``fetch.fetch_pages_in_turn``."""

    def details(self, batches: DataFrame) -> DataFrame:
        """One detail landing for each (run_id, page, batch, offer_ids)."""


class WebService:
    """A service behind two functions that each make one request."""

    def __init__(self, fetch_page: PullPageFetch, fetch_batch: BatchFetch):
        self.fetch_page, self.fetch_batch = fetch_page, fetch_batch

    def pages(self, asks: DataFrame) -> DataFrame:
        return fetch_pages_in_turn(asks, self.fetch_page)

    def details(self, batches: DataFrame) -> DataFrame:
        return fetch_offer_details(batches, self.fetch_batch)


def _counted_pages(landings: DataFrame) -> DataFrame:
    """(run_id, page, returned): the entries of each page, NULL if the request failed."""
    entries = F.greatest(F.coalesce(F.size(F.col("doc")["Items"]), F.lit(0)), F.lit(0))
    return feed.parse_pages(landings).select("run_id", "page", F.when(F.col("good"), entries).alias("returned"))


def land_pages(runs: DataFrame, service: Service, folder: str, cap: int | None = None, first_wave: int = FIRST_WAVE) -> None:
    """Land the pages of each pull in ``runs`` (run_id), up to its first empty or failed one.

    With a ``cap``, a pull asks for no further page once it has that many entries.
    """
    width = first_wave
    asks = runs.select("run_id").distinct().select(
        "run_id", F.lit(1).alias("first"), F.lit(width).alias("last"), F.lit(cap).cast("int").alias("room")
    )
    while not asks.isEmpty():
        answers = sess.materialize(service.pages(asks))
        land(answers, table_path(folder, "feed_pages"))
        width *= 2
        state = _counted_pages(answers).groupBy("run_id").agg(
            F.max("page").alias("reached"), F.min(F.coalesce("returned", F.lit(0))).alias("fewest"), F.sum("returned").alias("entries")
        )
        asks = sess.materialize(
            asks.join(state, "run_id").filter("fewest > 0 AND reached = last AND (room IS NULL OR entries < room)").select(
                "run_id", (F.col("last") + 1).alias("first"), (F.col("last") + width).alias("last"),
                (F.col("room") - F.col("entries")).cast("int").alias("room"),
            )
        )


def pull(
    runs: DataFrame, service: Service, stored: dict[str, DataFrame], folder: str, cap: int | None = None,
    photo_landings: DataFrame | None = None, first_wave: int = FIRST_WAVE,
) -> DataFrame:
    """Make the pulls ``runs`` (run_id), and return one row for each request made.

    Answers are landed below ``folder/landed`` and merged with the ``stored`` tables into
    the snapshot ``folder/store``. A failed detail request leaves only its own offers
    without details; they are quarantined like any others. Columns: run_id, page, batch
    (NULL for a page), asked (offer ids in the batch) and returned (entries or offers in
    the answer, NULL after a failure).
    """
    spark, landed = runs.sparkSession, f"{folder.rstrip('/')}/landed"
    land_pages(runs, service, landed, cap, first_wave)
    pages = read_table(spark, landed, "feed_pages")
    batches = sess.materialize(batch_offers(feed.feed_scan(pages)))
    if cap is not None:
        batches = batches.join(cap_offers(batches, cap), ["run_id", "page", "batch"], "left_semi")
    land(service.details(batches), table_path(landed, "offer_responses"))
    details = read_table(spark, landed, "offer_responses")
    run_ingest(spark, landed, f"{folder.rstrip('/')}/store", stored=stored, photo_landings=photo_landings)
    none = F.lit(None).cast("int")
    asked = F.size(F.filter("requested", lambda i: i.isNotNull()))
    return _counted_pages(pages).select("run_id", "page", none.alias("batch"), none.alias("asked"), "returned").unionByName(
        offers.parse_responses(details).select(
            "run_id", "page", "batch", asked.alias("asked"), F.when(F.col("good"), F.size("offers")).alias("returned")
        )
    )
