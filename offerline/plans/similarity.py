"""Near-duplicate item titles by banded MinHash.

Each item's title becomes a set of terms. MinHash signatures are cut into
``BANDS`` bands of ``ROWS`` hashes; items sharing a band become candidate
pairs, and every candidate's exact Jaccard similarity decides. For a pair
with similarity s the chance of becoming a candidate is 1 - (1 - s^ROWS)^BANDS:
above 0.99 at s = 0.9 and under 0.04 at s = 0.5, so candidates stay few
while almost every near-duplicate pair is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import observations as ob
from offerline.plans.insights import TERM_PATTERN
from offerline.sources.tables import Tables

BANDS = 10
ROWS = 8
THRESHOLD = 0.9


def item_terms(acc: DataFrame) -> DataFrame:
    """Per item: the term set of the title of its latest observation."""
    latest = acc.filter(F.col("source_item_id").isNotNull()).groupBy("source_item_id").agg(
        F.max_by("title", ob.seq_struct()).alias("title")
    )
    terms = F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(TERM_PATTERN), 0), lambda t: F.lower(t)
    ))
    return latest.select("source_item_id", terms.alias("terms")).filter(F.size("terms") > 0)


def band_keys(items: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(item, band, band hash) for each band of each item's signature."""
    def smallest(seed: int):
        return F.array_min(F.transform("terms", lambda t: F.xxhash64(F.lit(seed), t)))

    signature = [smallest(seed) for seed in range(bands * rows)]
    band_hashes = F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(*signature[b * rows:(b + 1) * rows]).alias("h"))
        for b in range(bands)
    ])
    return items.select("source_item_id", F.explode(band_hashes).alias("k")).select(
        "source_item_id", "k.band", "k.h"
    )


def near_duplicate_titles(acc: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of different items whose title term sets have Jaccard
    similarity of at least ``threshold``."""
    items = sess.materialize(item_terms(acc))
    keys = band_keys(items)
    left = keys.select(F.col("source_item_id").alias("item_a"), "band", "h")
    right = keys.select(F.col("source_item_id").alias("item_b"), "band", "h")
    candidates = (
        left.join(right, ["band", "h"])
        .filter(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b").distinct()
    )
    ta = items.select(F.col("source_item_id").alias("item_a"), F.col("terms").alias("ta"))
    tb = items.select(F.col("source_item_id").alias("item_b"), F.col("terms").alias("tb"))
    scored = candidates.join(ta, "item_a").join(tb, "item_b").select(
        "item_a", "item_b",
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).cast("double").alias("jaccard"),
    )
    return scored.filter(F.col("jaccard") >= threshold)


def near_duplicate_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different items whose title term sets have Jaccard (tables read from ``tables_dir``)."""
    t = Tables(spark, tables_dir)
    return near_duplicate_titles(ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses))))
