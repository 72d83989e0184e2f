"""Landed photo downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_good_content(photo_landings: DataFrame) -> DataFrame:
    """Per url, the bytes of its latest landing with status 200 and content."""
    good = photo_landings.filter((F.col("status") == 200) & F.col("content").isNotNull())
    return good.groupBy("url").agg(F.max_by("content", "fetched_at").alias("content"))


def content_digests(photo_landings: DataFrame) -> DataFrame:
    """Per url with good content: SHA-256 of the bytes and their length.

    Only the digest travels through later shuffles, never the bytes."""
    good = photo_landings.filter((F.col("status") == 200) & F.col("content").isNotNull()).select(
        "url", "fetched_at", F.sha2("content", 256).alias("digest"),
        F.length("content").cast("int").alias("bytes"),
    )
    latest = good.groupBy("url").agg(F.max_by(F.struct("digest", "bytes"), "fetched_at").alias("c"))
    return latest.select("url", "c.digest", "c.bytes")
