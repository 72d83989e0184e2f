"""Landed feed pages: parsing, landing choice and the page-stop rule.

A landing is good when its HTTP status is 200 and its body is a JSON object.
Per (run_id, page) the earliest good landing is used. A pull's pages are
read from page 1 upward and stop at the first page that has no good landing
or whose ``Items`` is empty or null; later pages are ignored whatever
``TotalPages`` claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline import schemas

# Feed-scan columns and the JSON fields they come from.
FEED_SCAN_COLUMNS = [
    "run_id", "page", "pos", "observed_at", "offer_id", "title", "condition", "url",
    "photo", "categories", "start_date", "end_date", "list_price_min", "list_price_max",
    "sale_price_min", "sale_price_max", "is_sold_out", "is_featured",
]


def parse_pages(landings: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``good`` to each page landing."""
    doc = F.from_json("body", schemas.FEED_PAGE, {"columnNameOfCorruptRecord": "_corrupt"})
    parsed = landings.withColumn("doc", doc)
    is_object = parsed["doc"].isNotNull() & (
        parsed["doc"]["_corrupt"].isNull()
        | (F.ltrim(F.col("body")).startswith("{") & F.json_object_keys("body").isNotNull())
    )
    return parsed.withColumn("good", (F.col("status") == 200) & F.coalesce(is_object, F.lit(False)))


def used_pages(landings: DataFrame) -> DataFrame:
    """The earliest good landing of each (run_id, page), parsed.

    Repeated landings are identical, so ties on ``fetched_at`` are broken by
    nothing that matters. The ``row_number`` filter plans as a group limit
    that keeps at most one row per key on each map task before the shuffle.
    """
    good = parse_pages(landings).filter("good")
    first = Window.partitionBy("run_id", "page").orderBy("fetched_at")
    return (
        good.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("run_id", "page", "fetched_at", "doc")
    )


def kept_pages(used: DataFrame) -> DataFrame:
    """(run_id, page) of the pages below each pull's stopping page.

    A page is usable when it has a good landing with a non-empty ``Items``.
    The stopping page of a pull is the smallest page number from 1 upward
    that is not usable: page 1 if page 1 is not usable, else some p + 1
    whose predecessor p is usable. Both are found with an anti-join and a
    grouped minimum, so no pull is ever gathered into one task.
    """
    usable = (
        used.filter((F.col("page") >= 1) & (F.size(F.col("doc")["Items"]) > 0))
        .select("run_id", "page")
    )
    starts = usable.select("run_id").distinct().withColumn("page", F.lit(0))
    successors = usable.unionByName(starts).select("run_id", (F.col("page") + 1).alias("page"))
    gaps = successors.join(usable, ["run_id", "page"], "left_anti")
    stops = gaps.groupBy("run_id").agg(F.min("page").alias("stop_page"))
    return (
        usable.join(stops, "run_id")
        .filter(F.col("page") < F.col("stop_page"))
        .select("run_id", "page")
    )


def scanned_pages(landings: DataFrame) -> DataFrame:
    """Used landings of the kept pages: (run_id, page, fetched_at, doc)."""
    used = used_pages(landings)
    return used.join(kept_pages(used), ["run_id", "page"], "left_semi")


def entries(pages: DataFrame) -> DataFrame:
    """One row per element of ``Items`` of each scanned page."""
    exploded = pages.select(
        "run_id", "page", F.col("fetched_at").alias("observed_at"),
        F.posexplode(F.col("doc")["Items"]).alias("pos", "e"),
    )
    e = F.col("e")
    return exploded.select(
        "run_id", "page", F.col("pos").cast("int").alias("pos"), "observed_at",
        e["OfferId"].alias("offer_id"),
        e["Title"].alias("title"),
        e["Condition"].alias("condition"),
        e["Url"].alias("url"),
        e["Photo"].alias("photo"),
        e["Categories"].alias("categories"),
        e["StartDate"].alias("start_date"),
        e["EndDate"].alias("end_date"),
        e["ListPrice"]["Minimum"].alias("list_price_min"),
        e["ListPrice"]["Maximum"].alias("list_price_max"),
        e["SalePrice"]["Minimum"].alias("sale_price_min"),
        e["SalePrice"]["Maximum"].alias("sale_price_max"),
        e["IsSoldOut"].alias("is_sold_out"),
        e["IsFeatured"].alias("is_featured"),
    )


def feed_scan(landings: DataFrame) -> DataFrame:
    """Flatten each pull's pages, below its stopping page, into entries."""
    return entries(scanned_pages(landings)).select(*FEED_SCAN_COLUMNS)


def claimed_pages(landings: DataFrame) -> DataFrame:
    """``TotalPages`` of page 1's used landing, per run."""
    used = used_pages(landings)
    return used.filter(F.col("page") == 1).select(
        "run_id", F.col("doc")["TotalPages"].alias("claimed_pages")
    )


# Reference SQL (DuckDB) for the feed scan: earliest good landing per page,
# pages below each pull's first unusable page, one row per entry.
FEED_SCAN_SQL = """
WITH good AS (
    SELECT run_id, page, fetched_at, body FROM feed_pages
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
), used AS (
    SELECT run_id, page, fetched_at, body FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at) AS rn FROM good
    ) WHERE rn = 1
), usable AS (
    SELECT run_id, page FROM used
    WHERE page >= 1 AND json_type(body, '$.Items') = 'ARRAY' AND json_array_length(body, '$.Items') > 0
), stops AS (
    SELECT u.run_id, min(u.page + 1) AS stop_page
    FROM usable u LEFT JOIN usable n ON n.run_id = u.run_id AND n.page = u.page + 1
    WHERE n.page IS NULL GROUP BY u.run_id
), kept AS (
    SELECT u.run_id, u.page FROM usable u JOIN stops s USING (run_id)
    WHERE u.page < s.stop_page AND EXISTS (SELECT 1 FROM usable f WHERE f.run_id = u.run_id AND f.page = 1)
), elements AS (
    SELECT p.run_id, p.page, CAST(i AS INTEGER) AS pos, p.fetched_at AS observed_at,
           json_extract(p.body, '$.Items[' || i || ']') AS e
    FROM used p JOIN kept USING (run_id, page),
         range(CAST(json_array_length(p.body, '$.Items') AS BIGINT)) t(i)
)
SELECT run_id, page, pos, observed_at,
       e->>'OfferId' AS offer_id, e->>'Title' AS title, e->>'Condition' AS condition,
       e->>'Url' AS url, e->>'Photo' AS photo,
       from_json(e->'Categories', '["VARCHAR"]') AS categories,
       e->>'StartDate' AS start_date, e->>'EndDate' AS end_date,
       CAST(e->'ListPrice'->>'Minimum' AS DECIMAL(18,6)) AS list_price_min,
       CAST(e->'ListPrice'->>'Maximum' AS DECIMAL(18,6)) AS list_price_max,
       CAST(e->'SalePrice'->>'Minimum' AS DECIMAL(18,6)) AS sale_price_min,
       CAST(e->'SalePrice'->>'Maximum' AS DECIMAL(18,6)) AS sale_price_max,
       CAST(e->>'IsSoldOut' AS BOOLEAN) AS is_sold_out,
       CAST(e->>'IsFeatured' AS BOOLEAN) AS is_featured
FROM elements
"""
