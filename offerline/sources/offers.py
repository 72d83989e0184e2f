"""Landed offer-detail responses: parsing, landing choice and outcomes.

A response landing is good when its status is 200 and its body is a JSON
array. Per (run_id, page, batch) the earliest good landing is used, and each
element of its array is one offer record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerline import schemas

OFFER_SCAN_COLUMNS = [
    "run_id", "page", "batch", "idx", "id", "offer_id", "full_title", "brand_name", "url",
    "description", "features", "specs", "start_date", "end_date", "is_sold_out",
    "categories", "n_variants",
]


def parse_responses(landings: DataFrame) -> DataFrame:
    """Add ``offers`` (the parsed array) and ``good`` to each response landing.

    Spark's JSON reader wraps a lone object into a one-element array, so the
    body must also start with ``[``.
    """
    parsed = landings.withColumn(
        "offers", F.from_json("body", schemas.OFFER_READ_ARRAY).cast(schemas.OFFER_RESOLVED_ARRAY)
    )
    is_array = F.ltrim(F.col("body")).startswith("[") & F.col("offers").isNotNull()
    return parsed.withColumn("good", (F.col("status") == 200) & F.coalesce(is_array, F.lit(False)))


def used_responses(landings: DataFrame) -> DataFrame:
    """The earliest good landing of each (run_id, page, batch), parsed."""
    good = parse_responses(landings).filter("good")
    first = Window.partitionBy("run_id", "page", "batch").orderBy("fetched_at")
    return (
        good.withColumn("_rn", F.row_number().over(first))
        .filter(F.col("_rn") == 1)
        .select("run_id", "page", "batch", "requested", "fetched_at", "offers")
    )


def offer_records(landings: DataFrame) -> DataFrame:
    """One nested row per offer element of every used response.

    Columns: run_id, page, batch, idx, fetched_at and ``o``, the offer struct.
    """
    return used_responses(landings).select(
        "run_id", "page", "batch", "fetched_at",
        F.posexplode("offers").alias("idx", "o"),
    ).withColumn("idx", F.col("idx").cast("int"))


def offer_fields(records: DataFrame) -> DataFrame:
    """Flat offer-scan columns plus the first variant and shipping methods."""
    o = F.col("o")
    items = o["Items"]
    return records.select(
        "run_id", "page", "batch", "idx",
        o["Id"].alias("id"),
        o["OfferId"].alias("offer_id"),
        o["FullTitle"].alias("full_title"),
        o["BrandName"].alias("brand_name"),
        o["Url"].alias("url"),
        F.coalesce(o["WriteUpBody"], o["WriteupBodyAlt"]).alias("description"),
        o["Features"].alias("features"),
        o["Specs"].alias("specs"),
        o["StartDate"].alias("start_date"),
        o["EndDate"].alias("end_date"),
        o["IsSoldOut"].alias("is_sold_out"),
        o["Categories"].alias("categories"),
        F.coalesce(F.size(items), F.lit(0)).cast("int").alias("n_variants"),
        F.get(items, 0).alias("variant"),
        o["ShippingMethods"].alias("shipping_methods"),
    ).withColumn(
        # size() of a NULL array is -1 when legacy sizing is on; clamp it.
        "n_variants", F.greatest(F.col("n_variants"), F.lit(0))
    )


def offer_scan(landings: DataFrame) -> DataFrame:
    """Decode detail responses into one offer row per returned element."""
    return offer_fields(offer_records(landings)).select(*OFFER_SCAN_COLUMNS)


def batch_attempts(landings: DataFrame) -> DataFrame:
    """Per (run_id, page, batch): landings, whether any is good, latest status
    and the requested list of the latest landing."""
    parsed = parse_responses(landings)
    return parsed.groupBy("run_id", "page", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("good").cast("int")).alias("_any_good"),
        F.max_by(F.col("status"), F.struct("fetched_at", "status")).alias("last_status"),
        F.sort_array(F.collect_list(F.struct("fetched_at", "status"))).alias("_tries"),
        F.max_by(F.col("requested"), F.col("fetched_at")).alias("last_requested"),
    ).select(
        "run_id", "page", "batch", "attempts",
        (F.col("_any_good") == 1).alias("any_good"),
        "last_status",
        F.transform("_tries", lambda t: t["status"]).alias("statuses"),
        "last_requested",
    )


def failed_requests(landings: DataFrame) -> DataFrame:
    """Detail requests with no good landing, with the offers they left bare."""
    return batch_attempts(landings).filter(~F.col("any_good")).select(
        "run_id", "page", "batch", "attempts", "statuses",
        F.col("last_requested").alias("requested"),
    )


def offer_lookup(landings: DataFrame) -> DataFrame:
    """Outcome of every requested offer id: found, missing or failed."""
    attempts = batch_attempts(landings)
    requested = landings.select(
        "run_id", "page", "batch", F.explode("requested").alias("offer_id")
    ).filter(F.col("offer_id").isNotNull()).distinct()
    returned = offer_records(landings).select(
        "run_id", "page", "batch", F.col("o")["Id"].alias("offer_id")
    ).filter(F.col("offer_id").isNotNull()).distinct().withColumn("_found", F.lit(True))
    used = used_responses(landings).select("run_id", "page", "batch").withColumn("_used", F.lit(True))
    keys = ["run_id", "page", "batch"]
    return (
        requested.join(attempts, keys, "left")
        .join(used, keys, "left")
        .join(returned, keys + ["offer_id"], "left")
        .select(
            *keys, "offer_id", "attempts",
            F.when(F.col("_found"), F.lit("found"))
            .when(F.col("_used"), F.lit("missing"))
            .otherwise(F.lit("failed")).alias("outcome"),
            "last_status",
        )
    )


# Reference SQL (DuckDB) for the offer scan: earliest good landing per
# request, one row per element of its array.
OFFER_SCAN_SQL = """
WITH good AS (
    SELECT run_id, page, batch, fetched_at, body FROM offer_responses
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END
), used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page, batch ORDER BY fetched_at) AS rn FROM good
    ) WHERE rn = 1
), elements AS (
    SELECT run_id, page, batch, CAST(i AS INTEGER) AS idx, json_extract(body, '$[' || i || ']') AS e
    FROM used, range(CAST(json_array_length(body) AS BIGINT)) t(i)
)
SELECT run_id, page, batch, idx, e->>'Id' AS id, e->>'OfferId' AS offer_id,
       e->>'FullTitle' AS full_title, e->>'BrandName' AS brand_name, e->>'Url' AS url,
       coalesce(e->>'WriteUpBody', e->>'WriteupBody') AS description,
       e->>'Features' AS features, e->>'Specs' AS specs,
       e->>'StartDate' AS start_date, e->>'EndDate' AS end_date,
       CAST(e->>'IsSoldOut' AS BOOLEAN) AS is_sold_out,
       from_json(e->'Categories', '["VARCHAR"]') AS categories,
       CAST(CASE WHEN json_type(e, '$.Items') = 'ARRAY' THEN json_array_length(e, '$.Items') ELSE 0 END
            AS INTEGER) AS n_variants
FROM elements
"""

# Reference SQL (DuckDB) for detail requests that never succeeded.
FAILED_REQUESTS_SQL = """
WITH marked AS (
    SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
                                               ELSE FALSE END, FALSE) AS good
    FROM offer_responses
)
SELECT run_id, page, batch, CAST(count(*) AS INTEGER) AS attempts,
       list(status ORDER BY fetched_at, status) AS statuses,
       arg_max(requested, fetched_at) AS requested
FROM marked GROUP BY run_id, page, batch HAVING NOT bool_or(good)
"""
