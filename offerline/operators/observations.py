"""Observations: feed entries paired with their detail records.

An observation is one feed-scan row, identified by its arrival order
``seq = (run_id, page, pos)``. Its detail record is the offer of the same
pull whose ``Id`` equals the entry's offer id (the last one by page, batch
and position when several came back). Observations that cannot load get
exactly one quarantine reason; every other observation is accepted.

All of this is row-local except two shuffles: choosing one detail per
(run_id, offer id) and the entry-to-detail join, both keyed on the offer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline import schemas
from offerline.functions import (
    blank_to_null,
    expected_price,
    first_attribute,
    label_key,
    normalize_timestamp,
    to_cents,
    to_whole_units,
)
from offerline.sources import feed, offers

SEQ = ["run_id", "page", "pos"]

FEED_DETAIL_COLUMNS = [
    "run_id", "page", "pos", "observed_at", "has_detail", "offer_id", "title", "start_date",
    "end_date", "is_sold_out", "categories", "brand_name", "description", "features", "specs",
    "source_url",
]

# Quarantine reasons, in the order they are tested.
REASONS = [
    "no_detail",
    "no_key",
    "no_variant",
    "no_item_key",
    "no_photos",
    "no_attributes",
    "schema",
]


def seq_struct(prefix: str = "") -> Column:
    """The arrival-order key as one comparable struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in SEQ])


def chosen_details(offer_landings: DataFrame) -> DataFrame:
    """One detail per (run_id, offer id): the largest (page, batch, idx)."""
    fields = offers.offer_fields(offers.offer_records(offer_landings)).filter(F.col("id").isNotNull())
    last = Window.partitionBy("run_id", "id").orderBy(
        F.col("page").desc(), F.col("batch").desc(), F.col("idx").desc()
    )
    return fields.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").drop("_rn")


def build(feed_landings: DataFrame, offer_landings: DataFrame) -> DataFrame:
    """The wide observation table: feed values, detail values, merged values,
    the first variant and the quarantine reason.
    """
    entries = feed.feed_scan(feed_landings)
    details = chosen_details(offer_landings)
    d = details.select(
        "run_id",
        F.col("id").alias("_d_id"),
        *[F.col(c).alias("d_" + c) for c in details.columns if c not in ("run_id", "id")],
    )
    joined = entries.join(
        d,
        (entries["run_id"] == d["run_id"]) & (entries["offer_id"] == d["_d_id"]),
        "left",
    ).drop(d["run_id"])
    has_detail = F.col("_d_id").isNotNull()
    v = F.col("d_variant")
    obs = joined.select(
        *SEQ,
        "observed_at",
        has_detail.alias("has_detail"),
        F.when(has_detail, F.coalesce("d_offer_id", "offer_id")).otherwise(F.col("offer_id")).alias("offer_id"),
        F.coalesce("d_full_title", "title").alias("title"),
        F.coalesce("d_start_date", "start_date").alias("start_date"),
        F.coalesce("d_end_date", "end_date").alias("end_date"),
        F.coalesce("d_is_sold_out", "is_sold_out").alias("is_sold_out"),
        F.coalesce("d_categories", "categories").alias("categories"),
        F.col("d_full_title").alias("detail_title"),
        F.col("d_brand_name").alias("brand_name"),
        F.col("d_description").alias("description"),
        F.col("d_features").alias("features"),
        F.col("d_specs").alias("specs"),
        F.col("d_url").alias("source_url"),
        # Feed values kept for comparisons with the detail.
        F.col("offer_id").alias("feed_offer_id"),
        F.col("title").alias("feed_title"),
        F.col("start_date").alias("feed_start_date"),
        F.col("end_date").alias("feed_end_date"),
        F.col("is_sold_out").alias("feed_is_sold_out"),
        F.col("categories").alias("feed_categories"),
        F.col("d_start_date").alias("detail_start_date"),
        F.col("d_end_date").alias("detail_end_date"),
        F.col("d_is_sold_out").alias("detail_is_sold_out"),
        F.col("d_categories").alias("detail_categories"),
        F.col("d_n_variants").alias("n_variants"),
        F.col("d_shipping_methods").alias("shipping_methods"),
        v.alias("variant"),
        v["Id"].alias("source_item_id"),
        v["Asin"].alias("asin"),
        v["ListPrice"].alias("list_price_exact"),
        v["SalePrice"].alias("sale_price_exact"),
    )
    return _with_reason(obs)


def _violations(obs: DataFrame) -> Column:
    """Every declared length or domain violation of the row's item and deal
    columns, as an array of (target, column_name, rule, length)."""
    checks = []
    item_values = {
        "source_item_id": F.col("source_item_id"),
        "condition": first_attribute(F.col("variant")["Attributes"], "Condition"),
        "asin": F.col("asin"),
        "color": first_attribute(F.col("variant")["Attributes"], "Color"),
        "title": F.col("detail_title"),
        "source_url": F.col("source_url"),
    }
    for name, limit in schemas.ITEM_LENGTH_LIMITS.items():
        length = F.char_length(item_values[name])
        checks.append(F.when(length > limit, F.struct(
            F.lit("items").alias("target"), F.lit(name).alias("column_name"),
            F.lit("length").alias("rule"), length.cast("int").alias("length"))))
    for name, limit in schemas.DEAL_LENGTH_LIMITS.items():
        length = F.char_length(F.col("offer_id"))
        checks.append(F.when(length > limit, F.struct(
            F.lit("deals").alias("target"), F.lit(name).alias("column_name"),
            F.lit("length").alias("rule"), length.cast("int").alias("length"))))
    status = deal_status(F.col("is_sold_out"))
    checks.append(F.when(~status.isin(*schemas.DEAL_STATUSES), F.struct(
        F.lit("deals").alias("target"), F.lit("status").alias("column_name"),
        F.lit("domain").alias("rule"), F.lit(None).cast("int").alias("length"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _with_reason(obs: DataFrame) -> DataFrame:
    v = F.col("variant")

    def empty(c: Column) -> Column:
        return c.isNull() | (c == "")

    with_v = obs.withColumn("violations", _violations(obs))
    reason = (
        F.when(~F.col("has_detail"), F.lit("no_detail"))
        .when(empty(F.col("offer_id")), F.lit("no_key"))
        .when(F.col("n_variants") == 0, F.lit("no_variant"))
        .when(empty(v["Id"]), F.lit("no_item_key"))
        .when(v["Photos"].isNull(), F.lit("no_photos"))
        .when(v["Attributes"].isNull(), F.lit("no_attributes"))
        .when(F.size("violations") > 0, F.lit("schema"))
    )
    return with_v.withColumn("reason", reason)


def deal_status(is_sold_out: Column) -> Column:
    """``sold out`` when the flag is true, else ``live`` (also when missing)."""
    return F.when(is_sold_out, F.lit("sold out")).otherwise(F.lit("live"))


def accepted(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("reason").isNull())


def feed_detail_join(obs: DataFrame) -> DataFrame:
    return obs.select(*FEED_DETAIL_COLUMNS)


def quarantine(obs: DataFrame) -> DataFrame:
    """One row per rejected observation with its single reason."""
    return obs.filter(F.col("reason").isNotNull()).select(*SEQ, "offer_id", "reason")


def conform_schema(obs: DataFrame) -> DataFrame:
    """Violations of observations that pass every earlier quarantine reason."""
    eligible = obs.filter(F.col("reason").isNull() | (F.col("reason") == "schema"))
    return eligible.select(*SEQ, F.explode("violations").alias("x")).select(
        *SEQ, "x.target", "x.column_name", "x.rule", "x.length"
    )


def image_manifest_json(source_item_id: Column, photos: Column) -> Column:
    """Compact JSON list of ``images/<item>_photo<i>.jpg``, ``[]`` if none."""
    paths = F.transform(
        photos,
        lambda p, i: F.concat(F.lit("images/"), source_item_id, F.lit("_photo"), i.cast("string"), F.lit(".jpg")),
    )
    return F.coalesce(F.to_json(paths), F.lit("[]"))


def item_rows(acc: DataFrame) -> DataFrame:
    """The item columns the item upsert writes, one row per observation."""
    v = F.col("variant")
    return acc.select(
        *SEQ,
        F.col("source_item_id"),
        F.col("detail_title").alias("title"),
        blank_to_null("description").alias("description"),
        first_attribute(v["Attributes"], "Condition").alias("condition"),
        image_manifest_json(F.col("source_item_id"), v["Photos"]).alias("image_url"),
        F.col("source_url"),
        normalize_timestamp("start_date").alias("source_start_date"),
        normalize_timestamp("end_date").alias("source_end_date"),
        F.col("asin"),
        first_attribute(v["Attributes"], "Color").alias("color"),
        blank_to_null("features").alias("features"),
        blank_to_null("specs").alias("specs"),
    )


def deal_rows(acc: DataFrame) -> DataFrame:
    """The deal columns the deal upsert writes, one row per observation."""
    lp, sp = F.col("list_price_exact"), F.col("sale_price_exact")
    return acc.select(
        *SEQ,
        F.col("offer_id").alias("source_offer_id"),
        F.col("source_item_id"),
        normalize_timestamp("start_date").alias("timestamp_inserted"),
        deal_status(F.col("is_sold_out")).alias("status"),
        to_whole_units(expected_price(lp, sp)).alias("price_expected"),
        to_whole_units(sp).alias("price_discounted"),
        normalize_timestamp("end_date").alias("timestamp_expires"),
        to_cents(lp).alias("list_price"),
        to_cents(sp).alias("sale_price"),
    )


def brand_rows(acc: DataFrame) -> DataFrame:
    """The brand named by each observation that names one."""
    return acc.filter(F.col("brand_name") != "").select(
        *SEQ, "source_item_id",
        F.col("brand_name").alias("brand"),
        label_key("brand_name").alias("brand_key"),
    )


def category_rows(acc: DataFrame) -> DataFrame:
    """Each category label of each observation, with its position."""
    exploded = acc.select(
        *SEQ, F.col("offer_id").alias("source_offer_id"),
        F.posexplode("categories").alias("idx", "label"),
    ).filter(F.col("label").isNotNull())
    return exploded.select(
        *SEQ, F.col("idx").cast("int").alias("idx"), "source_offer_id", "label",
        label_key("label").alias("label_key"),
    )


def photo_manifest(acc: DataFrame) -> DataFrame:
    """A local path for every photo of each observation's first variant."""
    exploded = acc.select(
        *SEQ, "source_item_id",
        F.posexplode(F.col("variant")["Photos"]).alias("photo_index", "p"),
    )
    return exploded.select(
        *SEQ,
        F.col("photo_index").cast("int").alias("photo_index"),
        "source_item_id",
        F.col("p")["Url"].alias("url"),
        F.concat(
            F.lit("images/"), F.col("source_item_id"), F.lit("_photo"),
            F.col("photo_index").cast("string"), F.lit(".jpg"),
        ).alias("path"),
    )


def normalize_timestamps(obs: DataFrame) -> DataFrame:
    """Both date texts of every observation with their UTC timestamps."""
    from offerline.functions import timestamp_text

    fields = F.explode(F.array(
        F.struct(F.lit("start_date").alias("field"), F.col("start_date").alias("raw")),
        F.struct(F.lit("end_date").alias("field"), F.col("end_date").alias("raw")),
    ))
    rows = obs.select(*SEQ, fields.alias("f")).select(*SEQ, "f.field", "f.raw")
    ts = normalize_timestamp("raw")
    return rows.withColumn("ts", ts).withColumn("text", timestamp_text("ts"))


def _observations_sql() -> str:
    from offerline.sources.feed import FEED_SCAN_SQL

    return f"""
WITH scan AS ({FEED_SCAN_SQL}),
good AS (
    SELECT run_id, page, batch, fetched_at, body FROM offer_responses
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END
), used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page, batch ORDER BY fetched_at) AS rn FROM good
    ) WHERE rn = 1
), elements AS (
    SELECT run_id, page, batch, i AS idx, json_extract(body, '$[' || i || ']') AS e
    FROM used, range(CAST(json_array_length(body) AS BIGINT)) t(i)
), details AS (
    SELECT * FROM (
        SELECT run_id, e->>'Id' AS id, e,
               row_number() OVER (PARTITION BY run_id, e->>'Id' ORDER BY page DESC, batch DESC, idx DESC) AS rn
        FROM elements WHERE e->>'Id' IS NOT NULL
    ) WHERE rn = 1
), joined AS (
    SELECT s.*, d.e, d.id IS NOT NULL AS has_detail
    FROM scan s LEFT JOIN details d ON d.run_id = s.run_id AND d.id = s.offer_id
), obs AS (
    SELECT run_id, page, pos, observed_at, has_detail,
           CASE WHEN has_detail THEN coalesce(e->>'OfferId', offer_id) ELSE offer_id END AS offer_id,
           coalesce(e->>'FullTitle', title) AS title,
           coalesce(e->>'StartDate', start_date) AS start_date,
           coalesce(e->>'EndDate', end_date) AS end_date,
           coalesce(CAST(e->>'IsSoldOut' AS BOOLEAN), is_sold_out) AS is_sold_out,
           coalesce(from_json(e->'Categories', '["VARCHAR"]'), categories) AS categories,
           e->>'BrandName' AS brand_name,
           coalesce(e->>'WriteUpBody', e->>'WriteupBody') AS description,
           e->>'Features' AS features, e->>'Specs' AS specs, e->>'Url' AS source_url,
           e->>'FullTitle' AS detail_title,
           CASE WHEN json_type(e, '$.Items') = 'ARRAY' THEN json_array_length(e, '$.Items') ELSE 0 END AS n_variants,
           e->>'$.Items[0].Id' AS item_id,
           e->>'$.Items[0].Asin' AS asin,
           coalesce(json_type(e, '$.Items[0].Photos'), 'NULL') = 'NULL' AS photos_null,
           coalesce(json_type(e, '$.Items[0].Attributes'), 'NULL') = 'NULL' AS attributes_null,
           from_json(e->'$.Items[0].Attributes', '[{{"Key":"VARCHAR","Value":"VARCHAR"}}]') AS attrs,
           e AS e_full,
           start_date AS feed_start_date, end_date AS feed_end_date, is_sold_out AS feed_is_sold_out,
           categories AS feed_categories, e->>'StartDate' AS detail_start_date, e->>'EndDate' AS detail_end_date,
           CAST(e->>'IsSoldOut' AS BOOLEAN) AS detail_is_sold_out,
           from_json(e->'Categories', '["VARCHAR"]') AS detail_categories
    FROM joined
), checked AS (
    SELECT *,
           nullif(list_filter(attrs, lambda a: a.Key = 'Condition')[1].Value, '') AS condition,
           nullif(list_filter(attrs, lambda a: a.Key = 'Color')[1].Value, '') AS color
    FROM obs
)
SELECT *,
       CASE
           WHEN NOT has_detail THEN 'no_detail'
           WHEN offer_id IS NULL OR offer_id = '' THEN 'no_key'
           WHEN n_variants = 0 THEN 'no_variant'
           WHEN item_id IS NULL OR item_id = '' THEN 'no_item_key'
           WHEN photos_null THEN 'no_photos'
           WHEN attributes_null THEN 'no_attributes'
           WHEN length(item_id) > 50 OR length(condition) > 50 OR length(asin) > 50
                OR length(color) > 50 OR length(detail_title) > 300 OR length(source_url) > 500
                OR length(offer_id) > 36 THEN 'schema'
       END AS reason
FROM checked
"""


# Reference SQL (DuckDB) for the observation jobs, built on the feed scan.
FEED_DETAIL_JOIN_SQL = f"""
SELECT {", ".join(FEED_DETAIL_COLUMNS)} FROM ({_observations_sql()})
"""

QUARANTINE_SQL = f"""
SELECT run_id, page, pos, offer_id, reason FROM ({_observations_sql()}) WHERE reason IS NOT NULL
"""


def _iso_timestamp_sql(raw: str) -> str:
    """DuckDB expression of the ISO date rule applied to the SQL text ``raw``."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?$"

    def part(group: int) -> str:
        return f"regexp_extract({raw}, '{pattern}', {group})"

    return (
        f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN CAST(try_strptime("
        f"{part(1)} || '-' || {part(2)} || '-' || {part(3)} || 'T' || "
        f"CASE WHEN {part(5)} = '' THEN '00:00:00' ELSE {part(5)} || ':' || {part(6)} || ':' || {part(7)} END || "
        f"CASE WHEN {part(9)} IN ('', 'Z') THEN '+00:00' ELSE {part(9)} END, "
        f"'%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ) END"
    )


def accepted_sql() -> str:
    """Reference SQL (DuckDB) of the accepted observations, wide."""
    return f"SELECT * FROM ({_observations_sql()}) WHERE reason IS NULL"


ITEM_ROWS_SQL = f"""
WITH acc AS ({accepted_sql()}), photos AS (
    SELECT a.*, from_json(a.e_photos, '[{{"Url":"VARCHAR"}}]') AS photo_list FROM (
        SELECT *, json_extract(e_full, '$.Items[0].Photos') AS e_photos FROM acc
    ) a
)
SELECT run_id, page, pos, item_id AS source_item_id, detail_title AS title,
       nullif(description, '') AS description, condition,
       to_json(list_transform(range(CAST(len(photo_list) AS BIGINT)),
               lambda i: 'images/' || item_id || '_photo' || CAST(i AS VARCHAR) || '.jpg')) AS image_url,
       source_url,
       {_iso_timestamp_sql("start_date")} AS source_start_date,
       {_iso_timestamp_sql("end_date")} AS source_end_date,
       asin, color, nullif(features, '') AS features, nullif(specs, '') AS specs
FROM photos
"""

DEAL_ROWS_SQL = f"""
WITH acc AS ({accepted_sql()}), priced AS (
    SELECT *, CAST(e_full->>'$.Items[0].ListPrice' AS DECIMAL(18,6)) AS l,
              CAST(e_full->>'$.Items[0].SalePrice' AS DECIMAL(18,6)) AS s
    FROM acc
)
SELECT run_id, page, pos, offer_id AS source_offer_id, item_id AS source_item_id,
       {_iso_timestamp_sql("start_date")} AS timestamp_inserted,
       CASE WHEN is_sold_out THEN 'sold out' ELSE 'live' END AS status,
       TRY_CAST(round(CASE WHEN l IS NULL OR l = 0 THEN s ELSE l END, 0) AS DECIMAL(10,0)) AS price_expected,
       TRY_CAST(round(s, 0) AS DECIMAL(10,0)) AS price_discounted,
       {_iso_timestamp_sql("end_date")} AS timestamp_expires,
       TRY_CAST(round(l, 2) AS DECIMAL(10,2)) AS list_price,
       TRY_CAST(round(s, 2) AS DECIMAL(10,2)) AS sale_price
FROM priced
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH o AS ({_observations_sql()}), fields AS (
    SELECT run_id, page, pos, 'start_date' AS field, start_date AS raw FROM o
    UNION ALL
    SELECT run_id, page, pos, 'end_date', end_date FROM o
), parsed AS (SELECT *, {_iso_timestamp_sql("raw")} AS ts FROM fields)
SELECT run_id, page, pos, field, raw, ts,
       coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '0000-00-00 00:00:00') AS text
FROM parsed
"""


def _date_value_sql(raw: str) -> str:
    ts = _iso_timestamp_sql(raw)
    return f"CASE WHEN {raw} IS NOT NULL THEN coalesce(strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), {raw}) END"


FEED_DETAIL_MISMATCH_SQL = f"""
WITH o AS (SELECT * FROM ({_observations_sql()}) WHERE has_detail), fields AS (
    SELECT run_id, page, pos, offer_id, 'start_date' AS field,
           {_date_value_sql("feed_start_date")} AS feed_value, {_date_value_sql("detail_start_date")} AS detail_value
    FROM o
    UNION ALL
    SELECT run_id, page, pos, offer_id, 'end_date',
           {_date_value_sql("feed_end_date")}, {_date_value_sql("detail_end_date")} FROM o
    UNION ALL
    SELECT run_id, page, pos, offer_id, 'is_sold_out',
           CAST(feed_is_sold_out AS VARCHAR), CAST(detail_is_sold_out AS VARCHAR) FROM o
    UNION ALL
    SELECT run_id, page, pos, offer_id, 'categories',
           CAST(to_json(feed_categories) AS VARCHAR), CAST(to_json(detail_categories) AS VARCHAR) FROM o
)
SELECT * FROM fields WHERE feed_value IS NOT NULL AND detail_value IS NOT NULL AND feed_value <> detail_value
"""


_LABEL_KEY_SQL = "lower(strip_accents(rtrim({0}, ' ')))"

BRAND_ROWS_SQL = f"""
SELECT run_id, page, pos, item_id AS source_item_id, brand_name AS brand,
       {_LABEL_KEY_SQL.format("brand_name")} AS brand_key
FROM ({accepted_sql()}) WHERE brand_name <> ''
"""

CATEGORY_ROWS_SQL = f"""
SELECT run_id, page, pos, CAST(u.i - 1 AS INTEGER) AS idx, offer_id AS source_offer_id,
       categories[u.i] AS label, {_LABEL_KEY_SQL.format("categories[u.i]")} AS label_key
FROM ({accepted_sql()}) acc, (SELECT unnest(range(1, CAST(len(categories) AS BIGINT) + 1)) AS i) u
WHERE categories[u.i] IS NOT NULL
"""

PHOTO_MANIFEST_SQL = f"""
WITH photos AS (
    SELECT run_id, page, pos, item_id,
           from_json(e_full->'$.Items[0].Photos', '[{{"Url":"VARCHAR"}}]') AS ps
    FROM ({accepted_sql()})
)
SELECT run_id, page, pos, CAST(u.i - 1 AS INTEGER) AS photo_index, item_id AS source_item_id,
       ps[u.i].Url AS url, 'images/' || item_id || '_photo' || CAST(u.i - 1 AS VARCHAR) || '.jpg' AS path
FROM photos, (SELECT unnest(range(1, CAST(len(ps) AS BIGINT) + 1)) AS i) u
"""

CONFORM_SCHEMA_SQL = f"""
WITH o AS (SELECT * FROM ({_observations_sql()}) WHERE reason IS NULL OR reason = 'schema'),
checks AS (
    SELECT run_id, page, pos, 'items' AS target, 'source_item_id' AS column_name, length(item_id) AS n, 50 AS lim FROM o
    UNION ALL SELECT run_id, page, pos, 'items', 'condition', length(condition), 50 FROM o
    UNION ALL SELECT run_id, page, pos, 'items', 'asin', length(asin), 50 FROM o
    UNION ALL SELECT run_id, page, pos, 'items', 'color', length(color), 50 FROM o
    UNION ALL SELECT run_id, page, pos, 'items', 'title', length(detail_title), 300 FROM o
    UNION ALL SELECT run_id, page, pos, 'items', 'source_url', length(source_url), 500 FROM o
    UNION ALL SELECT run_id, page, pos, 'deals', 'source_offer_id', length(offer_id), 36 FROM o
)
SELECT run_id, page, pos, target, column_name, 'length' AS rule, CAST(n AS INTEGER) AS length
FROM checks WHERE n > lim
"""
