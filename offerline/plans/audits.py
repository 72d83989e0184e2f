"""Audits of the stored tables and of the landed pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline.functions import label_key, normalize_timestamp
from offerline.operators import observations as ob
from offerline.operators.graph import walk_parents
from offerline.sources import feed, offers
from offerline.sources.tables import Tables

# (source table, reference column, referenced table) of the store.
REFERENCES = [
    ("stored_deals", "id_items", "stored_items"),
    ("stored_deal_categories", "id_deals", "stored_deals"),
    ("stored_deal_categories", "id_categories", "stored_categories"),
    ("stored_item_brands", "id_items", "stored_items"),
    ("stored_item_brands", "id_brands", "stored_brands"),
    ("stored_categories", "id_parent_category", "stored_categories"),
]


def link_integrity(tables: Tables) -> DataFrame:
    """Stored references whose value names no row of the referenced table."""
    found = None
    for source, column, target in REFERENCES:
        refs = tables[source].filter(F.col(column).isNotNull()).select(
            F.col("id").alias("row_id"), F.col(column).alias("missing_id")
        )
        ids = tables[target].select(F.col("id").alias("missing_id"))
        dangling = refs.join(ids, "missing_id", "left_anti").select(
            F.lit(source).alias("source_table"), F.lit(column).alias("column_name"),
            "row_id", "missing_id",
        )
        found = dangling if found is None else found.unionByName(dangling)
    return found


def _keys_held_twice(df: DataFrame, target: str, key: Column) -> DataFrame:
    return (
        df.select(key.alias("natural_key"), "id").filter(F.col("natural_key").isNotNull())
        .groupBy("natural_key")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.size("ids") >= 2)
        .select(
            F.lit(target).alias("target"), "natural_key", "ids",
            F.size("ids").cast("int").alias("n"), F.get("ids", 0).alias("keep_id"),
        )
    )


def stored_duplicates(tables: Tables) -> DataFrame:
    """Natural keys stored on more than one item or deal row."""
    return _keys_held_twice(tables.stored_items, "items", F.col("source_item_id")).unionByName(
        _keys_held_twice(tables.stored_deals, "deals", F.col("source_offer_id"))
    )


def duplicate_labels(tables: Tables) -> DataFrame:
    """Stored brands and categories whose label keys coincide."""
    out = None
    for target, df in (("brands", tables.stored_brands), ("categories", tables.stored_categories)):
        grouped = (
            df.select("id", "label").withColumn("label_key", label_key("label"))
            .filter(F.col("label_key").isNotNull())
            .groupBy("label_key")
            .agg(F.sort_array(F.collect_list(F.struct("id", "label"))).alias("_rows"))
            .filter(F.size("_rows") >= 2)
            .select(
                F.lit(target).alias("target"), "label_key",
                F.transform("_rows", lambda r: r["id"]).alias("ids"),
                F.transform("_rows", lambda r: r["label"]).alias("labels"),
                F.size("_rows").cast("int").alias("n"),
            )
        )
        out = grouped if out is None else out.unionByName(grouped)
    return out


def _landing_stats(df: DataFrame, unit: list[str], payload: str, good: Column) -> DataFrame:
    digest = F.when(F.col(payload).isNotNull(), F.sha2(F.col(payload).cast("binary"), 256))
    others = [c for c in df.columns if c not in unit and c != payload]
    return (
        df.withColumn("_digest", digest).withColumn("_good", good.cast("int"))
        .groupBy(*unit)
        .agg(
            F.count(F.lit(1)).cast("int").alias("landings"),
            F.coalesce(F.sum("_good"), F.lit(0)).cast("int").alias("good"),
            F.count_distinct("_digest").cast("int").alias("distinct_bodies"),
            F.count_distinct(F.struct(*others, "_digest")).cast("int").alias("_distinct_rows"),
        )
        .filter(F.col("landings") >= 2)
        .withColumn("exact_repeats", (F.col("landings") - F.col("_distinct_rows")).cast("int"))
        .drop("_distinct_rows")
    )


def duplicate_landings(tables: Tables) -> DataFrame:
    """Units landed twice or more, with good, distinct and exact-repeat counts.

    Bodies and photo bytes are compared by SHA-256 digest, so only digests
    travel through the shuffle."""
    cols = ["source_table", "run_id", "page", "batch", "url", "landings", "good",
            "distinct_bodies", "exact_repeats"]
    pages = _landing_stats(tables.feed_pages, ["run_id", "page"], "body", F.col("status") == 200)
    pages = pages.select(F.lit("feed_pages").alias("source_table"), "run_id", "page",
                         F.lit(None).cast("int").alias("batch"), F.lit(None).cast("string").alias("url"),
                         *cols[5:])
    responses = _landing_stats(
        tables.offer_responses.withColumn("requested", F.to_json("requested")),
        ["run_id", "page", "batch"], "body", F.col("status") == 200,
    ).select(F.lit("offer_responses").alias("source_table"), "run_id", "page", "batch",
             F.lit(None).cast("string").alias("url"), *cols[5:])
    photo = _landing_stats(
        tables.photo_files, ["url"], "content",
        (F.col("status") == 200) & F.col("content").isNotNull(),
    ).select(F.lit("photo_files").alias("source_table"), F.lit(None).cast("long").alias("run_id"),
             F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("batch"), "url",
             *cols[5:])
    return pages.unionByName(responses).unionByName(photo)


def run_starts(feed_landings: DataFrame, other_runs: DataFrame | None = None) -> DataFrame:
    """Per run: the start of the next run of the same shard (run_id mod
    1000), that is the earliest page landing of the smallest larger run_id
    that has page landings. ``other_runs`` adds runs known only from other
    tables, so that their landings can be late too."""
    starts = feed_landings.groupBy("run_id").agg(F.min("fetched_at").alias("start"))
    runs = starts.select("run_id")
    if other_runs is not None:
        runs = runs.unionByName(other_runs.select("run_id")).distinct()
    following = Window.partitionBy(F.col("run_id") % 1000).orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    return runs.join(starts, "run_id", "left").select(
        "run_id", "start", F.first("start", ignorenulls=True).over(following).alias("next_start"),
    )


def late_landings(tables: Tables) -> DataFrame:
    """Landings at or after the start of the same shard's next pull."""
    nexts = run_starts(tables.feed_pages, tables.offer_responses).filter(
        F.col("next_start").isNotNull()
    ).select("run_id", "next_start")
    pages = tables.feed_pages.select(
        F.lit("feed_pages").alias("source_table"), "run_id", "page",
        F.lit(None).cast("int").alias("batch"), "fetched_at", "status",
    )
    responses = tables.offer_responses.select(
        F.lit("offer_responses").alias("source_table"), "run_id", "page", "batch", "fetched_at", "status",
    )
    late_us = F.unix_micros("fetched_at") - F.unix_micros("next_start")
    return (
        pages.unionByName(responses).join(nexts, "run_id")
        .filter(F.col("fetched_at") >= F.col("next_start"))
        .select(
            "source_table", "run_id", "page", "batch", "fetched_at", "status",
            F.floor(late_us / F.lit(1_000_000)).cast("long").alias("late_seconds"),
        )
    )


def run_summary(tables: Tables) -> DataFrame:
    """Per pull: pages, entries, offers, request failures, rejections, timing."""
    entries = feed.feed_scan(tables.feed_pages)
    scanned = entries.groupBy("run_id").agg(
        F.count_distinct("page").cast("int").alias("pages_scanned"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("offer_id").alias("offers"),
    )
    claimed = feed.claimed_pages(tables.feed_pages)
    attempts = offers.batch_attempts(tables.offer_responses).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum((~F.col("any_good")).cast("long")).alias("failed_batches"),
    )
    obs = ob.build(tables.feed_pages, tables.offer_responses)
    split = obs.groupBy("run_id").agg(
        F.sum(F.col("reason").isNull().cast("long")).alias("accepted"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"),
    )
    times = (
        tables.feed_pages.select("run_id", "fetched_at")
        .unionByName(tables.offer_responses.select("run_id", "fetched_at"))
        .groupBy("run_id")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    )
    runs = tables.feed_pages.select("run_id").distinct()
    return (
        runs.join(scanned, "run_id", "left")
        .join(claimed, "run_id", "left")
        .join(attempts, "run_id", "left")
        .join(split, "run_id", "left")
        .join(times, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("pages_scanned", F.lit(0)).cast("int").alias("pages_scanned"),
            F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
            F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
            F.col("claimed_pages").cast("int"),
            F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
            F.coalesce("failed_batches", F.lit(0)).cast("long").alias("failed_batches"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            "first_fetched_at", "last_fetched_at",
        )
    )


def _date_value(raw: Column) -> Column:
    """A date text as compared: its normalised form, or the raw text."""
    ts = normalize_timestamp(raw)
    return F.when(raw.isNotNull(), F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), raw))


def feed_detail_mismatch(obs: DataFrame) -> DataFrame:
    """Fields where a detail record disagrees with its feed entry."""
    with_detail = obs.filter("has_detail")
    fields = F.array(
        F.struct(F.lit("start_date").alias("field"), _date_value(F.col("feed_start_date")).alias("f"),
                 _date_value(F.col("detail_start_date")).alias("d")),
        F.struct(F.lit("end_date").alias("field"), _date_value(F.col("feed_end_date")).alias("f"),
                 _date_value(F.col("detail_end_date")).alias("d")),
        F.struct(F.lit("is_sold_out").alias("field"), F.col("feed_is_sold_out").cast("string").alias("f"),
                 F.col("detail_is_sold_out").cast("string").alias("d")),
        F.struct(F.lit("categories").alias("field"), F.to_json("feed_categories").alias("f"),
                 F.to_json("detail_categories").alias("d")),
    )
    return (
        with_detail.select(*ob.SEQ, "offer_id", F.explode(fields).alias("x"))
        .filter(F.col("x.f").isNotNull() & F.col("x.d").isNotNull() & (F.col("x.f") != F.col("x.d")))
        .select(*ob.SEQ, "offer_id", "x.field",
                F.col("x.f").alias("feed_value"), F.col("x.d").alias("detail_value"))
    )


def _node_prefixes(keyed: DataFrame) -> DataFrame:
    """Every prefix path of each row's ``label_key`` split on ``/``."""
    parts = F.split(F.col("label_key"), "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda n: F.struct(
            F.array_join(F.slice(parts, 1, n), "/").alias("path"),
            n.alias("depth"),
            F.when(n > 1, F.array_join(F.slice(parts, 1, n - 1), "/")).alias("parent_path"),
        ),
    )
    return keyed.withColumn("_p", F.explode(prefixes)).select(
        "*", F.col("_p.path").alias("path"), F.col("_p.depth").alias("depth"),
        F.col("_p.parent_path").alias("parent_path"),
    ).drop("_p")


def category_tree(categories: DataFrame) -> DataFrame:
    """Hierarchy implied by slash-separated label keys."""
    keyed = categories.select("id", "label").withColumn("label_key", label_key("label")).filter(
        F.col("label_key").isNotNull()
    )
    nodes = _node_prefixes(keyed)
    return nodes.groupBy("path", "parent_path", "depth").agg(
        F.sum((F.col("label_key") == F.col("path")).cast("int")).cast("int").alias("n_labels"),
        F.count(F.lit(1)).cast("int").alias("n_under"),
    ).select("path", "parent_path", F.col("depth").cast("int"), "n_labels", "n_under")


def category_rollup(tables: Tables) -> DataFrame:
    """Deals under each category node, descendants included."""
    categories = tables.stored_categories.select("id", "label").withColumn(
        "label_key", label_key("label")
    ).filter(F.col("label_key").isNotNull())
    tree = category_tree(tables.stored_categories).select("path")
    deals = tables.stored_deals.groupBy("id").agg(
        F.max((F.col("status") == "sold out").cast("int")).alias("_sold")
    )
    links = (
        tables.stored_deal_categories.select("id_deals", "id_categories")
        .join(deals.withColumnRenamed("id", "id_deals"), "id_deals")
        .join(categories.select(F.col("id").alias("id_categories"), "label_key"), "id_categories")
        .select("id_deals", "_sold", "label_key").distinct()
    )
    under = _node_prefixes(links).select(
        "path", "id_deals", "_sold", (F.col("label_key") == F.col("path")).alias("_direct")
    )
    per_node_deal = under.groupBy("path", "id_deals").agg(
        F.max(F.col("_direct").cast("int")).alias("_direct"), F.max("_sold").alias("_sold")
    )
    counts = per_node_deal.groupBy("path").agg(
        F.sum("_direct").cast("long").alias("direct_deals"),
        F.count(F.lit(1)).alias("total_deals"),
        F.sum("_sold").cast("long").alias("sold_out_deals"),
    )
    return tree.join(counts, "path", "left").select(
        "path",
        F.coalesce("direct_deals", F.lit(0)).cast("long").alias("direct_deals"),
        F.coalesce("total_deals", F.lit(0)).cast("long").alias("total_deals"),
        F.coalesce("sold_out_deals", F.lit(0)).cast("long").alias("sold_out_deals"),
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Parent-pointer walk of every stored category to its root."""
    return walk_parents(categories.select("id", F.col("id_parent_category").alias("parent")))


# Jobs over a folder of tables.

def link_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored references whose value names no row of the referenced table (tables read from ``tables_dir``)."""
    return link_integrity(Tables(spark, tables_dir))


def stored_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys stored on more than one item or deal row (tables read from ``tables_dir``)."""
    return stored_duplicates(Tables(spark, tables_dir))


def duplicate_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored brands and categories whose label keys coincide (tables read from ``tables_dir``)."""
    return duplicate_labels(Tables(spark, tables_dir))


def duplicate_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units landed twice or more, with good, distinct and exact-repeat counts (tables read from ``tables_dir``)."""
    return duplicate_landings(Tables(spark, tables_dir))


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings at or after the start of the same shard's next pull (tables read from ``tables_dir``)."""
    return late_landings(Tables(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull: pages, entries, offers, request failures, rejections, timing (tables read from ``tables_dir``)."""
    return run_summary(Tables(spark, tables_dir))


def feed_detail_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields where a detail record disagrees with its feed entry (tables read from ``tables_dir``)."""
    t = Tables(spark, tables_dir)
    return feed_detail_mismatch(ob.build(t.feed_pages, t.offer_responses))


def category_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy implied by slash-separated label keys (tables read from ``tables_dir``)."""
    return category_tree(Tables(spark, tables_dir).stored_categories)


def category_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals under each category node, descendants included (tables read from ``tables_dir``)."""
    return category_rollup(Tables(spark, tables_dir))


def category_ancestors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent-pointer walk of every stored category to its root (tables read from ``tables_dir``)."""
    return category_ancestors(Tables(spark, tables_dir).stored_categories)


LINK_INTEGRITY_SQL = """
SELECT 'stored_deals' AS source_table, 'id_items' AS column_name, d.id AS row_id, d.id_items AS missing_id
FROM stored_deals d WHERE d.id_items IS NOT NULL AND d.id_items NOT IN (SELECT id FROM stored_items)
UNION ALL
SELECT 'stored_deal_categories', 'id_deals', l.id, l.id_deals
FROM stored_deal_categories l WHERE l.id_deals IS NOT NULL AND l.id_deals NOT IN (SELECT id FROM stored_deals)
UNION ALL
SELECT 'stored_deal_categories', 'id_categories', l.id, l.id_categories
FROM stored_deal_categories l
WHERE l.id_categories IS NOT NULL AND l.id_categories NOT IN (SELECT id FROM stored_categories)
UNION ALL
SELECT 'stored_item_brands', 'id_items', l.id, l.id_items
FROM stored_item_brands l WHERE l.id_items IS NOT NULL AND l.id_items NOT IN (SELECT id FROM stored_items)
UNION ALL
SELECT 'stored_item_brands', 'id_brands', l.id, l.id_brands
FROM stored_item_brands l WHERE l.id_brands IS NOT NULL AND l.id_brands NOT IN (SELECT id FROM stored_brands)
UNION ALL
SELECT 'stored_categories', 'id_parent_category', c.id, c.id_parent_category
FROM stored_categories c
WHERE c.id_parent_category IS NOT NULL AND c.id_parent_category NOT IN (SELECT id FROM stored_categories)
"""

STORED_DUPLICATES_SQL = """
SELECT 'items' AS target, source_item_id AS natural_key, list(id ORDER BY id) AS ids,
       CAST(count(*) AS INTEGER) AS n, min(id) AS keep_id
FROM stored_items WHERE source_item_id IS NOT NULL GROUP BY source_item_id HAVING count(*) >= 2
UNION ALL
SELECT 'deals', source_offer_id, list(id ORDER BY id), CAST(count(*) AS INTEGER), min(id)
FROM stored_deals WHERE source_offer_id IS NOT NULL GROUP BY source_offer_id HAVING count(*) >= 2
"""


KEY_SQL = "lower(strip_accents(rtrim({0}, ' ')))"

OFFER_LOOKUP_SQL = """
WITH marked AS (
    SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
                                          ELSE FALSE END, FALSE) AS good
    FROM offer_responses
), attempts AS (
    SELECT run_id, page, batch, CAST(count(*) AS INTEGER) AS attempts,
           arg_max(status, (fetched_at, status)) AS last_status
    FROM marked GROUP BY 1, 2, 3
), used AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page, batch ORDER BY fetched_at) AS rn
                   FROM marked WHERE good) WHERE rn = 1
), returned AS (
    SELECT DISTINCT run_id, page, batch, json_extract(body, '$[' || i || ']')->>'Id' AS offer_id
    FROM used, range(CAST(json_array_length(body) AS BIGINT)) t(i)
), requested AS (
    SELECT DISTINCT run_id, page, batch, unnest(requested) AS offer_id FROM offer_responses
)
SELECT r.run_id, r.page, r.batch, r.offer_id, a.attempts,
       CASE WHEN f.offer_id IS NOT NULL THEN 'found'
            WHEN u.run_id IS NOT NULL THEN 'missing' ELSE 'failed' END AS outcome,
       a.last_status
FROM requested r
JOIN attempts a USING (run_id, page, batch)
LEFT JOIN (SELECT DISTINCT run_id, page, batch FROM used) u USING (run_id, page, batch)
LEFT JOIN returned f ON f.run_id = r.run_id AND f.page = r.page AND f.batch = r.batch AND f.offer_id = r.offer_id
WHERE r.offer_id IS NOT NULL
"""

LATE_LANDINGS_SQL = """
WITH starts AS (SELECT run_id, min(fetched_at) AS start FROM feed_pages GROUP BY run_id),
runs AS (SELECT run_id FROM feed_pages UNION SELECT run_id FROM offer_responses),
nexts AS (
    SELECT r.run_id, (SELECT s.start FROM starts s WHERE s.run_id % 1000 = r.run_id % 1000
                      AND s.run_id > r.run_id ORDER BY s.run_id LIMIT 1) AS next_start
    FROM runs r
), landings AS (
    SELECT 'feed_pages' AS source_table, run_id, page, CAST(NULL AS INTEGER) AS batch, fetched_at, status
    FROM feed_pages
    UNION ALL
    SELECT 'offer_responses', run_id, page, batch, fetched_at, status FROM offer_responses
)
SELECT l.source_table, l.run_id, l.page, l.batch, l.fetched_at, l.status,
       CAST(floor((epoch_us(l.fetched_at) - epoch_us(n.next_start)) / 1000000.0) AS BIGINT) AS late_seconds
FROM landings l JOIN nexts n USING (run_id)
WHERE n.next_start IS NOT NULL AND l.fetched_at >= n.next_start
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'feed_pages' AS source_table, run_id, page, CAST(NULL AS INTEGER) AS batch, CAST(NULL AS VARCHAR) AS url,
       CAST(count(*) AS INTEGER) AS landings,
       CAST(count(*) FILTER (WHERE status = 200) AS INTEGER) AS good,
       CAST(count(DISTINCT body) AS INTEGER) AS distinct_bodies,
       CAST(count(*) - count(DISTINCT (fetched_at, status, body)) AS INTEGER) AS exact_repeats
FROM feed_pages GROUP BY run_id, page HAVING count(*) >= 2
UNION ALL
SELECT 'offer_responses', run_id, page, batch, NULL,
       CAST(count(*) AS INTEGER), CAST(count(*) FILTER (WHERE status = 200) AS INTEGER),
       CAST(count(DISTINCT body) AS INTEGER),
       CAST(count(*) - count(DISTINCT (requested, fetched_at, status, body)) AS INTEGER)
FROM offer_responses GROUP BY run_id, page, batch HAVING count(*) >= 2
UNION ALL
SELECT 'photo_files', NULL, NULL, NULL, url,
       CAST(count(*) AS INTEGER), CAST(count(*) FILTER (WHERE status = 200 AND content IS NOT NULL) AS INTEGER),
       CAST(count(DISTINCT content) AS INTEGER),
       CAST(count(*) - count(DISTINCT (fetched_at, status, content_type, content)) AS INTEGER)
FROM photo_files GROUP BY url HAVING count(*) >= 2
"""

CATEGORY_TREE_SQL = f"""
WITH keyed AS (
    SELECT {KEY_SQL.format("label")} AS label_key FROM stored_categories WHERE label IS NOT NULL
), parts AS (SELECT label_key, string_split(label_key, '/') AS segs FROM keyed),
nodes AS (
    SELECT label_key, array_to_string(segs[1:n], '/') AS path, CAST(n AS INTEGER) AS depth,
           CASE WHEN n > 1 THEN array_to_string(segs[1:n - 1], '/') END AS parent_path
    FROM parts, (SELECT unnest(range(1, CAST(len(segs) AS BIGINT) + 1)) AS n)
)
SELECT path, parent_path, depth,
       CAST(count(*) FILTER (WHERE label_key = path) AS INTEGER) AS n_labels,
       CAST(count(*) AS INTEGER) AS n_under
FROM nodes GROUP BY path, parent_path, depth
"""

CATEGORY_ROLLUP_SQL = f"""
WITH tree AS ({CATEGORY_TREE_SQL}),
keyed AS (SELECT id, {KEY_SQL.format("label")} AS label_key FROM stored_categories WHERE label IS NOT NULL),
deals AS (SELECT id, max(CASE WHEN status = 'sold out' THEN 1 ELSE 0 END) AS sold FROM stored_deals GROUP BY id),
links AS (
    SELECT DISTINCT l.id_deals, d.sold, k.label_key
    FROM stored_deal_categories l JOIN deals d ON d.id = l.id_deals JOIN keyed k ON k.id = l.id_categories
), under AS (
    SELECT t.path, l.id_deals, max(CASE WHEN l.label_key = t.path THEN 1 ELSE 0 END) AS direct, max(l.sold) AS sold
    FROM tree t JOIN links l ON l.label_key = t.path OR starts_with(l.label_key, t.path || '/')
    GROUP BY t.path, l.id_deals
)
SELECT t.path, coalesce(sum(u.direct), 0) AS direct_deals, count(u.id_deals) AS total_deals,
       coalesce(sum(u.sold), 0) AS sold_out_deals
FROM tree t LEFT JOIN under u USING (path) GROUP BY t.path
"""

DUPLICATE_LABELS_SQL = f"""
SELECT 'brands' AS target, k AS label_key, list(id ORDER BY id) AS ids, list(label ORDER BY id) AS labels,
       CAST(count(*) AS INTEGER) AS n
FROM (SELECT id, label, {KEY_SQL.format("label")} AS k FROM stored_brands) WHERE k IS NOT NULL
GROUP BY k HAVING count(*) >= 2
UNION ALL
SELECT 'categories', k, list(id ORDER BY id), list(label ORDER BY id), CAST(count(*) AS INTEGER)
FROM (SELECT id, label, {KEY_SQL.format("label")} AS k FROM stored_categories) WHERE k IS NOT NULL
GROUP BY k HAVING count(*) >= 2
"""


def _landing_audit_sql():
    from offerline.operators.observations import _observations_sql
    from offerline.sources.feed import FEED_SCAN_SQL

    summary = f"""
WITH scan AS ({FEED_SCAN_SQL}),
obs AS ({_observations_sql()}),
good_pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at) AS rn FROM feed_pages
        WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
    ) WHERE rn = 1
), marked AS (
    SELECT run_id, page, batch, bool_or(coalesce(status = 200 AND CASE WHEN json_valid(body)
           THEN json_type(body) = 'ARRAY' ELSE FALSE END, FALSE)) AS any_good
    FROM offer_responses GROUP BY 1, 2, 3
), runs AS (SELECT DISTINCT run_id FROM feed_pages)
SELECT r.run_id,
       CAST((SELECT count(DISTINCT page) FROM scan s WHERE s.run_id = r.run_id) AS INTEGER) AS pages_scanned,
       (SELECT count(*) FROM scan s WHERE s.run_id = r.run_id) AS entries,
       (SELECT count(DISTINCT offer_id) FROM scan s WHERE s.run_id = r.run_id) AS offers,
       (SELECT CAST(body->>'TotalPages' AS INTEGER) FROM good_pages g WHERE g.run_id = r.run_id AND g.page = 1)
           AS claimed_pages,
       (SELECT count(*) FROM marked m WHERE m.run_id = r.run_id) AS batches,
       (SELECT count(*) FROM marked m WHERE m.run_id = r.run_id AND NOT m.any_good) AS failed_batches,
       (SELECT count(*) FROM obs o WHERE o.run_id = r.run_id AND o.reason IS NULL) AS accepted,
       (SELECT count(*) FROM obs o WHERE o.run_id = r.run_id AND o.reason IS NOT NULL) AS rejected,
       (SELECT min(fetched_at) FROM (SELECT run_id, fetched_at FROM feed_pages
                                     UNION ALL SELECT run_id, fetched_at FROM offer_responses) x
        WHERE x.run_id = r.run_id) AS first_fetched_at,
       (SELECT max(fetched_at) FROM (SELECT run_id, fetched_at FROM feed_pages
                                     UNION ALL SELECT run_id, fetched_at FROM offer_responses) x
        WHERE x.run_id = r.run_id) AS last_fetched_at
FROM runs r
"""
    return summary


RUN_SUMMARY_SQL = _landing_audit_sql()


CATEGORY_ANCESTORS_SQL = """
WITH RECURSIVE walk(id, cur, nxt, depth, path, done, status) AS (
    SELECT id, id, id_parent_category, 0, [id], FALSE, CAST(NULL AS VARCHAR) FROM stored_categories
    UNION ALL
    SELECT w.id,
           CASE WHEN p.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN p.id ELSE w.cur END,
           CASE WHEN p.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN p.id_parent_category ELSE w.nxt END,
           CASE WHEN p.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN w.depth + 1 ELSE w.depth END,
           CASE WHEN p.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN list_append(w.path, p.id)
                ELSE w.path END,
           p.id IS NULL OR list_contains(w.path, w.nxt),
           CASE WHEN p.id IS NULL THEN 'dangling' WHEN list_contains(w.path, w.nxt) THEN 'cycle' END
    FROM walk w LEFT JOIN stored_categories p ON p.id = w.nxt
    WHERE NOT w.done AND w.nxt IS NOT NULL
), finished AS (
    SELECT * FROM walk WHERE done OR nxt IS NULL
)
SELECT id, coalesce(status, 'root_reached') AS status,
       CASE WHEN status = 'cycle' THEN NULL ELSE cur END AS root_id,
       CAST(CASE WHEN status = 'cycle' THEN NULL ELSE depth END AS INTEGER) AS depth,
       CASE WHEN status = 'cycle' THEN NULL ELSE path END AS path_ids
FROM finished
"""


def landing_quality(tables: Tables) -> DataFrame:
    """Per landed table and pull: landings, failed requests (status other
    than 200) and bodies that came back with status 200 but do not parse,
    so that unparseable bodies are counted rather than silently skipped."""
    pages = feed.parse_pages(tables.feed_pages).select(
        F.lit("feed_pages").alias("source_table"), "run_id", "status", "good"
    )
    responses = offers.parse_responses(tables.offer_responses).select(
        F.lit("offer_responses").alias("source_table"), "run_id", "status", "good"
    )
    return pages.unionByName(responses).groupBy("source_table", "run_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum((F.col("status") != 200).cast("long")).alias("failed"),
        F.sum(((F.col("status") == 200) & ~F.col("good")).cast("long")).alias("unparseable"),
    )


def landing_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and unparseable landings per table and pull (tables read from ``tables_dir``)."""
    return landing_quality(Tables(spark, tables_dir))


LANDING_QUALITY_SQL = """
SELECT 'feed_pages' AS source_table, run_id, count(*) AS landings,
       count(*) FILTER (WHERE status <> 200) AS failed,
       count(*) FILTER (WHERE status = 200 AND NOT coalesce(
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END, FALSE)) AS unparseable
FROM feed_pages GROUP BY run_id
UNION ALL
SELECT 'offer_responses', run_id, count(*),
       count(*) FILTER (WHERE status <> 200),
       count(*) FILTER (WHERE status = 200 AND NOT coalesce(
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END, FALSE))
FROM offer_responses GROUP BY run_id
"""
