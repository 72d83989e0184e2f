"""Keyed merges of incoming observation rows into the stored tables.

Each merge is a pure function ``(current, incoming) -> next``: rows absent
from ``incoming`` are kept, replaying the same input changes nothing, and
the winner for a key is chosen by arrival order ``seq``, never by chance.
Winners are picked with ``max_by`` / ``min_by`` aggregations, which combine
partially on the map side, so a key that holds a large share of the rows
(a recurring item, a popular category) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.functions import label_key
from offerline.operators.ids import assign_ids, max_id
from offerline.operators.observations import seq_struct

ITEM_VALUE_COLUMNS = [
    "title", "description", "condition", "image_url", "source_url", "source_start_date",
    "source_end_date", "asin", "color", "features", "specs",
]
ITEM_COLUMNS = ["id", "timestamp_inserted", "source_item_id", *ITEM_VALUE_COLUMNS]

DEAL_LAST_COLUMNS = [
    "status", "price_expected", "price_discounted", "timestamp_expires", "list_price", "sale_price",
]
DEAL_COLUMNS = [
    "id", "source_offer_id", "id_items", "source_item_id", "timestamp_inserted", *DEAL_LAST_COLUMNS,
]
STORED_DEAL_COLUMNS = [
    "id", "timestamp_inserted", "status", "timestamp_expires", "price_expected",
    "price_discounted", "source_offer_id", "id_items", "list_price", "sale_price",
]
BRAND_COLUMNS = ["id", "label", "label_key", "website", "relationship"]
CATEGORY_COLUMNS = ["id", "label", "label_key", "id_parent_category"]
LINK_COLUMNS = ["id_deals", "id_categories", "source_offer_id", "label_key", "is_new"]
ITEM_BRAND_COLUMNS = ["id_items", "source_item_id", "id_brands", "brand_key"]


def upsert_items(stored: DataFrame, rows: DataFrame, run_ts=None) -> DataFrame:
    """Last write wins per ``source_item_id`` for all eleven value columns,
    NULL included. Every stored copy of a key takes the winner; new keys get
    new ids in the order of their first observation."""
    incoming = rows.filter(F.col("source_item_id").isNotNull()).groupBy("source_item_id").agg(
        F.max_by(F.struct(*ITEM_VALUE_COLUMNS), seq_struct()).alias("w"),
        F.min(seq_struct()).alias("first_seq"),
    )
    s = stored.alias("s")
    matched = s.join(incoming.alias("i"), F.col("s.source_item_id") == F.col("i.source_item_id"), "left")
    present = F.col("i.source_item_id").isNotNull()
    updated = matched.select(
        F.col("s.id"), F.col("s.timestamp_inserted"), F.col("s.source_item_id"),
        *[F.when(present, F.col("i.w")[c]).otherwise(F.col("s." + c)).alias(c) for c in ITEM_VALUE_COLUMNS],
    )
    new_keys = incoming.join(stored.select("source_item_id"), "source_item_id", "left_anti")
    inserted = assign_ids(new_keys, "first_seq", max_id(stored)).select(
        "id",
        F.lit(run_ts).cast("timestamp").alias("timestamp_inserted"),
        "source_item_id",
        *[F.col("w")[c].alias(c) for c in ITEM_VALUE_COLUMNS],
    )
    return updated.unionByName(inserted)


def item_ids(items: DataFrame) -> DataFrame:
    """The id a source item id resolves to: the smallest one holding it."""
    return items.filter(F.col("source_item_id").isNotNull()).groupBy("source_item_id").agg(
        F.min("id").alias("id_items")
    )


def upsert_deals(stored: DataFrame, rows: DataFrame, items: DataFrame) -> DataFrame:
    """Last write wins per ``source_offer_id`` for status, prices and expiry;
    the item and start date of a new key come from its first observation,
    and stored rows keep theirs. ``items`` is the item table after the item
    upsert, used to resolve item ids."""
    incoming = rows.filter(F.col("source_offer_id").isNotNull()).groupBy("source_offer_id").agg(
        F.max_by(F.struct(*DEAL_LAST_COLUMNS), seq_struct()).alias("last"),
        F.min_by(F.struct("source_item_id", "timestamp_inserted"), seq_struct()).alias("first"),
        F.min(seq_struct()).alias("first_seq"),
    )
    s = stored.alias("s")
    matched = s.join(incoming.alias("i"), F.col("s.source_offer_id") == F.col("i.source_offer_id"), "left")
    present = F.col("i.source_offer_id").isNotNull()
    updated = matched.select(
        F.col("s.id"), F.col("s.source_offer_id"), F.col("s.id_items"), F.col("s.timestamp_inserted"),
        *[F.when(present, F.col("i.last")[c]).otherwise(F.col("s." + c)).alias(c) for c in DEAL_LAST_COLUMNS],
    )
    new_keys = incoming.join(stored.select("source_offer_id"), "source_offer_id", "left_anti")
    # Written before the join, so that Spark can split a very common item there.
    resolved = sess.materialize(item_ids(items))
    inserted = (
        assign_ids(new_keys, "first_seq", max_id(stored))
        .withColumn("source_item_id", F.col("first")["source_item_id"])
        .join(resolved, "source_item_id", "left")
        .select(
            "id", "source_offer_id", "id_items",
            F.col("first")["timestamp_inserted"].alias("timestamp_inserted"),
            *[F.col("last")[c].alias(c) for c in DEAL_LAST_COLUMNS],
        )
    )
    return with_item_key(updated.unionByName(inserted), items).select(*DEAL_COLUMNS)


def with_item_key(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Add the ``source_item_id`` of the item a deal points at (NULL if none)."""
    # Item ids are unique, and without an aggregate before it the join can split a hot item.
    return deals.join(items.select(F.col("id").alias("id_items"), "source_item_id"), "id_items", "left")


def with_label_key(df: DataFrame) -> DataFrame:
    return df.withColumn("label_key", label_key("label"))


def upsert_brands(stored: DataFrame, rows: DataFrame, run_ts=None) -> DataFrame:
    """Per label key the latest spelling wins; stored near-duplicates all
    take it and keep their ids; unseen keys become new brands."""
    incoming = rows.groupBy("brand_key").agg(
        F.max_by("brand", seq_struct()).alias("latest"),
        F.min(seq_struct()).alias("first_seq"),
    )
    s = with_label_key(stored).alias("s")
    matched = s.join(incoming.alias("i"), F.col("s.label_key") == F.col("i.brand_key"), "left")
    updated = matched.select(
        F.col("s.id"), F.col("s.timestamp_inserted"),
        F.when(F.col("i.brand_key").isNotNull(), F.col("i.latest")).otherwise(F.col("s.label")).alias("label"),
        F.col("s.label_key"), F.col("s.website"), F.col("s.relationship"),
    )
    known = with_label_key(stored).select(F.col("label_key").alias("brand_key")).filter("brand_key is not null")
    new_keys = incoming.join(known, "brand_key", "left_anti")
    inserted = assign_ids(new_keys, "first_seq", max_id(stored)).select(
        "id", F.lit(run_ts).cast("timestamp").alias("timestamp_inserted"),
        F.col("latest").alias("label"), F.col("brand_key").alias("label_key"),
        F.lit(None).cast("string").alias("website"), F.lit(None).cast("string").alias("relationship"),
    )
    return updated.unionByName(inserted)


def ensure_categories(stored: DataFrame, rows: DataFrame, run_ts=None) -> DataFrame:
    """Stored categories never change; each unseen label key becomes one new
    category spelled as its first occurrence."""
    first = F.struct(*[F.col(c) for c in ("run_id", "page", "pos", "idx")])
    incoming = rows.groupBy("label_key").agg(
        F.min_by("label", first).alias("first_label"),
        F.min(first).alias("first_seq"),
    )
    s = with_label_key(stored)
    known = s.select("label_key").filter("label_key is not null")
    new_keys = incoming.join(known, "label_key", "left_anti")
    inserted = assign_ids(new_keys, "first_seq", max_id(stored)).select(
        "id", F.lit(run_ts).cast("timestamp").alias("timestamp_inserted"),
        F.col("first_label").alias("label"), "label_key",
        F.lit(None).cast("long").alias("id_parent_category"),
    )
    return s.select("timestamp_inserted", *CATEGORY_COLUMNS).unionByName(inserted)


def label_ids(labels: DataFrame, id_name: str) -> DataFrame:
    """The id a label key resolves to: the smallest one holding it."""
    return labels.filter(F.col("label_key").isNotNull()).groupBy("label_key").agg(
        F.min("id").alias(id_name)
    )


def upsert_item_brands(
    stored: DataFrame, rows: DataFrame, items: DataFrame, brands: DataFrame, run_ts=None
) -> DataFrame:
    """Each item named by a branded observation gets exactly one link, to
    the brand of its latest such observation; other links stay as stored.
    New link rows get new ids in the order of their winning observation."""
    latest = rows.groupBy("source_item_id").agg(
        F.max_by("brand_key", seq_struct()).alias("brand_key"),
        F.max(seq_struct()).alias("last_seq"),
    )
    links = (
        latest.join(item_ids(items), "source_item_id")
        .join(label_ids(brands, "id_brands"), latest["brand_key"] == F.col("label_key"), "left")
        .select("id_items", "id_brands", "last_seq")
    )
    changed = changed_item_links(stored, links)
    new_links = assign_ids(changed, "last_seq", max_id(stored)).select(
        "id", F.lit(run_ts).cast("timestamp").alias("timestamp_inserted"), "id_items", "id_brands",
    )
    kept = stored.select("id", "timestamp_inserted", "id_items", "id_brands").join(
        changed.select("id_items"), "id_items", "left_anti"
    )
    result = kept.unionByName(new_links)
    item_keys = items.groupBy("id").agg(F.min("source_item_id").alias("source_item_id"))
    brand_keys = brands.groupBy("id").agg(F.min("label_key").alias("brand_key"))
    return (
        result.join(item_keys.withColumnRenamed("id", "id_items"), "id_items", "left")
        .join(brand_keys.withColumnRenamed("id", "id_brands"), "id_brands", "left")
        .select("id", "timestamp_inserted", *ITEM_BRAND_COLUMNS)
    )


def changed_item_links(stored: DataFrame, links: DataFrame) -> DataFrame:
    """Winning links whose item does not already have exactly that one link.

    An item whose stored links are already the single winning link keeps
    its stored row, so replaying a load changes nothing. Adds ``had_links``.
    """
    summary = stored.filter(F.col("id_items").isNotNull()).groupBy("id_items").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("id_brands").alias("_b_min"),
        F.max("id_brands").alias("_b_max"),
        F.count("id_brands").alias("_b_n"),
    )
    same = (
        (F.col("_n") == 1) & (F.col("_b_n") == 1)
        & F.col("_b_min").eqNullSafe(F.col("id_brands"))
    )
    return (
        links.join(summary, "id_items", "left")
        .filter(~F.coalesce(same, F.lit(False)))
        .withColumn("had_links", F.col("_n").isNotNull())
        .drop("_n", "_b_min", "_b_max", "_b_n")
    )


def deal_ids(deals: DataFrame) -> DataFrame:
    return deals.filter(F.col("source_offer_id").isNotNull()).groupBy("source_offer_id").agg(
        F.min("id").alias("id_deals")
    )


def link_categories(
    stored: DataFrame, rows: DataFrame, deals: DataFrame, categories: DataFrame, run_ts=None
) -> DataFrame:
    """Stored links unchanged plus one link per distinct (deal, category)
    pair of the observations that is not stored yet. Links use deal ids.
    Observation pairs are reduced to distinct keys before they are joined."""
    first = F.struct(*[F.col(c) for c in ("run_id", "page", "pos", "idx")])
    pairs = (
        rows.groupBy("source_offer_id", "label_key").agg(F.min(first).alias("first_seq"))
        .join(deal_ids(deals), "source_offer_id")
        .join(label_ids(categories, "id_categories"), "label_key")
        .groupBy("id_deals", "id_categories").agg(F.min("first_seq").alias("first_seq"))
    )
    existing = stored.select("id", "timestamp_inserted", "id_deals", "id_categories")
    added = pairs.join(existing.select("id_deals", "id_categories"), ["id_deals", "id_categories"], "left_anti")
    added = assign_ids(added, "first_seq", max_id(stored)).select(
        "id", F.lit(run_ts).cast("timestamp").alias("timestamp_inserted"), "id_deals", "id_categories",
    )
    result = existing.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
    deal_keys = deals.groupBy("id").agg(F.min("source_offer_id").alias("source_offer_id"))
    cat_keys = categories.groupBy("id").agg(F.min("label_key").alias("label_key"))
    return (
        result.join(deal_keys.withColumnRenamed("id", "id_deals"), "id_deals", "left")
        .join(cat_keys.withColumnRenamed("id", "id_categories"), "id_categories", "left")
        .select("id", "timestamp_inserted", *LINK_COLUMNS)
    )


def derive_deal_brands(deals: DataFrame, item_brands: DataFrame) -> DataFrame:
    """Distinct (deal, brand) pairs through the deal's item."""
    links = item_brands.select("id_items", "id_brands").filter("id_items is not null").distinct()
    return (
        deals.select(F.col("id").alias("id_deals"), "id_items").filter("id_items is not null")
        .join(links, "id_items")
        .select("id_deals", "id_brands").distinct()
    )


def _merge_sql():
    from offerline.operators.observations import DEAL_ROWS_SQL, ITEM_ROWS_SQL, accepted_sql

    key = "lower(strip_accents(rtrim({0}, ' ')))"
    items = f"""
WITH rows AS ({ITEM_ROWS_SQL}),
winners AS (
    SELECT source_item_id,
           arg_max(struct_pack(title, description, condition, image_url, source_url, source_start_date,
                               source_end_date, asin, color, features, specs), (run_id, page, pos)) AS w,
           min((run_id, page, pos)) AS first_seq
    FROM rows WHERE source_item_id IS NOT NULL GROUP BY source_item_id
), updated AS (
    SELECT s.id, s.timestamp_inserted, s.source_item_id,
           {", ".join(f"CASE WHEN w.source_item_id IS NULL THEN s.{c} ELSE w.w.{c} END AS {c}"
                      for c in ITEM_VALUE_COLUMNS)}
    FROM stored_items s LEFT JOIN winners w ON w.source_item_id = s.source_item_id
), inserted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_items) + row_number() OVER (ORDER BY first_seq) AS id,
           CAST(NULL AS TIMESTAMPTZ) AS timestamp_inserted, source_item_id,
           {", ".join(f"w.{c} AS {c}" for c in ITEM_VALUE_COLUMNS)}
    FROM winners WHERE source_item_id NOT IN (SELECT source_item_id FROM stored_items WHERE source_item_id IS NOT NULL)
)
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""
    deals = f"""
WITH items AS ({items}),
item_ids AS (SELECT source_item_id, min(id) AS id_items FROM items WHERE source_item_id IS NOT NULL GROUP BY 1),
rows AS ({DEAL_ROWS_SQL}),
winners AS (
    SELECT source_offer_id,
           arg_max(struct_pack(status, price_expected, price_discounted, timestamp_expires, list_price, sale_price),
                   (run_id, page, pos)) AS l,
           arg_min(struct_pack(source_item_id, timestamp_inserted), (run_id, page, pos)) AS f,
           min((run_id, page, pos)) AS first_seq
    FROM rows WHERE source_offer_id IS NOT NULL GROUP BY source_offer_id
), updated AS (
    SELECT s.id, s.source_offer_id, s.id_items, s.timestamp_inserted,
           {", ".join(f"CASE WHEN w.source_offer_id IS NULL THEN s.{c} ELSE w.l.{c} END AS {c}"
                      for c in DEAL_LAST_COLUMNS)}
    FROM stored_deals s LEFT JOIN winners w ON w.source_offer_id = s.source_offer_id
), inserted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_deals) + row_number() OVER (ORDER BY first_seq) AS id,
           w.source_offer_id, ii.id_items, w.f.timestamp_inserted AS timestamp_inserted,
           {", ".join(f"w.l.{c} AS {c}" for c in DEAL_LAST_COLUMNS)}
    FROM winners w LEFT JOIN item_ids ii ON ii.source_item_id = w.f.source_item_id
    WHERE w.source_offer_id NOT IN (SELECT source_offer_id FROM stored_deals WHERE source_offer_id IS NOT NULL)
), deals AS (SELECT * FROM updated UNION ALL SELECT * FROM inserted)
SELECT d.id, d.source_offer_id, d.id_items, k.source_item_id, d.timestamp_inserted,
       {", ".join("d." + c for c in DEAL_LAST_COLUMNS)}
FROM deals d LEFT JOIN (SELECT id, min(source_item_id) AS source_item_id FROM items GROUP BY id) k ON k.id = d.id_items
"""
    brands = f"""
WITH acc AS ({accepted_sql()}),
rows AS (SELECT run_id, page, pos, brand_name AS brand, {key.format("brand_name")} AS brand_key
         FROM acc WHERE brand_name <> ''),
winners AS (SELECT brand_key, arg_max(brand, (run_id, page, pos)) AS latest, min((run_id, page, pos)) AS first_seq
            FROM rows GROUP BY brand_key),
stored AS (SELECT *, {key.format("label")} AS label_key FROM stored_brands),
updated AS (
    SELECT s.id, CASE WHEN w.brand_key IS NULL THEN s.label ELSE w.latest END AS label, s.label_key,
           s.website, s.relationship
    FROM stored s LEFT JOIN winners w ON w.brand_key = s.label_key
), inserted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_brands) + row_number() OVER (ORDER BY first_seq) AS id,
           latest AS label, brand_key AS label_key, CAST(NULL AS VARCHAR) AS website,
           CAST(NULL AS VARCHAR) AS relationship
    FROM winners WHERE brand_key NOT IN (SELECT label_key FROM stored WHERE label_key IS NOT NULL)
)
SELECT * FROM updated UNION ALL SELECT * FROM inserted
"""
    categories = f"""
WITH acc AS ({accepted_sql()}),
rows AS (
    SELECT run_id, page, pos, CAST(u.i - 1 AS INTEGER) AS idx, categories[u.i] AS label
    FROM acc, (SELECT unnest(range(1, CAST(len(categories) AS BIGINT) + 1)) AS i) u
    WHERE categories[u.i] IS NOT NULL
), keyed AS (SELECT *, {key.format("label")} AS label_key FROM rows),
firsts AS (SELECT label_key, arg_min(label, (run_id, page, pos, idx)) AS first_label,
                  min((run_id, page, pos, idx)) AS first_seq FROM keyed GROUP BY label_key),
stored AS (SELECT *, {key.format("label")} AS label_key FROM stored_categories)
SELECT id, label, label_key, id_parent_category FROM stored
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_categories) + row_number() OVER (ORDER BY first_seq),
       first_label, label_key, CAST(NULL AS BIGINT)
FROM firsts WHERE label_key NOT IN (SELECT label_key FROM stored WHERE label_key IS NOT NULL)
"""
    return items, deals, brands, categories


# Reference SQL (DuckDB) for the merges, built on the observation SQL. The
# label key is modelled as lower(strip_accents(rtrim(label))).
UPSERT_ITEMS_SQL, UPSERT_DEALS_SQL, UPSERT_BRANDS_SQL, ENSURE_CATEGORIES_SQL = _merge_sql()


def _bridge_sql():
    from offerline.operators.observations import DEAL_ROWS_SQL, accepted_sql

    key = "lower(strip_accents(rtrim({0}, ' ')))"
    category_rows = f"""
    SELECT run_id, page, pos, CAST(u.i - 1 AS INTEGER) AS idx, offer_id AS source_offer_id,
           {key.format("categories[u.i]")} AS label_key
    FROM ({accepted_sql()}) acc, (SELECT unnest(range(1, CAST(len(categories) AS BIGINT) + 1)) AS i) u
    WHERE categories[u.i] IS NOT NULL"""
    links = f"""
WITH deals AS ({UPSERT_DEALS_SQL}), cats AS ({ENSURE_CATEGORIES_SQL}), rows AS ({category_rows}),
deal_ids AS (SELECT source_offer_id, min(id) AS id_deals FROM deals WHERE source_offer_id IS NOT NULL GROUP BY 1),
cat_ids AS (SELECT label_key, min(id) AS id_categories FROM cats WHERE label_key IS NOT NULL GROUP BY 1),
pairs AS (
    SELECT DISTINCT d.id_deals, c.id_categories
    FROM rows r JOIN deal_ids d USING (source_offer_id) JOIN cat_ids c USING (label_key)
), existing AS (SELECT id_deals, id_categories FROM stored_deal_categories),
result AS (
    SELECT id_deals, id_categories, FALSE AS is_new FROM existing
    UNION ALL
    SELECT p.id_deals, p.id_categories, TRUE FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.id_deals = p.id_deals AND e.id_categories = p.id_categories)
)
SELECT r.id_deals, r.id_categories, dk.source_offer_id, ck.label_key, r.is_new
FROM result r
LEFT JOIN (SELECT id, min(source_offer_id) AS source_offer_id FROM deals GROUP BY id) dk ON dk.id = r.id_deals
LEFT JOIN (SELECT id, min(label_key) AS label_key FROM cats GROUP BY id) ck ON ck.id = r.id_categories
"""
    item_brands = f"""
WITH items AS ({UPSERT_ITEMS_SQL}), brands AS ({UPSERT_BRANDS_SQL}),
rows AS (
    SELECT run_id, page, pos, item_id AS source_item_id, {key.format("brand_name")} AS brand_key
    FROM ({accepted_sql()}) WHERE brand_name <> ''
), latest AS (
    SELECT source_item_id, arg_max(brand_key, (run_id, page, pos)) AS brand_key FROM rows GROUP BY 1
), item_ids AS (SELECT source_item_id, min(id) AS id_items FROM items WHERE source_item_id IS NOT NULL GROUP BY 1),
brand_ids AS (SELECT label_key, min(id) AS id_brands FROM brands WHERE label_key IS NOT NULL GROUP BY 1),
links AS (
    SELECT ii.id_items, bi.id_brands FROM latest l JOIN item_ids ii USING (source_item_id)
    LEFT JOIN brand_ids bi ON bi.label_key = l.brand_key
), result AS (
    SELECT id_items, id_brands FROM stored_item_brands
    WHERE id_items IS NULL OR id_items NOT IN (SELECT id_items FROM links)
    UNION ALL SELECT id_items, id_brands FROM links
)
SELECT r.id_items, ik.source_item_id, r.id_brands, bk.brand_key
FROM result r
LEFT JOIN (SELECT id, min(source_item_id) AS source_item_id FROM items GROUP BY id) ik ON ik.id = r.id_items
LEFT JOIN (SELECT id, min(label_key) AS brand_key FROM brands GROUP BY id) bk ON bk.id = r.id_brands
"""
    flags = ", ".join(
        f"bool_or(s.known AND s.{c} IS DISTINCT FROM w.l.{c}) AS d_{c}" for c in DEAL_LAST_COLUMNS
    )
    names = ", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in DEAL_LAST_COLUMNS)
    change_log = f"""
WITH rows AS ({DEAL_ROWS_SQL}),
winners AS (
    SELECT source_offer_id,
           arg_max(struct_pack(status, price_expected, price_discounted, timestamp_expires, list_price, sale_price),
                   (run_id, page, pos)) AS l
    FROM rows WHERE source_offer_id IS NOT NULL GROUP BY source_offer_id
), stored AS (SELECT *, TRUE AS known FROM stored_deals WHERE source_offer_id IS NOT NULL),
per_key AS (
    SELECT w.source_offer_id, bool_or(coalesce(s.known, FALSE)) AS known, {flags}
    FROM winners w LEFT JOIN stored s ON s.source_offer_id = w.source_offer_id
    GROUP BY w.source_offer_id
), named AS (
    SELECT source_offer_id, known, list_filter([{names}], lambda x: x IS NOT NULL) AS cols FROM per_key
)
SELECT source_offer_id,
       CASE WHEN NOT known THEN 'inserted' WHEN len(cols) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN NOT known THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM named
"""
    return links, item_brands, change_log


LINK_CATEGORIES_SQL, UPSERT_ITEM_BRANDS_SQL, DEAL_CHANGE_LOG_SQL = _bridge_sql()


def _counts_sql():
    from offerline.operators.observations import DEAL_ROWS_SQL, ITEM_ROWS_SQL, _observations_sql, accepted_sql

    key = "lower(strip_accents(rtrim({0}, ' ')))"

    def actions(target, stored, winners, key_col, compare):
        differs = " OR ".join(f"s.{c} IS DISTINCT FROM w.{c}" for c in compare) or "FALSE"
        return f"""
    SELECT '{target}' AS target,
           CASE WHEN NOT bool_or(s.{key_col} IS NOT NULL) THEN 'inserted'
                WHEN bool_or(s.{key_col} IS NOT NULL AND ({differs})) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM ({winners}) w LEFT JOIN ({stored}) s ON s.{key_col} = w.{key_col}
    GROUP BY w.{key_col}"""

    item_cols = ", ".join(f"arg_max({c}, (run_id, page, pos)) AS {c}" for c in ITEM_VALUE_COLUMNS)
    deal_cols = ", ".join(f"arg_max({c}, (run_id, page, pos)) AS {c}" for c in DEAL_LAST_COLUMNS)
    item_winners = f"SELECT source_item_id, {item_cols} FROM ({ITEM_ROWS_SQL}) WHERE source_item_id IS NOT NULL GROUP BY 1"
    deal_winners = f"SELECT source_offer_id, {deal_cols} FROM ({DEAL_ROWS_SQL}) WHERE source_offer_id IS NOT NULL GROUP BY 1"
    brand_winners = (f"SELECT {key.format('brand_name')} AS label_key, arg_max(brand_name, (run_id, page, pos)) AS label "
                     f"FROM ({accepted_sql()}) WHERE brand_name <> '' GROUP BY 1")
    category_keys = (f"SELECT DISTINCT {key.format('label')} AS label_key FROM "
                     f"(SELECT unnest(categories) AS label FROM ({accepted_sql()})) WHERE label IS NOT NULL")
    stored_brands = f"SELECT {key.format('label')} AS label_key, label FROM stored_brands"
    stored_categories = f"SELECT {key.format('label')} AS label_key FROM stored_categories"
    item_brand_links = f"""
    WITH items AS ({UPSERT_ITEMS_SQL}), brands AS ({UPSERT_BRANDS_SQL}),
    latest AS (
        SELECT item_id AS source_item_id, arg_max({key.format('brand_name')}, (run_id, page, pos)) AS brand_key
        FROM ({accepted_sql()}) WHERE brand_name <> '' GROUP BY 1
    ), links AS (
        SELECT ii.id_items, bi.id_brands
        FROM latest l
        JOIN (SELECT source_item_id, min(id) AS id_items FROM items WHERE source_item_id IS NOT NULL GROUP BY 1) ii
             USING (source_item_id)
        LEFT JOIN (SELECT label_key, min(id) AS id_brands FROM brands WHERE label_key IS NOT NULL GROUP BY 1) bi
             ON bi.label_key = l.brand_key
    ), summary AS (
        SELECT id_items, count(*) AS n, min(id_brands) AS b, count(id_brands) AS nb
        FROM stored_item_brands WHERE id_items IS NOT NULL GROUP BY 1
    )
    SELECT l.id_items, s.n IS NOT NULL AS had_links
    FROM links l LEFT JOIN summary s USING (id_items)
    WHERE NOT coalesce(s.n = 1 AND s.nb = 1 AND s.b IS NOT DISTINCT FROM l.id_brands, FALSE)"""
    return f"""
WITH per_key AS (
    {actions("items", "SELECT * FROM stored_items", item_winners, "source_item_id", ITEM_VALUE_COLUMNS)}
    UNION ALL
    {actions("deals", "SELECT * FROM stored_deals", deal_winners, "source_offer_id", DEAL_LAST_COLUMNS)}
    UNION ALL
    {actions("brands", stored_brands, brand_winners, "label_key", ["label"])}
    UNION ALL
    {actions("categories", stored_categories, category_keys, "label_key", [])}
), counted AS (
    SELECT target, action, count(*) AS n FROM per_key GROUP BY 1, 2
    UNION ALL
    SELECT 'deal_categories', 'inserted', count(*) FROM ({LINK_CATEGORIES_SQL}) WHERE is_new
    UNION ALL
    SELECT 'item_brands', 'inserted', count(*) FROM ({item_brand_links})
    UNION ALL
    SELECT 'item_brands', 'replaced', count(*) FILTER (WHERE had_links) FROM ({item_brand_links})
    UNION ALL
    SELECT 'observations', CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END, count(*)
    FROM ({_observations_sql()}) GROUP BY 2
)
SELECT target, action, CAST(n AS BIGINT) AS n FROM counted WHERE n > 0
"""


INGEST_COUNTS_SQL = _counts_sql()
