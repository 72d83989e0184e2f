"""The stored category hierarchy: parent pointers, missing parents and subtree ranges.

Loads store labels such as ``HOME/Bath`` but no parents. Here each category points at the
one it lies under, and categories are numbered so that everything below one of them is a
range of numbers: a filter on a subtree needs neither a walk nor text comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators.ids import max_id, number_rows
from offerline.operators.merge import with_label_key
from offerline.plans.ingest import STORE_SCHEMAS
from offerline.sources.tables import Tables


def keys_above(key: str) -> Column:
    """The label keys above a category, topmost first; none for a NULL key."""
    parts = F.split(key, "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.rtrim(F.array_join(F.slice(parts, 1, n), "/")))
    return F.when(F.contains(F.col(key), F.lit("/")), above).otherwise(F.array().cast("array<string>"))


def link_category_parents(categories: DataFrame) -> DataFrame:
    """All categories with parents and ranges; parents that no label names are added.

    Returns the stored columns with ``id_parent_category`` set anew, and label_key, parent_key,
    is_new, below (categories under it at any depth), first_no and last_no: the categories under
    one have first numbers above its ``first_no`` and up to its ``last_no``. Of several
    categories with one label key, that with the smallest id is the parent. Categories without
    a label stand alone. New categories are spelled as in the label with the smallest id.
    """
    keyed = sess.materialize(with_label_key(categories).withColumn("above", keys_above("label_key")))
    named = keyed.select("id", "label", F.posexplode("above").alias("depth", "label_key")).groupBy("label_key").agg(
        F.min_by(F.struct("label", "depth"), "id").alias("by")
    )
    missing = named.join(keyed.select("label_key").distinct(), "label_key", "left_anti")
    added = number_rows(missing, [F.col("label_key")], "n").select(
        (F.col("n") + max_id(categories)).cast("bigint").alias("id"), F.current_timestamp().alias("timestamp_inserted"),
        F.expr("rtrim(substring_index(by.label, '/', by.depth + 1))").alias("label"), "label_key",
        keys_above("label_key").alias("above"), F.lit(True).alias("is_new"),
    )
    nodes = sess.materialize(
        keyed.drop("id_parent_category").withColumn("is_new", F.lit(False)).unionByName(added)
    )
    under = nodes.select(F.explode("above").alias("label_key")).groupBy("label_key").agg(F.count("*").alias("n_under"))
    # Written before the joins, so that a parent of very many categories can be split there.
    heads = sess.materialize(
        nodes.filter("label_key IS NOT NULL").groupBy("label_key").agg(F.min("id").alias("head")).join(under, "label_key", "left")
    )
    parents = heads.select(F.col("label_key").alias("parent_key"), F.col("head").alias("id_parent_category"))
    placed = nodes.withColumn("parent_key", F.try_element_at("above", F.lit(-1))).join(heads, "label_key", "left").join(
        parents, "parent_key", "left"
    ).withColumn("leads", F.coalesce(F.col("id") == F.col("head"), F.lit(False)))
    # Paths sort a category right before all below it, and others of its label before it.
    path = F.when(F.col("label_key").isNotNull(), F.concat("above", F.array("label_key"))).otherwise(F.col("above"))
    numbered = number_rows(placed.withColumn("path", path), [F.col("path"), F.col("leads"), F.col("id")], "first_no")
    below = F.when(F.col("leads"), F.coalesce("n_under", F.lit(0))).otherwise(0).cast("bigint")
    return numbered.withColumn("below", below).withColumn("first_no", F.col("first_no").cast("bigint")).select(
        *STORE_SCHEMAS["categories"], "label_key", "parent_key", "is_new", "below", "first_no",
        (F.col("first_no") + F.col("below")).alias("last_no"),
    )


def link_category_parents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the categories table with parents, and return each category's place in the hierarchy."""
    linked = sess.materialize(link_category_parents(Tables(spark, tables_dir).stored_categories))
    sess.write_result(linked.select(*STORE_SCHEMAS["categories"]), "categories")
    return linked.select("id", "label_key", "id_parent_category", "parent_key", "is_new", "below", "first_no", "last_no")


# Reference SQL (DuckDB): each category's parent and range, siblings in the order of their label keys.
CATEGORY_PARENTS_SQL = """
WITH keyed AS (
    SELECT id, lower(strip_accents(rtrim(label, ' '))) AS label_key, FALSE AS is_new FROM stored_categories
), paths AS (
    SELECT *, coalesce(list_transform(range(1, len(string_split(label_key, '/'))),
        lambda n: rtrim(array_to_string(string_split(label_key, '/')[1:n], '/'), ' ')), []) AS above FROM keyed
), missing AS (
    SELECT DISTINCT unnest(above) AS label_key FROM paths EXCEPT SELECT label_key FROM keyed
), nodes AS (
    SELECT * FROM paths UNION ALL
    SELECT (SELECT max(id) FROM keyed) + row_number() OVER (ORDER BY label_key), label_key, TRUE,
        list_transform(range(1, len(string_split(label_key, '/'))),
            lambda n: rtrim(array_to_string(string_split(label_key, '/')[1:n], '/'), ' '))
    FROM missing
), under AS (
    SELECT label_key, count(*) AS n FROM (SELECT unnest(above) AS label_key FROM nodes) GROUP BY ALL
), heads AS (
    SELECT label_key, min(id) AS head FROM nodes WHERE label_key IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT c.id, c.label_key, p.head AS id_parent_category, c.above[-1] AS parent_key, c.is_new,
           CASE WHEN c.id = h.head THEN coalesce(u.n, 0) ELSE 0 END AS below,
           row_number() OVER (ORDER BY CASE WHEN c.label_key IS NULL THEN [] ELSE list_append(c.above, c.label_key) END,
                              coalesce(c.id = h.head, FALSE), c.id) AS first_no
    FROM nodes c LEFT JOIN heads h USING (label_key) LEFT JOIN under u USING (label_key) LEFT JOIN heads p ON p.label_key = c.above[-1]
)
SELECT *, first_no + below AS last_no FROM placed
"""
