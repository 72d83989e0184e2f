"""Photos: attaching landed bytes to items, duplicate bytes, item clusters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import observations as ob
from offerline.operators.graph import connected_components
from offerline.sources import photos
from offerline.sources.tables import Tables


def needed_photos(acc: DataFrame) -> DataFrame:
    """One row per (item, photo index) with the url of its latest observation."""
    manifest = ob.photo_manifest(acc)
    return manifest.groupBy("source_item_id", "photo_index").agg(
        F.max_by("url", ob.seq_struct()).alias("url"),
    ).withColumn(
        "path",
        F.concat(F.lit("images/"), F.col("source_item_id"), F.lit("_photo"),
                 F.col("photo_index").cast("string"), F.lit(".jpg")),
    )


def photo_fetch(acc: DataFrame, photo_landings: DataFrame) -> DataFrame:
    """Every needed photo with the latest good bytes of its url (or NULL).

    The bytes are written once per url before the join, so that Spark can
    split a placeholder url that very many items share."""
    content = sess.materialize(photos.latest_good_content(photo_landings))
    return needed_photos(acc).join(content, "url", "left").select(
        "source_item_id", "photo_index", "url", "path",
        F.col("content").isNotNull().alias("ok"), "content",
    )


def _writer(folder: str):
    # Defined inside the function so that it travels by value with the
    # task and executors need no copy of the package.
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(f"{root}/images", recursive=True)
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                # Item ids come from the feed, so a slash in one must not name another folder.
                name = path.removeprefix("images/").replace("%", "%25").replace("/", "%2F")
                with filesystem.open_output_stream(f"{root}/images/{name}") as out:
                    out.write(content)
                rows.append((f"images/{name}", len(content)))
            yield pd.DataFrame(rows, columns=["path", "bytes"])

    return write


def write_photo_files(fetched: DataFrame, folder: str) -> DataFrame:
    """Write each present photo to ``<folder>/<path>``; returns the written
    paths and sizes. Slashes and percent signs in an item id are percent-encoded
    in its file names, so every file stays in ``<folder>/images``. Tasks
    overwrite their own files, so a retried task leaves the same result."""
    present = fetched.filter("ok").select("path", "content")
    return present.mapInPandas(_writer(folder), "path string, bytes long")


def missing_photos(fetched: DataFrame) -> DataFrame:
    """Urls of needed photos with no good fetch."""
    return fetched.filter(~F.col("ok")).select("url").distinct()


def photo_duplicates(photo_landings: DataFrame) -> DataFrame:
    """Urls whose latest good bytes are identical to another url's.

    Urls are grouped by the SHA-256 digest and length of their bytes."""
    digests = photos.content_digests(photo_landings)
    groups = digests.groupBy("digest", "bytes").agg(
        F.min("url").alias("group_url"), F.count(F.lit(1)).cast("int").alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return digests.join(groups, ["digest", "bytes"]).select("url", "group_url", "group_size", "bytes")


def item_clusters(acc: DataFrame, stored_items: DataFrame, photo_landings: DataFrame) -> DataFrame:
    """Items linked through a shared ASIN or byte-identical photos, grouped
    transitively into connected components."""
    observed = acc.select("source_item_id", "asin")
    stored = stored_items.select("source_item_id", "asin")
    items = observed.unionByName(stored).filter(F.col("source_item_id").isNotNull())
    vertices = items.select(F.col("source_item_id").alias("vertex")).distinct()
    asin_edges = items.filter(F.col("asin").isNotNull() & (F.col("asin") != "")).select(
        F.col("source_item_id").alias("vertex"), F.concat(F.lit("asin:"), "asin").alias("token")
    )
    needed = needed_photos(acc).select("source_item_id", "url")
    digests = photos.content_digests(photo_landings)
    photo_edges = needed.join(digests, "url").select(
        F.col("source_item_id").alias("vertex"),
        F.concat(F.lit("photo:"), F.col("digest"), F.lit(":"), F.col("bytes").cast("string")).alias("token"),
    )
    edges = asin_edges.unionByName(photo_edges).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("source_item_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


def photo_coverage(acc: DataFrame, photo_landings: DataFrame) -> DataFrame:
    """Per pull: photos its accepted observations need, their distinct urls,
    how many of those have good landed bytes, and the bytes landed for them.

    Watches the photo crawler: a falling share of covered urls shows
    downloads failing or lagging behind the feed."""
    manifest = ob.photo_manifest(acc).filter(F.col("url").isNotNull())
    sizes = photos.content_digests(photo_landings).select("url", "bytes")
    per_url = manifest.select("run_id", "url").distinct().join(sizes, "url", "left")
    urls = per_url.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count("bytes").alias("urls_ok"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    needed = ob.photo_manifest(acc).groupBy("run_id").agg(F.count(F.lit(1)).alias("photos"))
    return needed.join(urls, "run_id", "left").select(
        "run_id", "photos",
        F.coalesce("urls", F.lit(0)).alias("urls"),
        F.coalesce("urls_ok", F.lit(0)).alias("urls_ok"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        (F.coalesce("urls_ok", F.lit(0)) / F.col("urls")).cast("double").alias("coverage"),
    )


def photo_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo download coverage of each pull."""
    t = Tables(spark, tables_dir)
    return photo_coverage(ob.accepted(ob.build(t.feed_pages, t.offer_responses)), t.photo_files)


def photo_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the needed photos of loaded items as files, next to a list of the
    urls without a good download, and return the photos with their bytes."""
    t = Tables(spark, tables_dir)
    fetched = sess.write_result(
        photo_fetch(ob.accepted(ob.build(t.feed_pages, t.offer_responses)), t.photo_files), "photos"
    )
    folder = sess.new_run_dir(sess.checkpoint_root(spark), "photo_files")
    write_photo_files(fetched, folder).write.parquet(f"{folder}/written")
    missing_photos(fetched).write.parquet(f"{folder}/missing")
    return fetched


def photo_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls whose latest good bytes are identical to another url's (tables read from ``tables_dir``)."""
    return photo_duplicates(Tables(spark, tables_dir).photo_files)


def item_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items linked through a shared ASIN or byte-identical photos, grouped (tables read from ``tables_dir``)."""
    t = Tables(spark, tables_dir)
    acc = ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses)))
    return item_clusters(acc, t.stored_items, t.photo_files)


# Reference SQL (DuckDB): urls whose latest good bytes are identical.
PHOTO_DUPLICATES_SQL = """
WITH latest AS (
    SELECT url, arg_max(content, fetched_at) AS content FROM photo_files
    WHERE status = 200 AND content IS NOT NULL GROUP BY url
), groups AS (
    SELECT content, min(url) AS group_url, CAST(count(*) AS INTEGER) AS group_size
    FROM latest GROUP BY content HAVING count(*) >= 2
)
SELECT l.url, g.group_url, g.group_size, CAST(octet_length(l.content) AS INTEGER) AS bytes
FROM latest l JOIN groups g USING (content)
"""


def _photo_fetch_sql() -> str:
    from offerline.operators.observations import accepted_sql

    return f"""
WITH photos AS (
    SELECT item_id, run_id, page, pos,
           from_json(e_full->'$.Items[0].Photos', '[{{"Url":"VARCHAR"}}]') AS ps
    FROM ({accepted_sql()})
), flat AS (
    SELECT item_id, run_id, page, pos, CAST(u.i - 1 AS INTEGER) AS photo_index, ps[u.i].Url AS url
    FROM photos, (SELECT unnest(range(1, CAST(len(ps) AS BIGINT) + 1)) AS i) u
), needed AS (
    SELECT item_id AS source_item_id, photo_index, arg_max(url, (run_id, page, pos)) AS url
    FROM flat GROUP BY 1, 2
), content AS (
    SELECT url, arg_max(content, fetched_at) AS content FROM photo_files
    WHERE status = 200 AND content IS NOT NULL GROUP BY url
)
SELECT n.source_item_id, n.photo_index, n.url,
       'images/' || n.source_item_id || '_photo' || CAST(n.photo_index AS VARCHAR) || '.jpg' AS path,
       c.content IS NOT NULL AS ok, c.content
FROM needed n LEFT JOIN content c ON c.url = n.url
"""


# Reference SQL (DuckDB): needed photos with the latest good bytes of their url.
PHOTO_FETCH_SQL = _photo_fetch_sql()


def _coverage_sql() -> str:
    from offerline.operators.observations import PHOTO_MANIFEST_SQL

    return f"""
WITH manifest AS ({PHOTO_MANIFEST_SQL}),
sizes AS (
    SELECT url, CAST(octet_length(arg_max(content, fetched_at)) AS BIGINT) AS bytes FROM photo_files
    WHERE status = 200 AND content IS NOT NULL GROUP BY url
), per_url AS (
    SELECT m.run_id, m.url, s.bytes FROM (SELECT DISTINCT run_id, url FROM manifest WHERE url IS NOT NULL) m
    LEFT JOIN sizes s USING (url)
), urls AS (
    SELECT run_id, count(*) AS urls, count(bytes) AS urls_ok, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
    FROM per_url GROUP BY run_id
)
SELECT n.run_id, n.photos, coalesce(u.urls, 0) AS urls, coalesce(u.urls_ok, 0) AS urls_ok,
       coalesce(u.bytes, 0) AS bytes, CAST(coalesce(u.urls_ok, 0) AS DOUBLE) / u.urls AS coverage
FROM (SELECT run_id, count(*) AS photos FROM manifest GROUP BY run_id) n LEFT JOIN urls u USING (run_id)
"""


# Reference SQL (DuckDB) for photo download coverage per pull.
PHOTO_COVERAGE_SQL = _coverage_sql()
