"""Item clusters against a union-find over independently computed links."""

import os

import duckdb

from offerline.operators import observations as ob
from offerline.operators.graph import connected_components


def _union_find(items, groups):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    clusters = {}
    for i in items:
        clusters.setdefault(find(i), []).append(i)
    return {i: (min(c), len(c)) for c in clusters.values() for i in c}


def test_item_clusters_match_union_find(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("feed_pages", "offer_responses", "photo_files", "stored_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    observed = con.execute(f"""
        SELECT source_item_id, asin, image_url, run_id, page, pos FROM ({ob.ITEM_ROWS_SQL})
    """).fetchall()
    obs_photos = con.execute(f"""
        WITH acc AS ({ob.accepted_sql()}),
        photos AS (
            SELECT item_id, run_id, page, pos,
                   from_json(e_full->'$.Items[0].Photos', '[{{"Url":"VARCHAR"}}]') AS ps FROM acc
        ), flat AS (
            SELECT item_id, run_id, page, pos, u.i - 1 AS idx, ps[u.i].Url AS url
            FROM photos, (SELECT unnest(range(1, CAST(len(ps) AS BIGINT) + 1)) AS i) u
        )
        SELECT item_id, idx, arg_max(url, (run_id, page, pos)) FROM flat GROUP BY 1, 2
    """).fetchall()
    contents = dict(con.execute("""
        SELECT url, arg_max(content, fetched_at) FROM photo_files
        WHERE status = 200 AND content IS NOT NULL GROUP BY url
    """).fetchall())
    stored = con.execute("SELECT source_item_id, asin FROM stored_items WHERE source_item_id IS NOT NULL").fetchall()
    items = {r[0] for r in observed} | {r[0] for r in stored}
    by_asin, by_bytes = {}, {}
    for item, asin in [(r[0], r[1]) for r in observed] + stored:
        if asin:
            by_asin.setdefault(asin, set()).add(item)
    for item, _, url in obs_photos:
        if url in contents:
            by_bytes.setdefault(bytes(contents[url]), set()).add(item)
    expected = _union_find(items, list(by_asin.values()) + list(by_bytes.values()))

    from offerline.plans.photos import item_clusters_job

    got = {r.source_item_id: (r.cluster_id, r.cluster_size) for r in item_clusters_job(spark, folder).collect()}
    assert got == expected


def test_connected_components_on_a_chain(spark):
    # Made-up links: a chain a-b-c-d through distinct tokens, and a loner.
    vertices = spark.createDataFrame([(v,) for v in "abcde"], "vertex string")
    edges = spark.createDataFrame(
        [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("c", "t3"), ("d", "t3")], "vertex string, token string"
    )
    got = {r.vertex: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}
