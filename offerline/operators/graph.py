"""Graph operators: connected components and parent-pointer walks.

Both iterate a join-and-aggregate step until nothing changes. Each round's
result is written to the shared checkpoint folder, which cuts the
growing lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline import session as sess


def link_components(links: DataFrame) -> DataFrame:
    """Label every vertex that has a link with the smallest vertex it reaches.

    ``links`` has two columns of vertices; direction, repeats and self-links
    do not matter, and vertices without another to reach are left out. Each
    round hooks every vertex to whichever of itself and its neighbours has
    the smallest hash, follows that pointer once more, and replaces vertices
    by what they point at. Hash order keeps pointer paths short, so links die
    out after a number of rounds that grows with the logarithm of the longest
    path, and the remaining links shrink in each. Returns (vertex, component).
    """
    left, right = links.columns
    links = sess.materialize(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).filter("a < b").distinct()
    )
    labels = links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("root", F.col("vertex"))
    while links.limit(1).count():
        ends = links.select("a", "b").union(links.select("b", "a"))
        best = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("m"))
        hook = sess.materialize(best.select(
            F.col("a").alias("v"), F.when(F.xxhash64("a") < F.col("m.h"), F.col("a")).otherwise(F.col("m.b")).alias("p")
        ))
        above = hook.select(F.col("v").alias("p"), F.col("p").alias("pp"))
        near, hook = hook, sess.materialize(hook.join(above, "p", "left").select("v", F.coalesce("pp", "p").alias("p")))
        before = near, hook, labels, links
        labels = sess.materialize(
            labels.join(hook, labels["root"] == hook["v"], "left").select("vertex", F.coalesce("p", "root").alias("root"))
        )
        a = hook.select(F.col("v").alias("a"), F.col("p").alias("pa"))
        b = hook.select(F.col("v").alias("b"), F.col("p").alias("pb"))
        links = sess.materialize(
            links.join(a, "a").join(b, "b").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .filter("a < b").distinct()
        )
        sess.discard(*before)
    least = labels.groupBy("root").agg(F.min("vertex").alias("component"))
    return labels.join(least, "root").select("vertex", "component")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has a ``vertex`` column; ``edges`` links vertices to shared
    ``token`` values (an ASIN, a photo digest). Every vertex is linked to the
    smallest vertex with the same token, so a token held by many vertices
    costs one link per vertex rather than one per pair.
    """
    edges = sess.materialize(edges.select("vertex", "token").distinct())
    # Written before the join, so that Spark can split a very common token there.
    first = sess.materialize(edges.groupBy("token").agg(F.min("vertex").alias("first")))
    found = link_components(edges.join(first, "token").select("vertex", "first"))
    return vertices.select("vertex").join(found, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )


def walk_parents(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from every node to its root.

    ``nodes`` has ``id`` and ``parent``. Every walk advances one pointer per
    round and finished walks leave the loop, so the rounds equal the longest
    chain and each round only touches the walks still running.
    Returns per id: status (root_reached, dangling, cycle), root_id, depth
    and path_ids (ids from the node up to root_id; NULL for cycles).
    """
    ids = nodes.select("id").distinct()
    # Each state row: the node, how far it has walked, the last existing
    # node reached, the next pointer to follow and the ids seen on the way.
    state = nodes.select(
        "id",
        F.col("id").alias("at"),
        F.col("parent").alias("next"),
        F.lit(0).alias("depth"),
        F.array(F.col("id")).alias("path"),
    )
    known = ids.withColumnRenamed("id", "k")
    done = None
    while True:
        state = sess.materialize(state)
        # Rows whose next pointer is NULL are finished at a root; rows whose
        # next pointer names no node are finished as dangling; rows whose
        # next pointer is already on the path are in a cycle.
        with_flags = state.join(known, state["next"] == known["k"], "left").select(
            *state.columns, F.col("k").isNotNull().alias("_exists")
        )
        finished = with_flags.filter(
            F.col("next").isNull() | ~F.col("_exists") | F.array_contains("path", F.col("next"))
        ).select(
            "id",
            F.when(F.col("next").isNull(), F.lit("root_reached"))
            .when(~F.col("_exists"), F.lit("dangling"))
            .otherwise(F.lit("cycle")).alias("status"),
            "at", "depth", "path",
        )
        done = finished if done is None else done.unionByName(finished)
        done = sess.materialize(done)
        active = with_flags.filter(
            F.col("next").isNotNull() & F.col("_exists") & ~F.array_contains("path", F.col("next"))
        ).drop("_exists")
        if active.limit(1).count() == 0:
            break
        step = nodes.select(F.col("id").alias("_n"), F.col("parent").alias("_p"))
        state = active.join(step, active["next"] == step["_n"]).select(
            "id",
            F.col("next").alias("at"),
            F.col("_p").alias("next"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array(F.col("next"))).alias("path"),
        )
    return done.select(
        "id", "status",
        F.when(F.col("status") != "cycle", F.col("at")).alias("root_id"),
        F.when(F.col("status") != "cycle", F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("status") != "cycle", F.col("path")).alias("path_ids"),
    )
