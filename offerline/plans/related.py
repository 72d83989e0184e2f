"""The items with the most similar titles, from an inverted index searched rarest terms first.

A title is its set of terms, weighted by ln(items / items with the term), and two titles
are as similar as the cosine of their weights. First, counts alone bound the tenth best
similarity of each title from below: where enough titles hold the same two terms, those of
them with the least length are at least so similar. Terms have one order, rarest first.
What two titles share from some term on is at most the product of the lengths that both
have from there on, their ``rest``. So a title asks for a term only if its own rest, times
that of the other titles in the index, can still reach its bound. The index is cut into
levels of rest, and levels that cannot matter are never read: a term in half of all titles
meets only the few titles that consist of little else.

Titles that ask and titles that hold a term at some level meet in blocks of bounded size.
A task compares two blocks and returns only the best of each title, so the pairs
themselves are never written.

Items with equal terms are searched once, and take each other's places in the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import observations as ob
from offerline.plans.similarity import item_terms
from offerline.sources.tables import Tables

RELATED = 10
# A term that no more titles have is one level of the index.
RARE = 50
# Pairs among so many of a title's rarest terms bound its similarities from below.
BOUND_TERMS = 6
# Titles on each side of a comparison, about.
BLOCK = 1000
LEVELS = 16
SHRINK = 0.8
# Bounds are compared with a margin for rounding.
MARGIN = 1 - 1e-9


def title_vectors(items: DataFrame, n: int) -> DataFrame:
    """(id, class, n_items, terms, norm, rest) for each distinct set of terms; ids are in order of the classes.

    ``items`` has source_item_id and terms, and ``n`` is the number of all items. ``terms``
    are structs of held (titles with the term), term and weight, rarest first. Terms that
    all items have weigh nothing and are left out.
    """
    sets = items.groupBy("terms").agg(F.min("source_item_id").alias("class"), F.count("*").alias("n_items"))
    uses = sess.materialize(sets.select("class", "n_items", F.explode("terms").alias("word")))
    # Written before the join, so that Spark can split a very common term there.
    counts = sess.materialize(uses.groupBy("word").agg(F.sum("n_items").alias("d"), F.count("*").alias("held")))
    weighed = uses.join(counts.filter(F.col("d") < n), "word").select(
        "class", "n_items", F.struct("held", F.xxhash64("word").alias("term"), F.log(F.lit(n) / F.col("d")).alias("weight")).alias("t")
    )
    vectors = weighed.groupBy("class", "n_items").agg(F.sort_array(F.collect_list("t")).alias("terms"))
    length = lambda terms: F.sqrt(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
    rest = F.transform("terms", lambda t, i: length(F.slice("terms", i + 1, F.size("terms"))) / F.col("norm"))
    return vectors.withColumn("norm", length(F.col("terms"))).withColumn("rest", rest).sort("class").withColumn(
        "id", F.monotonically_increasing_id()
    )


def similarity_bounds(vectors: DataFrame, k: int = RELATED) -> DataFrame:
    """(id, floor): the ``k``-th best similarity of a title is at least ``floor``.

    Titles of which no term is in ``k`` others are left out.
    """
    first = F.slice("terms", 1, BOUND_TERMS)
    square = lambda t: t["weight"] * t["weight"]
    # A term paired with itself stands for the term alone.
    pairs = F.flatten(F.transform(first, lambda t, i: F.transform(F.slice(first, i + 1, BOUND_TERMS), lambda u: F.struct(
        F.xxhash64(t["term"], u["term"]).alias("key"),
        (square(t) + F.when(t["term"] == u["term"], 0.0).otherwise(square(u))).alias("product"),
    ))))
    keys = vectors.select("id", "norm", F.explode(pairs).alias("p")).select("id", "norm", "p.key", "p.product")
    order = Window.partitionBy("key").orderBy("norm")
    # One more than k, since a title is among those that hold its terms.
    far = sess.materialize(keys.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") == k + 1).select(
        "key", F.col("norm").alias("far")
    ))
    return keys.join(far, "key").groupBy("id").agg(F.max(F.col("product") / (F.col("norm") * F.col("far"))).alias("floor"))


def _level(rest: Column) -> Column:
    """The index level of a rest; level i holds those up to ``SHRINK ** i``."""
    level = F.least(F.lit(LEVELS), F.floor(F.log(F.least(F.lit(1.0), rest)) / F.log(F.lit(SHRINK)))).cast("int")
    return F.when(F.col("held") <= RARE, 0).otherwise(level)


def best_matches(table: pa.Table, k: int) -> pa.Table:
    """(id, other, similarity): for each title with a floor, the ``k`` most similar of those without one.

    Similarities below the floor are left out. Of equal ones, the smaller ids come first.
    """
    ids, norm = table["id"].to_numpy(), table["norm"].to_numpy()
    floor = table["floor"].to_numpy()
    terms = table["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
    held, term, weight = (terms.flatten().field(i).to_numpy() for i in range(3))
    _, at, term = np.unique(term, return_index=True, return_inverse=True)
    sides = []
    for rows in (np.flatnonzero(~np.isnan(floor)), np.flatnonzero(np.isnan(floor))):
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
        place = np.full(len(ids), -1)
        place[rows] = np.arange(len(rows))
        own = np.flatnonzero(place[owner] >= 0)
        own = own[np.argsort(term[own], kind="stable")]
        sides.append((rows, place[owner[own]], np.searchsorted(term[own], np.arange(len(at) + 1))))
    (x, in_x, cut_x), (y, in_y, cut_y) = sides
    product = np.zeros((len(x), len(y)))
    both = np.flatnonzero((np.diff(cut_x) > 0) & (np.diff(cut_y) > 0))
    # Rarest first, so that a pair has the same sum in every block.
    for t in both[np.lexsort((both, held[at[both]]))]:
        product[np.ix_(in_x[cut_x[t]:cut_x[t + 1]], in_y[cut_y[t]:cut_y[t + 1]])] += weight[at[t]] * weight[at[t]]
    product /= norm[x][:, None] * norm[y]
    i, j = np.nonzero((product > 0) & (product >= floor[x][:, None]) & (ids[x][:, None] != ids[y]))
    order = np.lexsort((j, -product[i, j], i))
    i, j = i[order], j[order]
    keep = np.arange(len(i)) - np.searchsorted(i, i) < k
    i, j = i[keep], j[keep]
    return pa.table({"id": ids[x[i]], "other": ids[y[j]], "similarity": product[i, j]})


def closest_titles(vectors: DataFrame, k: int = RELATED) -> DataFrame:
    """The ``k`` most similar other titles of each title: (id, other, similarity)."""
    index = sess.materialize(vectors.select("id", F.explode(F.arrays_zip("terms", "rest")).alias("p")).select(
        "id", "p.terms.term", "p.terms.held", "p.rest"
    ).filter("held > 1"))
    floors = sess.materialize(similarity_bounds(vectors, k))
    asking = index.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0)) * MARGIN).filter("rest > floor")
    # Rests at this level and those above it can reach the floor.
    last = F.when(F.col("floor") > 0, _level(F.col("floor") / F.col("rest"))).when(F.col("held") <= RARE, 0).otherwise(LEVELS)
    asked = sess.materialize(asking.select("id", "term", "floor", F.explode(F.sequence(F.lit(0), last)).alias("level")))
    held = index.select("id", "term", F.lit(None).cast("double").alias("floor"), _level(F.col("rest")).alias("level"))
    # Written before the joins, so that Spark can split a very common term there.
    cells = sess.materialize(asked.groupBy("term", "level").agg(F.count("*").alias("asks")).join(
        held.groupBy("term", "level").agg(F.count("*").alias("holds")), ["term", "level"]
    ))
    total = cells.agg(F.sum(F.col("asks") + F.col("holds"))).first()[0] or 0
    # Small cells share a bin, and large ones are cut: each block that asks meets each that holds.
    cut = cells.select(
        "term", "level", F.pmod(F.xxhash64("term", "level"), F.lit(total // BLOCK + 1)).alias("bin"),
        F.ceil(F.col("asks") / BLOCK).alias("asks"), F.ceil(F.col("holds") / BLOCK).alias("holds"),
    )
    block = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    rows = asked.join(cut, ["term", "level"]).select("id", "floor", "bin", block("asks").alias("a"), every("holds").alias("b")).unionByName(
        held.join(cut, ["term", "level"]).select("id", "floor", "bin", every("asks").alias("a"), block("holds").alias("b"))
    )
    found = rows.join(vectors.select("id", "norm", "terms"), "id").groupBy("bin", "a", "b").applyInArrow(
        lambda table: best_matches(table, k), "id bigint, other bigint, similarity double"
    )
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return found.distinct().withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k).drop("_n")


def related_items(items: DataFrame, n: int, k: int = RELATED) -> DataFrame:
    """(source_item_id, rank, related_item_id, similarity): the ``k`` items with the most similar titles.

    ``items`` has source_item_id and terms, a set, of all items with terms; ``n`` counts the others too.
    Items whose terms all items share have no related ones. Ties are in order of the ids.
    """
    named = items.withColumn("terms", F.array_sort("terms"))
    vectors = sess.materialize(title_vectors(named, n))
    classes = sess.materialize(closest_titles(vectors, k))
    keys = sess.materialize(named.groupBy("terms").agg(F.min("source_item_id").alias("class")))
    members = sess.materialize(named.join(keys, "terms").select("class", "source_item_id").join(vectors.select("class", "id"), "class").drop("class"))
    # One more than needed of each class, since an item is not related to itself.
    some = members.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy("source_item_id"))).filter(
        F.col("_n") <= k + 1
    ).select(F.col("id").alias("other"), F.col("source_item_id").alias("related_item_id"))
    own = vectors.filter("n_items > 1").select("id", F.col("id").alias("other"), F.lit(1.0).alias("similarity"))
    offered = classes.unionByName(own).join(some, "other").withColumn("_n", F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "related_item_id")
    )).filter(F.col("_n") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("source_item_id").orderBy(F.desc("similarity"), "related_item_id"))
    return members.join(sess.materialize(offered.select("id", "related_item_id", "similarity")), "id").filter(
        "source_item_id != related_item_id"
    ).withColumn("rank", rank).filter(F.col("rank") <= k).select("source_item_id", "rank", "related_item_id", "similarity")


def related_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten related items for each offered item, for recommendations beside a deal."""
    t = Tables(spark, tables_dir)
    observations = sess.materialize(ob.build(t.feed_pages, t.offer_responses))
    acc = ob.accepted(observations)
    n = acc.select("source_item_id").filter("source_item_id IS NOT NULL").distinct().count()
    items = sess.materialize(item_terms(acc))
    sess.discard(observations)
    return related_items(items, n)
