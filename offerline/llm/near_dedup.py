"""Near-duplicate documents by ProbMinHash signatures over weighted shingles.

A document is its five-word shingles, each weighted by how often it occurs.
Every shingle is a Poisson process whose rate is its weight; each arrival falls
into a random one of ``SLOTS`` slots, and a slot keeps the shingle that arrives
first. A shingle stops once its next arrival is later than every slot's best.
Two documents agree in a slot with a chance equal to their probability Jaccard
similarity, J_P. Slots are cut into bands; documents that agree in a band are
candidates, and J_P computed from the shingles themselves decides.

Documents with equal shingles are merged before any comparison. Each member of a
band's bucket is first compared with the bucket's first and last member, in an
order that all bands share, which joins most groups of near copies at the cost of
about one comparison a member. Where the other members of a bucket are then still
in different groups, all of them are compared: the bucket is cut into blocks, and
a task compares two blocks and returns only a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.llm import words as W
from offerline.llm.columns import unused
from offerline.operators.graph import link_components

THRESHOLD = 0.8
BANDS = 26
ROWS = 6
SLOTS = BANDS * ROWS
_HASH_BITS = np.uint64(44)
_DRAWS = 1 << 15
BLOCK_SHINGLES = 400_000
_COLUMNS = 4096


def weighted(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight) of a block, distinct and sorted."""
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    key = np.sort((doc << _HASH_BITS) | (hashes >> np.uint64(20)))
    head = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    key, weight = key[head], np.diff(np.append(head, len(key)))
    return (key >> _HASH_BITS).astype(np.int64), key & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weight


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int, slots: int = SLOTS) -> np.ndarray:
    """The ProbMinHash signature of each document, one row each."""
    best = np.full(n_docs * slots, np.inf)
    winner = np.zeros(n_docs * slots, np.uint64)
    clock = np.zeros(len(doc))
    drawn = np.uint64(0)
    live = np.arange(len(doc))
    while len(live):
        draws = np.uint64(np.clip(_DRAWS // len(live), 1, 64))
        serial = drawn + np.arange(draws, dtype=np.uint64)
        bits = W.mix(W.mix(shingle[live])[:, None] + (serial + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        gap = -np.log1p(-((bits >> np.uint64(11)) * 2.0 ** -53)) / weight[live][:, None]
        arrival = clock[live][:, None] + np.cumsum(gap, axis=1)
        slot = (W.mix(bits) % np.uint64(slots)).astype(np.int64) + doc[live][:, None] * slots
        np.minimum.at(best, slot.ravel(), arrival.ravel())
        first = arrival == best[slot]
        winner[slot[first]] = np.broadcast_to(shingle[live][:, None], slot.shape)[first]
        clock[live] = arrival[:, -1]
        drawn += draws
        worst = best.reshape(n_docs, slots).max(axis=1)
        live = live[clock[live] < worst[doc[live]]]
    return winner.reshape(n_docs, slots)


def bands(signature: np.ndarray, n: int = BANDS) -> np.ndarray:
    """One bucket key for each band of each signature."""
    parts = signature.reshape(len(signature), n, -1)
    key = np.broadcast_to(np.arange(1, n + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = W.mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits that are equal for equal shingles with equal weights."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    for i, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
        total = np.append(np.uint64(0), np.cumsum(W.mix(hashes ^ np.uint64(salt)), dtype=np.uint64))
        out[:, i] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch.column(2)):
            hashes, bounds = W.shingles(W.words(block))
            keys = bands(signatures(*weighted(hashes, bounds), len(bounds) - 1))
            prints = fingerprints(hashes, bounds)
            some = np.diff(bounds) > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[block.first:block.last], batch.column(1)[block.first:block.last],
                pa.array([p.tobytes() if s else None for p, s in zip(prints, some)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel())),
            ], names=["key", "doc_id", "content", "buckets"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch.column(1)):
            hashes, bounds = W.shingles(W.words(block))
            doc, shingle, weight = weighted(hashes, bounds)
            at = np.searchsorted(doc, np.arange(len(bounds)))
            part = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.first:block.last], part(shingle), part(weight.astype(np.uint32)), pa.array(np.diff(at))],
                names=["content", "shingles", "weights", "size"],
            )


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """J_P: over shared i, the sum of 1 / sum over j of max(a_j / a_i, b_j / b_i)."""
    both, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    x, y = wa[ia].astype(float), wb[ib].astype(float)
    only_a, only_b = wa.sum() - x.sum(), wb.sum() - y.sum()
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    low = np.cumsum(x) + only_a
    high = y.sum() - np.cumsum(y) + only_b
    return float((1 / (low / x + high / y)).sum())


def _verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    load = lambda x, kind: np.frombuffer(x, kind)
    for f in frames:
        score = [
            probability_jaccard(load(a, np.uint64), load(wa, np.uint32), load(b, np.uint64), load(wb, np.uint32))
            for a, wa, b, wb in zip(f.shingles_a, f.weights_a, f.shingles_b, f.weights_b)
        ]
        yield pd.DataFrame({"a": f.a, "b": f.b, "similarity": score})


def most_alike(sets: list[np.ndarray], weights: list[np.ndarray], n: int) -> np.ndarray:
    """An upper bound of J_P between each of the first ``n`` documents and each other one.

    With p and q the weights as shares of their documents' sums, and S the sum of
    min(p, q), J_P is at most the sum of max(p, q) over shared shingles, divided
    by 2 - S. The bound falls as S grows, and S is at least the number of shared
    shingles divided by the larger sum of weights.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    total = np.array([w.sum() for w in weights], float)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = held > 1
    column, owner, share = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]], \
        (np.concatenate(weights) / total[owner])[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner, share = column[order], owner[order], share[order]
    shared = np.zeros((n, len(sets) - n))
    sums = np.zeros_like(shared)
    for first in range(0, int(often.sum()), _COLUMNS):
        i, j = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        part = np.zeros_like(has)
        has[owner[i:j], column[i:j] - first] = 1
        part[owner[i:j], column[i:j] - first] = share[i:j]
        shared += has[:n] @ has[n:].T
        sums += part[:n] @ has[n:].T + has[:n] @ part[n:].T
    least = shared / np.maximum(total[:n, None], total[n:])
    return (sums - least) / (2 - least)


def link_blocks(a: pd.DataFrame, b: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links (a, b) that join all components with similar members in the two blocks."""
    both = pd.concat([a, b])
    _, group = np.unique(both["component"].to_numpy(), return_inverse=True)
    out = []
    if group.any():
        sets = [np.frombuffer(x, np.uint64) for x in both["shingles"]]
        weights = [np.frombuffer(x, np.uint32) for x in both["weights"]]
        content = both["content"].to_numpy()
        # The bound is summed in single precision.
        near = most_alike(sets, weights, len(a)) >= threshold - 1e-3
        for i in range(len(a)):
            for j in np.flatnonzero(near[i] & (group[len(a):] != group[i])) + len(a):
                if group[i] != group[j] and probability_jaccard(sets[i], weights[i], sets[j], weights[j]) >= threshold:
                    out.append((content[i], content[j]))
                    # Equal documents of both blocks keep equal groups, since whole groups are renamed.
                    group[group == group[j]] = group[i]
    return pd.DataFrame(out, columns=["a", "b"])


def _links_within(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between ``members`` (bucket, content, component) of equal buckets and different components."""
    members = members.join(sets.select("content", "size"), "content")
    # Written before the join, so that Spark can split a very large bucket there.
    mixed = sess.materialize(members.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"),
    ).filter("least != most").select("bucket", "blocks"))
    # Every block of a bucket meets itself and each other block; the pair is named by its two numbers.
    pairs = members.drop("size").join(mixed, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("content"), "blocks").cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "content", "component",
    ).join(sets.drop("size"), "content")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        return link_blocks(group[group["block"] == low], group[group["block"] == high], threshold)

    return pairs.groupBy("bucket", "low", "high").applyInPandas(compare, "a binary, b binary")


def group_documents(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(key, doc_id, content, group_id, group_key) for each row of (doc_id, text).

    ``group_id`` is the smallest doc_id among the documents linked by
    similarities of at least ``threshold``, and ``group_key`` names one of its
    rows. Texts without words, null texts included, are groups of their own.
    ``key`` is a hash of id and text, so repeated rows share it.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketched = sess.materialize(
        keyed.mapInArrow(_sketch, "key bigint, doc_id bigint, content binary, buckets array<bigint>")
    )
    known = sketched.filter("content IS NOT NULL")
    classes = known.groupBy("content").agg(F.min(F.struct("key", "buckets")).alias("m")).select("content", "m.key", "m.buckets")
    entries = classes.select("content", F.explode("buckets").alias("bucket"))
    ends = entries.groupBy("bucket").agg(F.min("content").alias("low"), F.max("content").alias("high")).filter("low != high")
    met = sess.materialize(entries.join(ends, "bucket"))
    pairs = sess.materialize(
        met.select("content", F.explode(F.array("low", "high")).alias("end")).filter("content != end")
        .select(F.least("content", "end").alias("a"), F.greatest("content", "end").alias("b")).distinct()
    )
    needed = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    sample = classes.select("content", "key").join(needed, "content").select("key", "content").distinct()
    # Each content has one key, and the join has brought equal keys together: texts are shuffled once.
    texts = keyed.select("key", "text").join(sample, "key").dropDuplicates(["key"])
    sets = sess.materialize(
        texts.select("content", "text").mapInArrow(_shingle_sets, "content binary, shingles binary, weights binary, size bigint")
    )
    side = lambda c: sets.select(F.col("content").alias(c), F.col("shingles").alias(f"shingles_{c}"), F.col("weights").alias(f"weights_{c}"))

    scored = pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_verify, "a binary, b binary, similarity double")
    roots = sess.materialize(link_components(scored.filter(F.col("similarity") >= threshold).select("a", "b")))
    # The first and last member of a bucket have met all others by now.
    inner = met.filter("content != low AND content != high").select("bucket", "content").join(
        roots.withColumnRenamed("vertex", "content"), "content", "left"
    ).withColumn("component", F.coalesce("component", "content"))
    more = sess.materialize(_links_within(inner, sets, threshold))
    if more.limit(1).count():
        roots = sess.materialize(link_components(roots.toDF("a", "b").union(more)))
    sess.discard(met, pairs, sets)
    placed = sketched.drop("buckets").join(roots.withColumnRenamed("vertex", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    first = placed.filter("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct("doc_id", "key")).alias("m")
    ).select("component", F.col("m.doc_id").alias("group_id"), F.col("m.key").alias("group_key"))
    return placed.join(first, "component", "left").select(
        "key", "doc_id", "content", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_key", "key").alias("group_key"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    grouped = group_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return grouped.select("doc_id", "group_id", (F.col("key") == F.col("group_key")).alias("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged.

    Documents without words all stay. Of fully repeated rows one stays.
    """
    sess.prepare(spark)
    grouped = sess.materialize(group_documents(docs))
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    beaten = grouped.filter("key != group_key").select(F.col("key").alias(key)).distinct()
    repeated = grouped.filter("content IS NOT NULL AND key = group_key").groupBy(F.col("key").alias(key)).count() \
        .filter("count > 1").select(key)
    if not repeated.limit(1).count():
        return keyed.join(beaten, key, "left_anti").select(*docs.columns)
    repeated = sess.materialize(repeated)
    single = keyed.join(beaten.union(repeated), key, "left_anti")
    return single.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns)
