"""Find benchmark text in training documents with a positional inverted index.

The index is distributed by document: each row is one shard that holds, for
about a megabyte of text, every word's posting list (its sorted positions).
Building it needs no shuffle, and each shard answers for its own documents, so
a very common word or passage never meets in one task. Phrases are looked up
from their rarest word in the shard outwards. Test phrases reach the shards in
blocks of at most ``BLOCK_PHRASES``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.llm import words as W
from offerline.llm.columns import unused

WINDOW_WORDS = 10
SLOP_WORDS = 3
BLOCK_PHRASES = 500_000

INDEX_SCHEMA = "doc_ids array<bigint>, bounds binary, terms binary, heads binary, positions binary"
FOUND_SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items array<string>, "
    "near_items array<string>"
)


def build_index(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Posting lists of every word of every document, one row per shard.

    Null and empty texts have no postings, but their documents stay listed.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in W.blocks(batch.column(1)):
                found = W.words(block)
                order = np.argsort(found.hashes, kind="stable")
                ranked = found.hashes[order]
                heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else order
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[block.first:block.last]], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        found.bounds.astype(np.int64), ranked[heads], heads.astype(np.uint32), order.astype(np.uint32),
                    )),
                ], names=["doc_ids", "bounds", "terms", "heads", "positions"])

    return documents.select(F.col(id_column).cast("bigint"), F.col("text").cast("string")).mapInArrow(build, INDEX_SCHEMA)


def phrase_blocks(items: DataFrame, window: int = WINDOW_WORDS) -> Iterator[tuple]:
    """All windows of the test items, in blocks: (item ids, word hashes, lengths).

    An item of fewer than ``window`` words is one shorter window; an item
    without words has none.
    """
    names, rows, sizes = [], [], []

    def packed():
        table = np.zeros((len(rows), window), np.uint64)
        for i, r in enumerate(rows):
            table[i, :len(r)] = r
        return np.array(names, dtype=object), table, np.array(sizes, np.int64)

    for item in items.select(F.col("item_id").cast("string").alias("i"), F.col("text").alias("t")).toLocalIterator():
        hashes = W.hash_words(item.t)
        for start in range(max(len(hashes) - window + 1, min(len(hashes), 1))):
            part = hashes[start:start + window]
            names.append(item.i or "")
            rows.append(part)
            sizes.append(len(part))
            if len(rows) == BLOCK_PHRASES:
                yield packed()
                names, rows, sizes = [], [], []
    if rows:
        yield packed()


class Shard:
    """One row of the index, ready for look-ups."""

    def __init__(self, bounds: bytes, terms: bytes, heads: bytes, positions: bytes):
        self.bounds = np.frombuffer(bounds, np.int64)
        self.terms = np.frombuffer(terms, np.uint64)
        self.heads = np.append(np.frombuffer(heads, np.uint32), len(positions) // 4).astype(np.int64)
        self.positions = np.frombuffer(positions, np.uint32).astype(np.int64)
        # Sorted by word and then position, so one search finds the next posting of any word.
        self.keys = np.repeat(np.arange(len(self.terms)) << 32, np.diff(self.heads)) + self.positions

    def _step(self, term: np.ndarray, at: np.ndarray, ahead: bool) -> np.ndarray:
        """The nearest posting of each term after (or before) a position, or -1."""
        key = (term << 32) + at
        i = np.searchsorted(self.keys, key, "right" if ahead else "left") - (0 if ahead else 1)
        ok = (i >= self.heads[term]) & (i < self.heads[term + 1])
        return np.where(ok, self.positions[np.clip(i, 0, len(self.positions) - 1)], -1)

    def find(self, phrases: np.ndarray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """(phrase, first word, last word) wherever a phrase's words stand in
        order with at most ``slop`` other words between them."""
        none = (np.zeros(0, np.int64),) * 3
        if not len(self.terms) or not len(phrases):
            return none
        width = phrases.shape[1]
        real = np.arange(width) < sizes[:, None]
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        live = np.flatnonzero((~real | (self.terms[term] == phrases)).all(axis=1))
        if not len(live):
            return none
        term, real = term[live], real[live]
        count = np.where(real, self.heads[term + 1] - self.heads[term], np.iinfo(np.int64).max)
        rarest = count.argmin(axis=1)
        rows = np.arange(len(live))
        n = count[rows, rarest]
        which = np.repeat(rows, n)
        start = np.repeat(self.heads[term[rows, rarest]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = last = self.positions[start]
        seed = rarest[which]
        for reach in range(1, width):
            for ahead in (False, True):
                slot = seed + reach if ahead else seed - reach
                todo = (slot >= 0) & (slot < sizes[live][which])
                here = last if ahead else first
                to = here.copy()
                to[todo] = self._step(term[which[todo], slot[todo]], here[todo], ahead)
                first, last = (first, to) if ahead else (to, last)
                keep = (to >= 0) & (last - first < sizes[live][which] + slop)
                which, seed, first, last = which[keep], seed[keep], first[keep], last[keep]
        same = np.searchsorted(self.bounds, first, "right") == np.searchsorted(self.bounds, last, "right")
        return live[which[same]], first[same], last[same]


def search(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP_WORDS) -> DataFrame:
    """Per document: its words, the words inside exact windows of test items,
    those items, and the items found only by proximity (same words in order,
    up to ``slop`` others between)."""
    context = index.sparkSession.sparkContext
    asked = [context.broadcast(block) for block in phrase_blocks(items, window)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, *parts = (batch.column(c)[i].as_py() for c in range(5))
                shard = Shard(*parts)
                hit = np.zeros(len(shard.positions) + 1, np.int64)
                exact: dict[int, set] = {}
                near: dict[int, set] = {}
                for block in asked:
                    names, phrases, sizes = block.value
                    phrase, first, last = shard.find(phrases, sizes, slop)
                    whole = last - first + 1 == sizes[phrase]
                    np.add.at(hit, first[whole], 1)
                    np.add.at(hit, last[whole] + 1, -1)
                    doc = np.searchsorted(shard.bounds, first, "right") - 1
                    for d, p, w in zip(doc.tolist(), phrase.tolist(), whole.tolist()):
                        (exact if w else near).setdefault(d, set()).add(names[p])
                covered = np.append(0, np.cumsum(np.cumsum(hit[:-1]) > 0))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()),
                    pa.array(np.diff(shard.bounds), pa.int64()),
                    pa.array(np.diff(covered[shard.bounds]), pa.int64()),
                    pa.array([len(exact.get(d, ())) for d in range(len(ids))], pa.int64()),
                    pa.array([sorted(exact.get(d, ())) for d in range(len(ids))], pa.list_(pa.string())),
                    pa.array([sorted(near.get(d, set()) - exact.get(d, set())) for d in range(len(ids))], pa.list_(pa.string())),
                ], names=["doc_id", "n_words", "n_hit", "n_items", "items", "near_items"])

    return index.mapInArrow(look_up, FOUND_SCHEMA)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item.

    Every document is returned, repeated rows once each; null and empty texts
    have no words and are never contaminated.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    index = sess.materialize(build_index(documents))
    return search(index, items).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no window of a benchmark item, columns unchanged.

    The found documents are few, so they are matched on a hash of id and text
    that repeated rows share; a null text never matches.
    """
    sess.prepare(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    index = sess.materialize(build_index(keyed, key))
    bad = search(index, items, slop=0).filter("n_hit > 0").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(sess.materialize(bad), key, "left_anti").select(*docs.columns)
