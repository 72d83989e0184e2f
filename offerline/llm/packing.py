"""Pack tokenised documents into sequences of fixed length with little padding.

Only a histogram of piece lengths, at most ``max_tokens`` numbers, reaches the
driver. There, patterns of up to three lengths that fill a sequence exactly get
non-negative repeat counts by least squares against the histogram; the counts
are rounded, and what is left is packed best-fit, longest first. The plan says
which sequences the i-th piece of each length goes to. Pieces are numbered per
length from counts of each written part, so no task sees all of a length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import BinaryType

from offerline import session as sess
from offerline.llm.tokens import token_ids

MAX_TOKENS = 1024
END_TOKEN = 2
ROUNDS = 400
OUT_BYTES = 8 << 20

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, part bigint, place bigint"
)


def tokenised_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_token: int = END_TOKEN, narrow: bool = False
) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces.

    Documents of at most ``max_tokens`` are one piece. Longer ones have full
    pieces, but for the first, which takes the remainder. A null text counts
    as empty and is one end token. ``ids`` are little-endian 32-bit integers, or
    16-bit ones if ``narrow`` is set and all ids of the tokenizer fit;
    ``part`` and ``place`` number the pieces of a length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(tokenizer_path)
        encode = tokenizer.encode
        width = 2 if narrow and max(tokenizer.largest, end_token) < 1 << 16 else 4
        end = np.array([end_token], "<u4").tobytes()
        seen: dict[int, int] = defaultdict(int)
        part, rows, size = None, [], 0

        def packed():
            columns = list(zip(*rows))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"],
            )

        for batch in batches:
            if batch.num_rows and part is None:
                part = batch.column(2)[0].as_py()
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                if width == 2:
                    ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                start, piece = 0, 0
                length = total % max_tokens or max_tokens
                while start < total:
                    rows.append((doc, piece, start, length, ids[width * start:width * (start + length)], part, seen[length]))
                    seen[length] += 1
                    start, piece, length = start + length, piece + 1, max_tokens
                size += len(ids)
                if size > OUT_BYTES:
                    yield packed()
                    rows, size = [], 0
        if rows:
            yield packed()

    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.spark_partition_id().cast("bigint").alias("part")
    ).mapInArrow(cut, PIECES_SCHEMA)


def fill_patterns(max_tokens: int) -> np.ndarray:
    """Every way to fill a sequence exactly with one, two or three lengths;
    unused places are 0."""
    a = np.arange(1, max_tokens + 1)
    rows = [(max_tokens, 0, 0)]
    rows += [(max_tokens - x, x, 0) for x in a[: max_tokens // 2]]
    rows += [(max_tokens - x - y, y, x) for x in a[: max_tokens // 3] for y in range(x, (max_tokens - x) // 2 + 1)]
    return np.array([r for r in rows if r[0] > 0], np.int64)


def least_squares(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Non-negative repeats x that bring the patterns' lengths close to the
    histogram: min |A x - counts|, by accelerated projected gradient steps."""
    size = len(counts)
    used = patterns > 0
    weight = used.astype(float)
    # No eigenvalue of A'A exceeds the largest row sum of AA'.
    degree = np.bincount(patterns.ravel(), (weight * used.sum(axis=1, keepdims=True)).ravel(), size)
    step = 1.0 / degree[1:].max()
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(rounds):
        gap = np.bincount(patterns.ravel(), (weight * ahead[:, None]).ravel(), size) - counts
        gap[0] = 0
        new = np.maximum(ahead - step * gap[patterns].sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def best_fit(counts: np.ndarray, max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack lengths, longest first, each into the fullest sequence that takes
    it. Equal sequences are kept as one with a number of repeats."""
    open_: dict[int, list[list]] = defaultdict(list)
    for length in range(max_tokens, 0, -1):
        left = int(counts[length])
        for room in range(length, max_tokens):
            fresh = []
            while left and open_[room]:
                held, repeats = open_[room].pop()
                taken = min(left, repeats)
                # As many of this length as fit go into each sequence at once, while pieces last.
                many = max(min(room // length, left // taken), 1)
                fresh.append((room - many * length, held + (length,) * many, taken))
                left -= taken * many
                if repeats > taken:
                    open_[room].append([held, repeats - taken])
            for rest, held, taken in fresh:
                open_[rest].append([held, taken])
            if not left:
                break
        many = max_tokens // length
        if left >= many:
            open_[max_tokens - many * length].append([(length,) * many, left // many])
        if left % many:
            open_[max_tokens - left % many * length].append([(length,) * (left % many), 1])
    return [(tuple(held), repeats) for group in open_.values() for held, repeats in group]


def plan(counts: np.ndarray, max_tokens: int = MAX_TOKENS) -> pd.DataFrame:
    """Where pieces go: ranks ``first`` to ``last`` of a length go to the
    sequences from ``sequence`` on, at ``offset``. Never over a few hundred
    thousand rows, whatever the corpus."""
    left = counts.copy()
    patterns = fill_patterns(max_tokens)
    repeats = np.rint(least_squares(patterns, counts)).astype(np.int64)
    chosen: list[tuple[tuple[int, ...], int]] = []
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] == 0:
            break
        lengths = tuple(int(n) for n in patterns[i] if n)
        fit = min(int(repeats[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if fit > 0:
            chosen.append((lengths, fit))
            for n in lengths:
                left[n] -= fit
    used = np.zeros_like(counts)
    sequence, rows = 0, []
    for lengths, fit in chosen + best_fit(left, max_tokens):
        offset = 0
        for n in lengths:
            rows.append((n, used[n], used[n] + fit, sequence, offset))
            used[n] += fit
            offset += n
        sequence += fit
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` has length, part and place, and must be stored, since its task
    numbering has to stay as it is. Added are ``sequence_id`` and ``offset``.
    """
    per_part = sess.materialize(pieces.groupBy("length", "part").count())
    total = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, n in total.items():
        counts[length] = n
    placing = plan(counts, max_tokens)
    column = {c: placing[c].to_numpy(np.int64) for c in placing.columns}
    shared = pieces.sparkSession.sparkContext.broadcast(column)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    @pandas_udf("sequence_id bigint, offset bigint")
    def locate(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = shared.value
        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.searchsorted((p["length"] << 44) + p["first"], (n << 44) + r, "right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][row] + r - p["first"][row], "offset": p["offset"][row]})

    placed = pieces.join(before, ["length", "part"]).withColumn("_at", locate("length", F.col("place") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "place")], "_at.sequence_id", "_at.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    return place_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir, tokenizer_path)


def place_documents(spark: SparkSession, docs: DataFrame, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the given documents; the ids themselves are reduced to a checksum."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = tokenised_pieces(docs, path)
    pieces = sess.materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


@pandas_udf(BinaryType())
def widened(ids: pd.Series, count: pd.Series) -> pd.Series:
    """``count`` token ids of 16 or 32 bits each as 32-bit ones."""
    return pd.Series([x if len(x) == 4 * n else np.frombuffer(x, "<u2").astype("<u4").tobytes() for x, n in zip(ids, count)], dtype=object)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The training sequences themselves, one row each.

    ``ids`` holds the token ids as little-endian 32-bit numbers, and ``pieces`` says in
    their order which part of which document stands where.
    """
    sess.prepare(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Written and shuffled at two bytes an id where they suffice.
    placed = pack(sess.materialize(tokenised_pieces(docs, path, narrow=True)))
    held = placed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids"))).alias("held"),
        F.sum("length").alias("count"),
    )
    ids = F.aggregate("held", F.lit(b"").cast("binary"), lambda ids, piece: F.concat(ids, piece["ids"]))
    return held.select(
        "sequence_id", widened(ids, "count").alias("ids"),
        F.transform("held", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
