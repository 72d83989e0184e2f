"""Delete byte strings that occur more than once, found with suffix arrays.

Every string of ``LENGTH`` bytes is a window. Windows are shared out by content: a
window belongs to the smallest hash among its shorter seed strings, so equal windows
belong together wherever they stand, and consecutive windows with one seed form a
segment that is shipped as a single piece of text. Only segments whose seed occurs
again can hold a repeated window. Equal segments are merged and counted, segments of
one seed go to one task, and a suffix array over all texts of a task brings equal
windows side by side. Where one seed has too many different segments for a task (a
common line in ever new surroundings), these are cut up again by longer seeds.

The suffix array is over words, not bytes. Words end with a byte that is no letter
or digit and are ranked by their bytes, so the suffixes that start at words are in
byte order. A window may start inside a word: its part before the next word is
compared with that of the other windows which go on alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.llm import words as W
from offerline.llm.columns import unused
from offerline.llm.suffix_array import suffix_array

LENGTH = 200
# Seeds of the second and third size are for segments of very common seeds only. Segments of
# the last size are at most one byte longer than its seed on each side, so they need no fourth.
SEEDS = (64, 150, LENGTH - 1)
SEGMENT_WINDOWS = 4096
TASK_BYTES = 1 << 18
SEED_BYTES = 1 << 20
LONGEST_WORD = 32
_SLICE = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = W.mix(np.arange(1, 257))
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[48:58] = _WORD_BYTE[65:91] = _WORD_BYTE[97:123] = True

SEGMENT = "key bigint, copies bigint, start bigint, windows int, seed bigint, content bigint, twice boolean"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        factors = np.full(_SLICE + LENGTH, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best of each ``width`` consecutive values."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:n], values[width - span:][:n])


def segments(raw: np.ndarray, bounds: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """(start, windows, seed, content, twice) of the segments of some texts, in order.

    ``raw`` holds the texts one after another, text i from ``bounds[i]`` to ``bounds[i + 1]``.
    Each window inside a text is in exactly one segment. ``twice`` is true where the seed
    may occur more than once in the segment.
    """
    n = len(raw) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    power, inverse = _powers()
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)], out=total[1:])
    hashes = W.mix((total[seed:] - total[:-seed]) * inverse[:len(raw) - seed + 1])
    width = LENGTH - seed + 1
    least = _slide(np.minimum, hashes, width)
    # Seeds that are the smallest of some window. Equal ones in one segment have none in between.
    chosen = hashes[hashes == _slide(np.maximum, np.pad(least, width - 1), width)]
    repeating = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    inside = np.zeros(len(raw) + 1, np.int64)
    long = np.diff(bounds) >= LENGTH
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside)[:n] > 0
    edge = np.ones(n, bool)
    edge[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edge[bounds[:-1][bounds[:-1] < n]] = True
    start = np.flatnonzero(edge)
    windows = np.diff(np.append(start, n))
    start, windows = start[inside[start]], windows[inside[start]]
    pieces = -(-windows // SEGMENT_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, windows = np.repeat(start, pieces) + nth * SEGMENT_WINDOWS, np.repeat(windows, pieces) - nth * SEGMENT_WINDOWS
    windows = np.minimum(windows, SEGMENT_WINDOWS)
    content = (total[start + windows + LENGTH - 1] - total[start]) * inverse[start]
    return start, windows, least[start], W.mix(content + windows.astype(np.uint64)), np.isin(least[start], repeating)


def _scan(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in W.blocks(batch.column(2), _SLICE // 2):
                # A text may be longer than a slice; slices overlap, but their windows do not.
                for low in range(0, len(block.raw), _SLICE):
                    raw = block.raw[low:low + _SLICE + LENGTH - 1]
                    bounds = np.clip(block.bounds - low, 0, len(raw))
                    start, windows, seeds, content, twice = segments(raw, bounds, seed)
                    text = np.searchsorted(block.bounds, start + low, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[block.first + text]), pa.array(copies[block.first + text]),
                        pa.array(start + low - block.bounds[text]), pa.array(windows.astype(np.int32)),
                        pa.array(seeds.view(np.int64)), pa.array(content.view(np.int64)), pa.array(twice),
                    ], names=["key", "copies", "start", "windows", "seed", "content", "twice"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each listed segment."""
    for batch in batches:
        for block in W.blocks(batch.column("text")):
            listed = batch.column("segments")[block.first:block.last]
            rows = np.repeat(block.bounds[:-1], pc.list_value_length(listed).to_numpy())
            seed, content, copies, start, windows = listed.flatten().flatten()
            first = rows + start.to_numpy()
            data = block.raw.tobytes()
            text = [data[i:j] for i, j in zip(first.tolist(), (first + windows.to_numpy() + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [seed, content, copies, pa.array(text, pa.binary())], names=["seed", "content", "copies", "text"]
            )


def common_bytes(raw: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` on equal those from ``b`` on, up to ``LENGTH``."""
    padded = np.concatenate([raw, np.zeros(LENGTH + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.dtype("<u8"), padded, strides=(1,))
    out, open_ = np.full(len(a), LENGTH), np.arange(len(a))
    for done in range(0, LENGTH, 8):
        differ = eight[a[open_] + done] ^ eight[b[open_] + done]
        stop = differ != 0
        lowest = differ[stop] & (~differ[stop] + np.uint64(1))
        out[open_[stop]] = done + np.log2(lowest.astype(float)).astype(np.int64) // 8
        open_ = open_[~stop]
    return np.minimum(out, LENGTH)


def repeated_windows(raw: np.ndarray, bounds: np.ndarray, copies: np.ndarray, bytewise: np.ndarray) -> np.ndarray:
    """For every byte of some texts, whether a window that occurs again starts there.

    Text i stands for ``copies[i]`` equal ones. Each byte of a text is a word of its
    own where ``bytewise`` is true.
    """
    text = np.repeat(np.arange(len(copies)), np.diff(bounds))
    last = ~_WORD_BYTE[raw] | bytewise[text]
    last[bounds[1:] - 1] = True
    starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw)),
    ]).dictionary_encode()
    rank = np.empty(len(words.dictionary), np.int64)
    rank[pc.array_sort_indices(words.dictionary).to_numpy()] = np.arange(len(rank))
    # Each text ends with a name below all words, the last one with a name below that.
    owner = text[starts]
    names = np.ones(len(starts) + len(copies), np.int64)
    names[np.arange(len(starts)) + owner] = rank[words.indices.to_numpy()] + 2
    names[-1] = 0
    word_at = np.full(len(names), -1)
    word_at[np.arange(len(starts)) + owner] = np.arange(len(starts))
    order = word_at[suffix_array(names)]
    order = order[order >= 0]
    # A window is looked up by the first word after its first byte; ``left`` is the length of the word before.
    left = np.where(starts[order] > bounds[owner[order]], starts[order] - starts[order - 1], 0)
    rest = bounds[1:][owner[order]] - starts[order]
    useful = (left > 0) & (rest + left >= LENGTH)
    order, left, rest = order[useful], left[useful], rest[useful]
    found = np.zeros(len(raw), bool)
    if not len(order):
        return found
    place, times = starts[order], copies[owner[order]]
    shared = np.append(0, np.minimum(common_bytes(raw, place[:-1], place[1:]), np.minimum(rest[:-1], rest[1:])))
    before = np.zeros(len(order), np.uint64)
    for back in range(1, int(left.max()) + 1):
        some = np.flatnonzero(left >= back)
        before[some] = before[some] * np.uint64(_STEP) + raw[place[some] - back].astype(np.uint64) + np.uint64(1)
        some = some[rest[some] >= LENGTH - back]
        if not len(some):
            continue
        alike = np.cumsum(shared < LENGTH - back)[some]
        by = np.lexsort((before[some], alike))
        some, alike = some[by], alike[by]
        head = np.flatnonzero(np.append(True, (alike[1:] != alike[:-1]) | (before[some][1:] != before[some][:-1])))
        again = np.repeat(np.add.reduceat(times[some], head) > 1, np.diff(np.append(head, len(some))))
        found[place[some[again]] - back] = True
    return found


def _search(table: pa.Table) -> pa.Table:
    """(seed, content, spans) for the segments that hold repeated windows."""
    table = table.group_by(["seed", "content"]).aggregate([("copies", "max"), ("text", "min")]).rename_columns(
        ["seed", "content", "copies", "text"]
    )
    data, at = W.utf8(table["text"].combine_chunks())
    raw, bounds = data[at[0]:at[-1]], at - at[0]
    text = np.repeat(np.arange(len(table)), np.diff(bounds))
    # Runs of letters and digits that are too long are compared byte by byte, in all segments of their seed.
    last = ~_WORD_BYTE[raw]
    last[bounds[1:] - 1] = True
    stops = np.flatnonzero(last)
    seeds = table["seed"].to_numpy()
    bytewise = np.isin(seeds, seeds[text[stops[np.diff(np.append(-1, stops)) > LONGEST_WORD]]])
    found = repeated_windows(raw, bounds, table["copies"].to_numpy(), bytewise)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]).astype(np.int8)))
    low, high = edge[::2], edge[1::2]  # no window starts at the last byte of a text, so no run goes on into the next
    owner = text[low]
    rows, first = np.unique(owner, return_index=True)
    spans = pa.StructArray.from_arrays([pa.array(low - bounds[owner]), pa.array(high - bounds[owner])], names=["low", "high"])
    return pa.table({
        "seed": table["seed"].take(rows), "content": table["content"].take(rows),
        "spans": pa.ListArray.from_arrays(pa.array(np.append(first, len(low)).astype(np.int32)), spans),
    })


def repeated_spans(texts: DataFrame, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """(key, spans) for each of the ``texts`` (key, copies, text) with repeated windows.

    Repeated windows start from ``low`` to before ``high``. A text stands for
    ``copies`` equal ones, all of which count as places.
    """
    scanned = sess.materialize(texts.mapInArrow(_scan(seeds[0]), SEGMENT))
    again = sess.materialize(
        scanned.groupBy("seed").agg(F.sum("copies").alias("places"), F.max("twice").alias("twice"))
        .filter("places > 1 OR twice").select("seed")
    )
    held = sess.materialize(scanned.drop("twice").join(again, "seed"))
    sess.discard(scanned, again)
    classes = held.groupBy("seed", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("at")
    )
    listed = classes.groupBy("at.key").agg(
        F.collect_list(F.struct("seed", "content", "copies", "at.start", "at.windows")).alias("segments")
    )
    cut = sess.materialize(texts.select("key", "text").join(listed, "key").drop("key").mapInArrow(
        _cut, "seed bigint, content bigint, copies bigint, text binary"
    ))
    total = cut.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = int(total // TASK_BYTES) + 1
    calm, common = cut, None
    if len(seeds) > 1:
        common = sess.materialize(
            cut.groupBy("seed").agg(F.sum(F.length("text")).alias("size")).filter(F.col("size") > SEED_BYTES).select("seed")
        )
        if common.isEmpty():
            common = None
        else:
            calm = cut.join(common, "seed", "left_anti")
    found = calm.groupBy(F.pmod("seed", F.lit(tasks)).alias("task")).applyInArrow(
        _search, "seed bigint, content bigint, spans array<struct<low: bigint, high: bigint>>"
    )
    if common is not None:
        hot = sess.materialize(
            cut.join(common, "seed", "left_semi").withColumn("key", F.xxhash64("seed", "content")).dropDuplicates(["key"])
        )
        inner = repeated_spans(hot.select("key", "copies", "text"), seeds[1:])
        found = found.unionByName(hot.select("key", "seed", "content").join(inner, "key").drop("key"))
    # Written before the join, so that Spark can split a very common segment there.
    found = sess.materialize(found)
    moved = F.transform("spans", lambda s: F.struct((s["low"] + F.col("start")).alias("low"), (s["high"] + F.col("start")).alias("high")))
    placed = held.join(found, ["seed", "content"]).select("key", moved.alias("spans"))
    result = sess.materialize(placed.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    sess.discard(held, cut, found)
    return result


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch.column("text")):
            spans = batch.column("spans")[block.first:block.last]
            shift = np.repeat(block.bounds[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            low, high = (x.to_numpy() + shift for x in spans.flatten().flatten())
            n = len(block.raw)
            depth = np.bincount(low, minlength=n + 1) - np.bincount(high + LENGTH - 1, minlength=n + 1)
            gone = np.append(np.cumsum(depth)[:-1] > 0, False)
            border = np.zeros(n + 1, bool)
            border[block.bounds] = True
            start = np.flatnonzero(gone & (border | ~np.append(False, gone[:-1])))
            end = np.flatnonzero(np.append(False, gone[:-1]) & (border | ~gone))
            text = np.searchsorted(block.bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(start - block.bounds[text]), pa.array(end - block.bounds[text])], names=["start", "end"]
            )
            stays = np.append(0, np.cumsum(~gone[:-1]))[block.bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[block.first:block.last],
                pa.Array.from_buffers(pa.binary(), len(stays) - 1, [None, pa.py_buffer(stays), pa.py_buffer(block.raw[~gone[:-1]])]),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(start, block.bounds).astype(np.int32)), runs),
            ], names=["doc_id", "kept", "removed"])


def delete_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, kept, removed): the UTF-8 bytes that stay of each text, and the byte spans that go.

    A byte goes if it is in a string of ``LENGTH`` bytes that also starts at any
    other place of any text, the same text included. The first copy goes like all
    others. Null texts count as empty. Repeated rows are documents of their own, so
    they delete each other. Deletion may cut characters, hence bytes. Other columns
    of the documents are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), text.cast("binary").alias("text"))
    spans = repeated_spans(keyed.select("key", F.lit(1).cast("bigint").alias("copies"), "text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _delete, f"doc_id {kind}, kept binary, removed array<struct<start: bigint, end: bigint>>"
    )


def deduplicated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of the rest."""
    cleaned = delete_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select(
        "doc_id", (F.length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
