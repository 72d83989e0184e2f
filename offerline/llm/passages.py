"""Passages that repeat across documents, edits included, by chaining seeds.

Seeds are hashes of five words, thinned by winnowing: of every ``WINDOW``
neighbouring shingles the smallest hash is kept, so equal passages keep equal
seeds. Seeds that occur once in the corpus are dropped. Of those left, pairs of
neighbours, runs and pairs further apart are matched with their first occurrence, which
costs few matches per seed however common a passage is. A phrase that happens to
occur earlier elsewhere cannot hide a passage: where a document shares no passage with
the first holder of a wide pair, wider windows around the pair are matched in the same way.
Matches between two documents that lie in the same order in both are chained, with a cost for gaps;
a Fenwick tree over the other document's positions finds each match's best
predecessor. The gaps of a chain are then aligned word by word, and chains that
are long and alike enough are passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.llm import words as W

WINDOW = 8
RUN_SEEDS = 8
MIN_WORDS = 30
# Any MIN_WORDS equal words hold two seeds that are this far apart, or up to WINDOW - 1 words more.
SPAN = MIN_WORDS - W.SHINGLE_WORDS - 2 * (WINDOW - 1)
# Seeds in a run of one or two repeated words: words from its start or end, and between further ones of long runs.
RUN_PLACES = (SPAN - 4, SPAN - 1)
RUN_STEP = 16
# Words at each end of a window that name it together with a phrase inside.
TIP = 3
# An odd multiplier, for hashes of several words.
STEP = np.uint64(0x9E3779B97F4A7C15)
THRESHOLD = 0.8
MAX_GAP = 50
GAP_COST = 0.1
# Words read beyond the outer seeds of a chain, and the most between two joined seeds.
EDGE = 32


def _slide(x: np.ndarray, size: int, pick) -> np.ndarray:
    """pick(x[i], ..., x[i + size - 1]) for every i, in log2(size) passes."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _places_in_runs(found: W.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For shingles that start at the words ``at``: words since the run of one or two repeated words
    began, and words from the shingle's end to the run's end, negative where the run ends earlier."""
    n = len(found.hashes)
    again = np.zeros(n + 1, dtype=bool)
    again[:max(n - 2, 0)] = found.hashes[2:] == found.hashes[:-2]
    # The last two words of a text have none after them.
    again[np.maximum(found.bounds[1:] - 1, 0)] = again[np.maximum(found.bounds[1:] - 2, 0)] = False
    breaks = np.flatnonzero(~again)
    after = np.searchsorted(breaks, at)
    start = np.append(0, breaks + 1)[after]
    return at - start, breaks[after] + 2 - at - W.SHINGLE_WORDS


def seeds(found: W.Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of the winnowed shingles.

    Inside a run of one or two repeated words the shingles are equal and tell no places apart. There,
    seeds stand at fixed distances from the run's start and end and are named by them, and
    the shingles next to the run are always seeds. Only runs of ``MIN_WORDS`` or more hold two
    seeds that are ``SPAN`` words apart, since shorter ones are no passage by themselves.
    """
    hashes, bounds = W.shingles(found)
    if not len(hashes):
        return (np.zeros(0, np.int64),) * 2 + (hashes,)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    since, left = _places_in_runs(found, np.arange(len(hashes)) + (found.bounds[:-1] - bounds[:-1])[text])
    alike = left >= 0
    names = hashes
    hashes = np.where(alike, np.iinfo(np.uint64).max, hashes)
    # The largest hash stands between texts, so no window compares two of them.
    spot = np.arange(len(hashes)) + (text + 1) * window
    wide = np.full(len(hashes) + len(bounds) * window + window, np.iinfo(np.uint64).max)
    wide[spot] = hashes
    least = _slide(wide, window, np.minimum)
    chosen = _slide(least, window, np.maximum)[spot - window + 1] == hashes
    border = np.flatnonzero((alike[1:] != alike[:-1]) & (text[1:] == text[:-1]))
    chosen[border] = chosen[border + 1] = True
    plain = np.flatnonzero(chosen & ~alike)
    runs = np.flatnonzero(alike)
    since, left = since[runs], left[runs]
    long = (since >= MIN_WORDS - W.SHINGLE_WORDS) & ((since - MIN_WORDS + W.SHINGLE_WORDS) % RUN_STEP == 0)
    ahead, back = np.isin(since, RUN_PLACES) | long, np.isin(left, RUN_PLACES)
    spots = np.concatenate([plain, runs[ahead], runs[back]])
    named = np.concatenate([
        hashes[plain], W.mix(names[runs[ahead]] + since[ahead].astype(np.uint64)), W.mix(~names[runs[back]] + left[back].astype(np.uint64)),
    ])
    return text[spots], spots - bounds[text[spots]], named


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of (key of the text, text), once for each text of a partition.

    A last row without a seed stands at the end of each text, so it holds the number of words.
    """
    seen = set()
    for batch in batches:
        fresh = []
        for key in batch.column(0).to_pylist():
            fresh.append(key not in seen)
            seen.add(key)
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for block in W.blocks(batch.column(1)):
            found = W.words(block)
            text, spot, hashes = seeds(found)
            ends = np.diff(found.bounds)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(hashes.view(np.int64)), pa.nulls(len(ends), pa.int64())]),
                pa.array(np.append(keys[block.first + text], keys[block.first:block.last])),
                pa.array(np.append(spot, ends), pa.int32()),
            ], names=["seed", "doc", "at"])


def chain(here: np.ndarray, there: np.ndarray, size: int = W.SHINGLE_WORDS) -> list[list[tuple[int, int, int]]]:
    """Chains of matches (position here, position there, words), best first.

    Matches on one diagonal at most ``EDGE`` words apart are joined before chaining.
    """
    order = np.lexsort((there, here))
    x, y = here[order], there[order]
    cut = np.flatnonzero((np.diff(x) != np.diff(y)) | (np.diff(x) > EDGE)) + 1
    first, last = np.append(0, cut), np.append(cut, len(x)) - 1
    runs = list(zip(x[first].tolist(), y[first].tolist(), (x[last] - x[first] + size).tolist()))
    if len(runs) == 1:
        return [runs]
    rank = {v: i + 1 for i, v in enumerate(sorted({r[1] + r[2] for r in runs} | {r[1] for r in runs}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before, waiting = [], [], []
    for i, (a, b, n) in enumerate(runs):
        # Runs that end before this one starts here may precede it.
        while waiting and waiting[0][0] <= a:
            _, j = heappop(waiting)
            end = runs[j][1] + runs[j][2]
            value, k = (score[j] + GAP_COST * (runs[j][0] + runs[j][2] + end), j), rank[end]
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
        best, k = (-np.inf, -1), rank[b]
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (a + b)
        score.append(n + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        heappush(waiting, (a + n, i))
    used, chains = set(), []
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        path = []
        while i >= 0 and i not in used:
            used.add(i)
            if path and (path[-1][0] - runs[i][0] - runs[i][2] > MAX_GAP or path[-1][1] - runs[i][1] - runs[i][2] > MAX_GAP):
                chains.append(path[::-1])
                path = []
            path.append(runs[i])
            i = before[i]
        if path:
            chains.append(path[::-1])
    return chains


def _chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc, other, matches in zip(frame["doc"], frame["other"], frame["matches"]):
            here = np.array([m["at"] for m in matches])
            there = np.array([m["first_at"] for m in matches])
            for runs in chain(here, there):
                (a, c, _), (x, y, n) = runs[0], runs[-1]
                rows.append((doc, other, a, x + n, c, y + n, [v for r in runs for v in r]))
        yield pd.DataFrame(rows, columns=["doc", "other", "a", "b", "c", "d", "runs"])


def _same(x: np.ndarray, y: np.ndarray) -> int:
    """The most words that two short pieces share in order."""
    if not len(x) or not len(y):
        return 0
    if len(x) == len(y) and (x == y).mean() >= 0.5:
        return int((x == y).sum())
    best = np.zeros(len(y) + 1, np.int64)
    for word in x:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (y == word)))
    return int(best[-1])


def _grown(same: np.ndarray) -> tuple[int, int]:
    """(words, equal words) by which a passage goes on, past single changed words too.

    It ends where the share of equal words would be highest above ``THRESHOLD``.
    """
    score = np.cumsum(np.where(same, 1 - THRESHOLD, -THRESHOLD))
    if not len(score) or score.max() <= 0:
        return 0, 0
    length = int(score.argmax()) + 1
    return length, int(same[:length].sum())


def _cut_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the asked intervals, with ``EDGE`` more at each end."""
    for batch in batches:
        keys, asked = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for block in W.blocks(batch.column(1)):
            found = W.words(block)
            rows = []
            for i in range(block.first, block.last):
                low, high = found.bounds[i - block.first], found.bounds[i - block.first + 1]
                for part in asked[i]:
                    a, b = max(part["a"] - EDGE, 0), part["b"] + EDGE
                    rows.append((keys[i], part["a"], part["b"], part["a"] - a, found.hashes[low + a:min(low + b, high)].tobytes()))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc", "a", "b", "lead", "words"])


def _stretch(x: np.ndarray, y: np.ndarray, runs: list[tuple[int, int, int]]) -> tuple[int, int, int, int, float]:
    """(first, end, first in y, end in y, share of equal words) of a chain, grown at both ends."""
    same, at = 0, None
    for p, q, n in runs:
        if at:
            same += _same(x[at[0]:p], y[at[1]:q])
        same += int((x[p:p + n] == y[q:q + n]).sum())
        at = (p + n, q + n)
    p, q, _ = runs[0]
    back = min(p, q)
    left, same_left = _grown((x[p - back:p] == y[q - back:q])[::-1])
    ahead = min(len(x) - at[0], len(y) - at[1])
    right, same_right = _grown(x[at[0]:at[0] + ahead] == y[at[1]:at[1] + ahead])
    length = max(at[0] - p, at[1] - q) + left + right
    return p - left, at[0] + right, q - left, at[1] + right, (same + same_left + same_right) / length


def _align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The passages of each chain: all of it, or where it is not alike enough, what its runs grow to."""
    for f in frames:
        rows = []
        for doc, other, a, b, c, d, runs, lead, words, lead2, words2 in f.itertuples(index=False):
            x, y = np.frombuffer(words, np.uint64), np.frombuffer(words2, np.uint64)
            a0, c0 = a - lead, c - lead2
            runs = [(p - a0, q - c0, n) for p, q, n in np.asarray(runs).reshape(-1, 3).tolist()]
            parts = [_stretch(x, y, runs)]
            if parts[0][4] < THRESHOLD:
                parts = [_stretch(x, y, [run]) for run in runs]
            end = 0
            for p, p_end, q, q_end, alike in parts:
                if max(p_end - p, q_end - q) >= MIN_WORDS and alike >= THRESHOLD and p_end > end:
                    rows.append((doc, other, p + a0, p_end + a0, q + c0, q_end + c0, alike))
                    end = p_end
        yield pd.DataFrame(rows, columns=["doc", "other", "a", "b", "c", "d", "similarity"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two keys for each ``MIN_WORDS`` words around the asked phrases: all words, and the phrase with both tips."""
    back = np.arange(MIN_WORDS - SPAN - W.SHINGLE_WORDS + 1)
    for batch in batches:
        keys, asked = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_pylist()
        for block in W.blocks(batch.column(1)):
            found = W.words(block)
            places = [(i - block.first, part["phrase"], part["at"]) for i in range(block.first, block.last) for part in asked[i]]
            text, phrase, at = np.array(places, np.int64).reshape(-1, 3).T
            low, high = found.bounds[text], found.bounds[text + 1]
            start = (low + at)[:, None] - back
            place, step = np.nonzero((start >= low[:, None]) & (start + MIN_WORDS <= high[:, None]))
            start = start[place, step]
            whole = np.zeros(len(start), np.uint64)
            tips = W.mix(phrase[place].astype(np.uint64) + step.astype(np.uint64))
            for k in range(MIN_WORDS):
                whole = W.mix(whole * STEP + found.hashes[start + k])
                if k < TIP or k >= MIN_WORDS - TIP:
                    tips = W.mix(tips * STEP + found.hashes[start + k])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(whole, tips).view(np.int64)), pa.array(np.tile(keys[block.first + text[place]], 2)),
                pa.array(np.append(start - low[place], at[place]), pa.int32()),
            ], names=["phrase", "doc", "at"])


def seed_phrases(spots: DataFrame) -> DataFrame:
    """(phrase, wide, doc, at) for the pairs and runs of seeds that occur more than once.

    A phrase starts at the word ``at``. Close pairs are neighbours, and runs are ``RUN_SEEDS`` of
    them. Wide pairs are ``SPAN`` to
    ``SPAN + WINDOW - 1`` words apart, so any ``MIN_WORDS`` equal words hold one, and short
    common lines hold none. Seeds that occur once do not part neighbours, so an edit
    inside a phrase leaves it whole.
    """
    # Copies of a text in several partitions give the same spots, which count once.
    spot = F.xxhash64("doc", "at")
    # Written before the join, so that a very common seed can be split there.
    repeated = sess.materialize(
        spots.filter("seed IS NOT NULL").groupBy("seed").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a != b").select("seed")
    )
    held = spots.join(repeated, "seed", "left_semi").repartition("doc").dropDuplicates(["doc", "at", "seed"])
    ahead = Window.partitionBy("doc").orderBy("at", "seed")
    range_ahead = Window.partitionBy("doc").orderBy("at")
    close = F.when(F.lead("at").over(ahead) - F.col("at") <= MAX_GAP, F.xxhash64("seed", F.lead("seed").over(ahead)))
    run = F.collect_list("seed").over(ahead.rowsBetween(0, RUN_SEEDS - 1))
    far = F.collect_set("seed").over(range_ahead.rangeBetween(SPAN, SPAN + WINDOW - 1))
    named = held.select("seed", "doc", "at", close.alias("close"), run.alias("run"), far.alias("far"))
    phrase = lambda key, wide: F.struct(key.alias("phrase"), F.lit(wide).alias("wide"))
    phrases = sess.materialize(named.select("doc", "at", F.explode(F.concat(
        F.array(phrase(F.col("close"), False), phrase(F.when(F.size("run") == RUN_SEEDS, F.xxhash64("run")), False)),
        F.transform("far", lambda end: phrase(F.xxhash64("seed", end, F.lit(True)), True)),
    )).alias("p")).select("p.phrase", "p.wide", "doc", "at").filter("phrase IS NOT NULL"))
    sess.discard(repeated)
    return phrases


def with_texts(keyed: DataFrame, names: DataFrame, asked: DataFrame) -> DataFrame:
    """(doc, text, asked): the text of each row of ``asked``. Of copies, only the named one is read."""
    named = F.expr("k.doc = p.doc AND k.doc_id <=> p.doc_id")
    return keyed.alias("k").join(asked.join(names, "doc").alias("p"), named).select("k.doc", "text", "asked")


def first_matches(phrases: DataFrame) -> DataFrame:
    """Each place of a phrase (phrase, doc, at) with the phrase's first holder in another document."""
    # Written before the join, so that a very common phrase can be split there.
    first = sess.materialize(phrases.groupBy("phrase").agg(
        F.min(F.struct("doc", "at")).alias("m"), F.max("doc").alias("last")
    ).filter("m.doc < last").select("phrase", F.col("m.doc").alias("other"), F.col("m.at").alias("first_at")))
    return phrases.join(first, "phrase").filter("doc != other")


def compared(keyed: DataFrame, names: DataFrame, matches: DataFrame) -> DataFrame:
    """The passages that hold matches (doc, at, other, first_at): (doc, other, a, b, c, d, similarity)."""
    # One group holds the seeds of one document at most.
    grouped = matches.groupBy("doc", "other").agg(F.collect_set(F.struct("at", "first_at")).alias("matches"))
    chains = sess.materialize(grouped.mapInPandas(
        _chains, "doc bigint, other bigint, a int, b int, c int, d int, runs array<int>"
    ))
    asked = chains.select("doc", "a", "b").union(chains.select("other", "c", "d")).distinct()
    per_doc = asked.groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("asked"))
    cut = sess.materialize(
        with_texts(keyed, names, per_doc).mapInArrow(_cut_slices, "doc bigint, a int, b int, lead int, words binary")
    )
    slices = cut.dropDuplicates(["doc", "a", "b"])
    there = slices.select(F.col("doc").alias("other"), F.col("a").alias("c"), F.col("b").alias("d"),
                          F.col("lead").alias("lead2"), F.col("words").alias("words2"))
    passages = sess.materialize(chains.join(slices, ["doc", "a", "b"]).join(there, ["other", "c", "d"]).select(
        "doc", "other", "a", "b", "c", "d", "runs", "lead", "words", "lead2", "words2"
    ).mapInPandas(_align, "doc bigint, other bigint, a int, b int, c int, d int, similarity double"))
    sess.discard(chains, cut)
    return passages


def outside(matches: DataFrame, passages: DataFrame) -> DataFrame:
    """The matches that lie in no passage of the same two documents."""
    m, p = matches.alias("m"), passages.alias("p")
    return m.join(p, F.expr(
        "m.doc = p.doc AND m.other = p.other AND m.at >= p.a AND m.at < p.b AND m.first_at >= p.c AND m.first_at < p.d"
    ), "left_anti")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that documents share:
    (doc_id, first_word, last_word, other_doc_id, other_first_word, other_last_word, similarity).

    Equal texts are compared once, for the smallest of their ids; each other id has one row, which
    joins its whole text to that one. Each phrase is first compared with its first holder, by a
    hash of the text. Documents that share a passage there with the first holder are linked
    through it, however many they are. Where a document does not, all holders of the phrase are
    told apart by the ``MIN_WORDS`` words around it, and compared with the first that has the same.
    So any ``MIN_WORDS`` equal words link two documents, directly or through a third that has them too.

    Null and empty texts share nothing; fully repeated rows count as one document. Every place
    of a passage in ``doc_id`` is reported, and one in ``other_doc_id``.
    """
    keyed = documents.select(F.xxhash64("text").alias("doc"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    spots = sess.materialize(keyed.select("doc", "text").mapInArrow(_seed_rows, "seed bigint, doc bigint, at int"))
    ends = spots.filter("seed IS NULL").select("doc", F.col("at").alias("n_words")).distinct()
    names = sess.materialize(keyed.groupBy("doc").agg(F.min("doc_id").alias("doc_id")).join(ends, "doc"))
    phrases = seed_phrases(spots)
    sess.discard(spots)
    matches = first_matches(phrases)
    passages = compared(keyed, names, matches)
    alone = sess.materialize(outside(matches.filter("wide"), passages).select("phrase").distinct())
    places = phrases.filter("wide").join(alone, "phrase", "left_semi").groupBy("doc").agg(
        F.collect_list(F.struct("phrase", "at")).alias("asked")
    )
    windows = sess.materialize(with_texts(keyed, names, places).mapInArrow(_window_rows, "phrase bigint, doc bigint, at int"))
    more = compared(keyed, names, outside(first_matches(windows), passages))
    sess.discard(phrases, alone, windows)
    others = names.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id"))
    last = F.col("n_words") - 1
    copies = keyed.select("doc", "doc_id").distinct().join(
        names.filter(F.col("n_words") >= MIN_WORDS).withColumnRenamed("doc_id", "other_doc_id"), "doc"
    ).filter("NOT doc_id <=> other_doc_id")
    return (
        passages.union(more).join(names, "doc").join(others, "other")
        .select("doc_id", F.col("a").alias("first_word"), (F.col("b") - 1).alias("last_word"), "other_doc_id",
                F.col("c").alias("other_first_word"), (F.col("d") - 1).alias("other_last_word"), "similarity")
        .union(copies.select("doc_id", F.lit(0), last, "other_doc_id", F.lit(0), last, F.lit(1.0)))
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, edits included."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
