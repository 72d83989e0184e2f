"""Toxicity scores from a small bidirectional gated recurrent network.

A text is read in overlapping windows of ``WINDOW`` words, every ``STRIDE``
words. A word enters as an embedding of its own, if it is known, next to the
mean embedding of its character trigrams. Attention pools the states of both
directions into one probability a window, and a text scores as its most toxic
window. The network is trained in numpy on a bounded sample of labelled texts:
in each epoch, the windows that now score highest in their text stand for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from offerline import session as sess
from offerline.llm import words as W
from offerline.llm.columns import unused

WINDOW, STRIDE = 64, 48
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 8, 4
TRIGRAMS = 4096
# Bounds of the training sample and of the known words. Texts with more windows are not in the
# sample; those in it are read whole.
TRAIN_TEXTS = 1500
TRAIN_WINDOWS = 400
KNOWN_WORDS = 20_000
# Small samples are passed over more often, up to about so many steps.
EPOCHS, STEPS, BATCH, RATE = 5, 400, 128, 0.01
REJECT_AT = 0.7


class Windows:
    """The words of a block and the windows over them."""

    def __init__(self, block: W.Block, known: np.ndarray):
        found = W.words(block)
        at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
        self.word = np.where(known[at] == found.hashes, at + 1, 0) if len(known) else np.zeros(len(at), np.int64)
        low = W.lower(block.raw).astype(np.int64)
        wide = np.concatenate([[0], low, [0]])
        lengths = found.ends - found.starts
        self.head = np.cumsum(lengths) - lengths
        inside = np.repeat(found.starts - self.head, lengths) + np.arange(lengths.sum())
        # Nothing beside a word enters its trigrams.
        before, after = wide[inside], wide[inside + 2]
        before[self.head] = after[self.head + lengths - 1] = 0
        self.trigram = (before * 7919 + low[inside] * 104729 + after * 1299709) % TRIGRAMS
        self.lengths = lengths
        counts = np.diff(found.bounds)
        # The last window ends with the text; a text without words has no window.
        per_text = np.where(counts > 0, -(-np.maximum(counts - WINDOW, 0) // STRIDE) + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), per_text)
        step = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        last = np.maximum(counts - WINDOW, 0)[self.text]
        self.start = found.bounds[self.text] + np.minimum(step * STRIDE, last)
        self.size = np.minimum(counts[self.text], WINDOW)
        self.spans = found.starts, found.ends


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """table[at] += rows, repeated places included."""
    width = table.shape[1]
    places = (at[:, None] * width + np.arange(width)).ravel()
    table += np.bincount(places, rows.ravel(), table.size).reshape(table.shape)


class Network:
    """The recurrent network; ``p`` holds its weights by name."""

    def __init__(self, known: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        width = WORD_SIZE + CHAR_SIZE
        self.known = known
        self.p = {
            "word": draw(len(known) + 1, WORD_SIZE, scale=0.1), "char": draw(TRIGRAMS, CHAR_SIZE, scale=0.1),
            "attend": draw(2 * HIDDEN, scale=0.1), "out": draw(2 * HIDDEN, scale=0.5), "bias": np.zeros(1, np.float32),
        }
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = draw(width, 3 * HIDDEN, scale=width ** -0.5)
            self.p[f"{way}_state"] = draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5)
            self.p[f"{way}_bias"] = np.zeros(3 * HIDDEN, np.float32)

    def inputs(self, w: Windows) -> np.ndarray:
        chars = np.add.reduceat(self.p["char"][w.trigram], w.head) / w.lengths[:, None] if len(w.head) else np.zeros((0, CHAR_SIZE))
        return np.concatenate([self.p["word"][w.word], chars], axis=1).astype(np.float32)

    def _run(self, way: str, gates: np.ndarray, at: np.ndarray, live: np.ndarray, keep: bool):
        """States (time, window, hidden) of one direction; steps past a window's end change nothing."""
        state = np.zeros((at.shape[1], HIDDEN), np.float32)
        states, cache = np.zeros((WINDOW, *state.shape), np.float32), []
        u = self.p[f"{way}_state"]
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            x, a = gates[at[t]], state @ u
            zr = _sigmoid(x[:, :2 * HIDDEN] + a[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + r * a[:, 2 * HIDDEN:])
            new = np.where(live[t][:, None], n + z * (state - n), state)
            if keep:
                cache.append((t, state, z, r, n, a[:, 2 * HIDDEN:]))
            state = states[t] = new
        return states, cache

    def forward(self, inputs: np.ndarray, start: np.ndarray, size: np.ndarray, keep: bool = False):
        """The probability of each window."""
        steps = np.arange(WINDOW)[:, None]
        live = steps < size
        at = start + np.minimum(steps, size - 1)
        gates = {way: inputs @ self.p[f"{way}_in"] + self.p[f"{way}_bias"] for way in ("ahead", "back")}
        ahead, c1 = self._run("ahead", gates["ahead"], at, live, keep)
        back, c2 = self._run("back", gates["back"], at, live, keep)
        both = np.concatenate([ahead, back], axis=2)
        weight = np.where(live, both @ self.p["attend"], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * both).sum(axis=0)
        chance = _sigmoid(pooled @ self.p["out"] + self.p["bias"])
        return (chance, at, live, both, weight, pooled, {"ahead": c1, "back": c2}) if keep else chance

    def gradients(self, w: Windows, pick: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of some windows."""
        p, inputs = self.p, self.inputs(w)
        chance, at, live, both, weight, pooled, caches = self.forward(inputs, w.start[pick], w.size[pick], keep=True)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        d = ((chance - label) / len(label)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * p["out"]
        d_weight = (both * d_pooled).sum(axis=2)
        d_logit = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_logit, both)
        d_both = weight[:, :, None] * d_pooled + d_logit[:, :, None] * p["attend"]
        d_inputs = np.zeros_like(inputs)
        for way, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            u, d_state = p[f"{way}_state"], np.zeros((len(pick), HIDDEN), np.float32)
            d_gates = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            for t, old, z, r, n, a in reversed(caches[way]):
                d_new = d_state + d_both[t][:, part]
                on = live[t][:, None]
                d_n = np.where(on, d_new * (1 - z) * (1 - n * n), 0)
                d_z = np.where(on, d_new * (old - n) * z * (1 - z), 0)
                d_r = d_n * a * r * (1 - r)
                d_a = np.concatenate([d_z, d_r, d_n * r], axis=1)
                g[f"{way}_state"] += old.T @ d_a
                d_gates[at[t]] += np.concatenate([d_z, d_r, d_n], axis=1)  # no word is in two of the windows
                d_state = np.where(on, d_new * z, d_new) + d_a @ u.T
            g[f"{way}_in"], g[f"{way}_bias"] = inputs.T @ d_gates, d_gates.sum(axis=0)
            d_inputs += d_gates @ p[f"{way}_in"].T
        _add_rows(g["word"], w.word, d_inputs[:, :WORD_SIZE])
        _add_rows(g["char"], w.trigram, np.repeat(d_inputs[:, WORD_SIZE:] / w.lengths[:, None], w.lengths, axis=0))
        return g

    def score(self, w: Windows) -> np.ndarray:
        """The probability of every window, in parts that fit the cache."""
        inputs, parts = self.inputs(w), [np.zeros(0, np.float32)]
        for i in range(0, len(w.start), 512):
            start, size = w.start[i:i + 512], w.size[i:i + 512]
            low, high = start.min(), (start + size).max()
            parts.append(self.forward(inputs[low:high], start - low, size))
        return np.concatenate(parts)


def train(samples: list[tuple[list[str], int]], seed: int = 5) -> Network:
    """Fit the network to (windows of a text, label) pairs."""
    texts = [(windows, label) for windows, label in samples if windows]
    flat = [x for windows, _ in texts for x in windows]
    label = np.array([y for _, y in texts], np.float32)
    owner = np.repeat(np.arange(len(texts)), [len(windows) for windows, _ in texts])
    if len(set(label.tolist())) < 2:
        return Network(np.zeros(0, np.uint64))
    column = pa.array(flat, pa.string())
    seen = []
    for block in W.blocks(column):
        found = W.words(block)
        where = np.repeat(owner[block.first:block.last], np.diff(found.bounds)).astype(np.uint64)
        seen.append(np.unique(np.stack([found.hashes, where]), axis=1))
    words, texts_with = np.unique(np.unique(np.concatenate(seen, axis=1), axis=1)[0], return_counts=True)
    often = np.argsort(-texts_with, kind="stable")[:KNOWN_WORDS]
    net = Network(np.sort(words[often[texts_with[often] > 2]]))
    rng = np.random.default_rng(seed)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    rounds = 0
    epochs = max(EPOCHS, min(60, STEPS * BATCH // (2 * len(texts))))
    for epoch in range(epochs):
        # Each sampled window has at most WINDOW words, so it is one window again.
        score = np.concatenate([net.score(Windows(b, net.known)) for b in W.blocks(column)]) if epoch else rng.random(len(flat))
        # The top window stands for its text, and a random one too if the text is clean.
        order = np.lexsort((score, owner))
        top = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        clean = np.flatnonzero(label[owner] == 0)
        pick = np.concatenate([top, rng.choice(clean, min(len(clean), len(top)), replace=False)])
        rng.shuffle(pick)
        for i in range(0, len(pick), BATCH):
            part = pick[i:i + BATCH]
            some = pa.array([flat[j] for j in part], pa.string())
            w = Windows(next(W.blocks(some, 1 << 62)), net.known)
            y = label[owner[part]]
            grads = net.gradients(w, np.arange(len(w.start)), y)
            rounds += 1
            for k, g in grads.items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net.p[k] -= (RATE * (m / (1 - 0.9 ** rounds)) / (np.sqrt(v / (1 - 0.999 ** rounds)) + 1e-8)).astype(np.float32)
    return net


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of each text, or null for a text of more than ``TRAIN_WINDOWS``."""
    for batch in batches:
        for block in W.blocks(batch.column(1)):
            w = Windows(block, np.zeros(0, np.uint64))
            starts, ends = w.spans
            rows = []
            for i in range(block.last - block.first):
                own = np.arange(*np.searchsorted(w.text, [i, i + 1]))
                rows.append([
                    block.raw[starts[w.start[j]]:ends[w.start[j] + w.size[j] - 1]].tobytes().decode() for j in own
                ] if len(own) <= TRAIN_WINDOWS else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.first:block.last], pa.array(rows, pa.list_(pa.string()))], names=["toxic", "windows"]
            )


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Network:
    """Train on at most ``TRAIN_TEXTS`` documents of each label that are not held out."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    one = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [one.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS) for y in (0, 1)]
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(_sample_windows, "toxic int, windows array<string>").filter("windows IS NOT NULL").collect()
    return train(sorted(((r.windows, r.toxic) for r in rows), key=lambda r: (r[1], r[0])))


def score(documents: DataFrame, network: Network) -> DataFrame:
    """The columns of the documents, with a score from 0 to 1 in place of ``text``.

    Texts without words, null texts included, score 0. Other texts do not matter to a score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            best = np.zeros(batch.num_rows)
            for block in W.blocks(batch.column("text")):
                w = Windows(block, net.known)
                np.maximum.at(best, block.first + w.text, net.score(w).astype(float))
            yield batch.drop_columns(["text"]).append_column("score", pa.array(best))

    kept = [field for field in documents.schema.fields if field.name != "text"]
    return documents.mapInArrow(predict, StructType([*kept, StructField("score", DoubleType())]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    network = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(documents, network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that score below ``REJECT_AT``, columns unchanged.

    Only a key and the text of each document are sent to the network.
    """
    sess.prepare(spark)
    network = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    key = unused(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    scored = score(keyed.select(F.col(key).alias("row_key"), "text"), network)
    toxic = sess.materialize(scored.filter(F.col("score") >= REJECT_AT).select(F.col("row_key").alias(key)).distinct())
    return keyed.join(toxic, key, "left_anti").select(*docs.columns)
