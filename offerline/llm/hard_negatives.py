"""Hard negatives for contrastive training, searched in R-trees of vectors.

For each anchor the closest vectors of its own label are its positives. The hard
negatives of a positive are the closest vectors of other labels whose score lies in a
window below that of the positive. Scores are inner products of integer components.

Vectors are packed by sort-tile-recursion: each label is sorted into slabs by its first
component and each slab into tiles by its second, and the tiles of ``TILE_ROWS`` are
packed the same way into pages inside a task. The box around a page, or around several
pages, bounds every component, and so the inner product of an anchor with anything in
it. A queue opens the most promising box first. Boxes outside the window are never
opened, nor are those strictly below the worst of enough scores already found.

Tiles meet anchors in blocks, so a task holds one tile and one block, and only the best
few of each search leave it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators.ordered import rank_within

TILE_ROWS = 4096
ANCHOR_ROWS = 256
PAGE_ROWS = 64
FANOUT = 8
SCALE = 256
# Larger components could make sums of products inexact in double precision.
LARGEST = 1 << 20


def pack(vectors: np.ndarray, rows: np.ndarray, pages: int, column: int = 0) -> list[np.ndarray]:
    """Rows in groups of up to ``PAGE_ROWS``, close in one component after another."""
    if pages <= 1 or vectors.shape[1] == 0:
        return [rows[i:i + PAGE_ROWS] for i in range(0, len(rows), PAGE_ROWS)]
    rows = rows[np.argsort(vectors[rows, column], kind="stable")]
    slab = -(-pages // FANOUT) if pages > FANOUT else 1
    step = slab * PAGE_ROWS
    after = (column + 1) % vectors.shape[1]
    return [page for i in range(0, len(rows), step) for page in pack(vectors, rows[i:i + step], slab, after)]


class Tree:
    """Boxes over pages of vectors. Box 0 is the root; a box holds other boxes or one page."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Components that vary most come first.
        spread = np.argsort(-vectors.var(axis=0), kind="stable")
        self.pages = pack(vectors[:, spread], np.arange(len(ids)), -(-len(ids) // PAGE_ROWS))
        low = [vectors[p].min(axis=0) for p in self.pages]
        high = [vectors[p].max(axis=0) for p in self.pages]
        self.inside: list[list[int]] = [[] for _ in self.pages]
        level = list(range(len(self.pages)))
        while len(level) > 1:
            upper = []
            for i in range(0, len(level), FANOUT):
                held = level[i:i + FANOUT]
                upper.append(len(low))
                low.append(np.min([low[b] for b in held], axis=0))
                high.append(np.max([high[b] for b in held], axis=0))
                self.inside.append(held)
            level = upper
        self.root, self.low, self.high = level[0], np.array(low), np.array(high)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each anchor with each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, anchor: np.ndarray, least: list, most: list, k: int, low: float, high: float, without: int | None, scores: dict) -> list:
        """The first ``k`` (-score, id) with ``low`` <= score <= ``high``; ``scores`` keeps those of opened pages."""
        queue, found = [(-min(most[self.root], high), self.root)], []
        while queue:
            reach, box = heapq.heappop(queue)
            if len(found) == k and reach > found[-1][0]:
                break
            if least[box] > high or most[box] < low:
                continue
            if self.inside[box]:
                for held in self.inside[box]:
                    heapq.heappush(queue, (-min(most[held], high), held))
                continue
            if box not in scores:
                scores[box] = self.vectors[self.pages[box]] @ anchor
            score = scores[box]
            floor = max(low, -found[-1][0]) if len(found) == k else low
            for at in np.flatnonzero((score >= floor) & (score <= high)):
                name = int(self.ids[self.pages[box][at]])
                if name != without:
                    found.append((-float(score[at]), name))
            found = sorted(found)[:k]
        return found


def _search(k: int, same: bool):
    """Search one tile for the anchors of its own label, or of all others."""
    def run(tile: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(tile):
            anchors = anchors[(anchors["label"] == tile["label"].iloc[0]) == same]
        if len(tile) and len(anchors):
            tree = Tree(tile["vec_id"].to_numpy(), np.stack(tile["v"].to_numpy()).astype(float))
            vectors = np.stack(anchors["v"].to_numpy()).astype(float)
            least, most = tree.bounds(vectors)
            for i, (anchor, windows) in enumerate(zip(anchors["vec_id"], anchors["windows"])):
                scores: dict = {}
                near, far = least[i].tolist(), most[i].tolist()
                for window in windows:
                    low = -np.inf if window["low"] is None else window["low"]
                    high = np.inf if window["high"] is None else window["high"]
                    for score, name in tree.best(vectors[i], near, far, k, low, high, anchor if same else None, scores):
                        out.append((anchor, window["positive_id"], window["positive_score"], name, int(-score)))
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _closest(tiles: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The first ``k`` rows for every window of every anchor, with their rank."""
    blocks = int(-(-anchors.count() // ANCHOR_ROWS)) or 1
    queries = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    places = sess.materialize(tiles.groupBy("dims", "tile").agg(F.min("label").alias("tile_label")))
    meets = (F.col("tile_label") == F.col("label")) == F.lit(same)
    # The blocks that have anchors for a tile; both sides are sent to these pairs.
    met = sess.materialize(queries.select("dims", "label", "block").distinct().join(places, "dims").filter(meets)
                           .select("dims", "tile", "block").distinct())
    left, right = tiles.join(met, ["dims", "tile"]), queries.join(met, ["dims", "block"])
    pair = ["dims", "tile", "block"]
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(
        _search(k, same), "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return sess.materialize(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors. A
    component x counts as floor(256 x). A row's score is its inner product with the
    anchor; higher ones come first, ties by smaller vec_id. Each anchor has up to
    ``positives`` other rows of its label, and each of these up to ``negatives`` rows of
    other labels that score from ``low`` to ``high`` percent of it, both included.

    Rows with a null id, label or vector take no part, nor do those with null, non-finite
    or huge components. Vectors of different length never meet. Of several rows with
    one id only one is an anchor, and none of the others is its positive.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    rows = sess.materialize(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))).select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled.cast("array<int>").alias("v"),
            is_anchor.alias("is_anchor"),
        ).withColumn("dims", F.size("v"))
    )
    key = ["label", "dims"]
    shape = rows.groupBy(*key).agg(F.count("*").alias("n")).withColumn(
        "slab_rows", F.ceil(F.col("n") / F.ceil(F.sqrt(F.col("n") / TILE_ROWS)))
    )
    side = lambda i: F.coalesce(F.get("v", F.lit(i)), F.lit(0))
    slabs = rank_within(rows.withColumn("x", side(0)), key, ["x"], "nth").join(sess.materialize(shape), key).withColumn(
        "slab", F.floor((F.col("nth") - 1) / F.col("slab_rows"))
    ).drop("x", "nth", "n", "slab_rows")
    tiles = sess.materialize(
        rank_within(slabs.withColumn("y", side(1)), [*key, "slab"], ["y"], "nth").select(
            "vec_id", "label", "dims", "v",
            F.concat_ws("/", "label", "slab", F.floor((F.col("nth") - 1) / TILE_ROWS)).alias("tile"),
        )
    )
    one = rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "v", "dims")).alias("a")).select("vec_id", "a.*")
    window = "array<struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>>"
    everything = F.array(F.struct(*[F.lit(None).cast("bigint").alias(c) for c in ("positive_id", "positive_score", "low", "high")])).cast(window)
    anchors = sess.materialize(one)
    close = _closest(tiles, anchors.withColumn("windows", everything), positives, same=True)
    # A window below a negative score would be empty.
    ranges = close.select("anchor_id", F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"score * {high} div 100").alias("high"),
    ).alias("window")).filter("window.positive_score >= 0 AND window.low <= window.high")
    asked = anchors.join(
        ranges.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("window").alias("windows")), "vec_id"
    )
    return _closest(tiles, sess.materialize(asked), negatives, same=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
