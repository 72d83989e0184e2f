"""Near-duplicate embeddings: spherical k-means cells and blocked cosines.

Equal vectors of a label are merged first, so copies cost one row. A vector's
home is the cell whose unit centroid is nearest to it, and it is a guest in each
lower-numbered cell that a link could reach: the plane between two centroids
separates their cells, and a vector whose angle to that plane is larger than the
angle of a link has no link beyond it. Every link is thus found exactly once, in
the lower-numbered home of its two vectors. Cells are cut into blocks of about
``BLOCK_ROWS`` and a task compares two blocks, so a cell that holds a large part
of all rows is spread out. It returns a count for each vector and a spanning
forest of the links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators.graph import link_components

THRESHOLD = 0.93
CELL_ROWS = 2000
MAX_CELLS = 4096
SAMPLE_PER_CELL = 40
BLOCK_ROWS = 2048
ROUNDS = 8


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled first, so that no square overflows or vanishes."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """k unit centroids that maximise the summed cosine to the nearest one."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), centres)
    return centres


def smallest_reached(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The smallest of ``n`` rows that each row reaches over the links x - y."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[x], least[y])
        if (low == least[x]).all() and (low == least[y]).all():
            return least
        np.minimum.at(least, x, low)
        np.minimum.at(least, y, low)
        least = least[least]


def link_block(a: pd.DataFrame, b: pd.DataFrame | None, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a cell, or within one: (vec, links, other).

    ``links`` counts the vectors, copies included, that a row's vector links
    with here, and ``other`` is one that it reaches here, the same for all
    vectors that reach each other.
    """
    load = lambda block: unit(np.stack(block["v"].to_numpy()))
    va = load(a)
    vb = va if b is None else load(b)
    linked = va @ vb.T >= threshold
    if b is None:
        linked = np.triu(linked, 1)
    x, y = np.nonzero(linked)
    both = a if b is None else pd.concat([a, b])
    if b is not None:
        y = y + len(a)
    copies = both["copies"].to_numpy()
    counts = np.bincount(x, copies[y], len(both)) + np.bincount(y, copies[x], len(both))
    root = smallest_reached(x, y, len(both))
    vec = both["vec"].to_numpy()
    out = pd.DataFrame({"vec": vec, "links": counts.astype(np.int64), "other": vec[root]})
    return out[out["links"] > 0]


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    Links join rows of equal, non-null label whose cosine in double precision
    is at least ``threshold``. Null or zero vectors and vectors with null or
    non-finite components link with nothing; vectors of different length are
    never compared. Repeated ids are separate vectors of one component.
    """
    usable = (
        F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal hashes.
    number = vectors.schema["embedding"].dataType.elementType
    rows = vectors.select(
        "vec_id", F.xxhash64("label").alias("label"), usable.alias("usable"),
        F.transform("embedding", lambda x: (x + F.lit(0).cast(number)).cast(number)).alias("v"),
    ).withColumn("vec", F.when(F.col("usable"), F.xxhash64("label", "v")))
    merged = sess.materialize(
        rows.filter("usable").groupBy("vec", "label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    shape = merged.groupBy("label", F.size("v").alias("d")).count().orderBy(F.desc("count"), "label", "d").first()
    if shape is None:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    dims, k = shape["d"], int(np.clip(shape["count"] // CELL_ROWS, 1, MAX_CELLS))
    # The centroids only decide where rows meet, so a sample of bounded size may place them.
    taken = merged.filter(F.size("v") == dims).orderBy(F.xxhash64("v")).limit(k * SAMPLE_PER_CELL).select("v").toArrow()
    centres = spherical_kmeans(unit(taken.column("v").combine_chunks().values.to_numpy().reshape(-1, dims)), k)
    # The sine of the largest angle between linked vectors.
    reach = float(np.sqrt(1 - max(threshold, 0.0) ** 2))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["v"].map(len)):
                if size == dims:
                    near = unit(np.stack(part["v"].to_numpy())) @ centres.T
                    home = near.argmax(axis=1)
                    lead = near[np.arange(len(near)), home][:, None] - near
                    gap = np.sqrt(np.maximum(2 - 2 * (centres[home] @ centres.T), 0))
                    reached = (lead <= reach * gap + 1e-7) & (np.arange(len(centres)) <= home[:, None])
                    cells = [np.flatnonzero(r).astype(np.int32) for r in reached]
                else:
                    home = np.full(len(part), -1 - size)
                    cells = list(home[:, None].astype(np.int32))
                yield part.assign(home=home, cells=cells)

    kind = merged.schema["v"].dataType.simpleString()
    placed = sess.materialize(merged.select("label", "vec", "copies", "v").mapInPandas(
        place, f"label long, vec long, copies long, v {kind}, home int, cells array<int>"
    )).withColumn("cell", F.explode("cells")).drop("cells").withColumn("home", F.col("home") == F.col("cell"))
    blocks = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("home")) / BLOCK_ROWS).cast("int").alias("guests"),
    ).filter("homes > 0")
    # Home blocks come first and meet every block, themselves included; guest blocks meet the home
    # blocks only. The pair is named by its two numbers.
    pairs = placed.join(blocks, ["label", "cell"]).withColumn(
        "block", F.expr("int(IF(home, pmod(xxhash64(vec), homes), homes + pmod(xxhash64(vec), guests)))")
    ).withColumn("other", F.explode(F.expr("sequence(0, IF(home, homes + guests, homes) - 1)"))).select(
        "label", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "vec", "copies", "v",
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, _, low, high = key
        a, b = group[group["block"] == low], None if low == high else group[group["block"] == high]
        if not len(a) or (b is not None and not len(b)):
            return pd.DataFrame({"vec": [], "links": [], "other": []}).astype("int64")
        return link_block(a, b, threshold)

    found = sess.materialize(
        pairs.groupBy("label", "cell", "low", "high").applyInPandas(compare, "vec long, links long, other long")
    )
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    rooted = link_components(found.select("vec", "other")).withColumnRenamed("vertex", "vec")
    classes = sess.materialize(
        merged.drop("v", "label").join(links, "vec", "left").join(rooted, "vec", "left").select(
            "vec", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec").alias("component"),
        )
    )
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("vec", "n_links", "component_id")
    return rows.select("vec_id", "vec").join(classes, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
