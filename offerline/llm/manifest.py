"""A Merkle manifest of a document table, and proofs that single documents belong to it.

Each document is a leaf, and its place among the leaves of its source follows from its
id without sorting: the ids of a source form a bitmap, stored as its non-empty words of
64 bits, and a popcount directory holds the number of bits before each word. A leaf's
place is that number plus the bits before its own in the word. The directory adds up
counts level by level over 16 bits of the id at a time, so no window holds more rows
than that, however many documents a source has.

Leaves then fill arrays of ``BLOCK`` slots, keyed by source and place, and ``DEPTH``
levels of the tree are folded inside each array. Only one digest an array moves on.
Going back down, every array hands its own path to the root to the nodes below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators.ids import number_rows
from offerline.operators.ordered import rank_within

FANOUT = 3
DEPTH = 6
BLOCK = FANOUT ** DEPTH

# The levels of a block: its own digests, then those of each run of three, up to ``depth`` times.
_FOLD = f"""
aggregate(slice(sequence(1, {DEPTH}), 1, depth), array(transform(nodes, x -> x.digest)), (levels, i) -> concat(levels, array(
    transform(sequence(0, int((size(element_at(levels, -1)) - 1) div {FANOUT})),
              run -> sha2(array_join(slice(element_at(levels, -1), {FANOUT} * run + 1, {FANOUT}), ''), 256)))))
"""
# The digests before and after a node in its run, for each level below the block's top.
_PATH = f"""
transform(slice(levels, 1, depth), (level, i) -> named_struct(
    'left', array_join(slice(level, run(i) * {FANOUT} + 1, place(i) % {FANOUT}), ''),
    'right', array_join(slice(level, place(i) + 2, {FANOUT - 1} - place(i) % {FANOUT}), '')))
""".replace("run(i)", f"(place(i) div {FANOUT})").replace("place(i)", f"int(at div element_at(array({', '.join(str(FANOUT ** i) for i in range(DEPTH))}), i + 1))")


def leaf_digest(text: str = "text") -> Column:
    """The digest of a document's id, source, language, length and the named text."""
    parts = []
    for name in ("doc_id", "source", "lang", "n_chars", text):
        value = F.col(name).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def _bits_before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """(part, at, before): the sum of ``n`` over smaller ``at`` of the same part.

    All ``at`` lie between ``low`` and ``high``.
    """
    upper = F.shiftright("at", 16)
    few = high - low < 1 << 16
    earlier = F.coalesce(F.sum("n").over(
        Window.partitionBy("part", *[] if few else [upper]).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ), F.lit(0))
    here = counts.select("part", "at", upper.alias("upper"), earlier.alias("before"))
    if few:
        return here.drop("upper")
    above = _bits_before(
        counts.groupBy("part", upper.alias("upper")).agg(F.sum("n").alias("n")).withColumnRenamed("upper", "at"), low >> 16, high >> 16
    ).toDF("part", "upper", "more")
    return here.join(above, ["part", "upper"]).select("part", "at", (F.col("before") + F.col("more")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``slot`` from 0, each leaf's place in its part, and ``total``, the part's number of leaves.

    Leaves ascend by doc_id. Equal leaves share one place. Where different leaves of a part
    share a doc_id, the smallest digest takes the id's place; the others, and leaves
    without a doc_id, follow after all ids in order of their digests.
    """
    word, bit = F.shiftright("doc_id", 6), F.expr("shiftleft(1L, int(doc_id & 63))")
    lower_bits = F.expr("bits & ~shiftleft(-1L, int(doc_id & 63))")
    bitmap = sess.materialize(
        leaves.filter("doc_id IS NOT NULL").groupBy("part", word.alias("at")).agg(F.bit_or(bit).alias("bits"))
        .withColumn("n", F.bit_count("bits").cast("bigint"))
    )
    low, high, bits = bitmap.agg(F.min("at"), F.max("at"), F.sum("n")).first()
    before = _bits_before(bitmap.select("part", "at", "n"), low or 0, high or 0)
    directory = sess.materialize(bitmap.join(before, ["part", "at"]).select("part", "at", "bits", "before"))
    ranked = leaves.withColumn("at", word).join(directory, ["part", "at"]).withColumn(
        "slot", F.col("before") + F.bit_count(lower_bits)
    ).drop("at", "bits", "before")
    totals = bitmap.groupBy("part").agg(F.sum("n").alias("total"))
    if leaves.count() != (bits or 0):
        first = ranked.groupBy("part", "slot").agg(F.min("leaf").alias("leaf"))
        rest = leaves.select("part", "leaf").distinct().join(first, ["part", "leaf"], "left_anti")
        rest = rank_within(rest, ["part"], ["leaf"], "nth").join(totals, "part", "left").select(
            "part", "leaf", (F.coalesce("total", F.lit(0)) + F.col("nth") - 1).alias("slot")
        )
        places = sess.materialize(first.select("part", "leaf", "slot").union(rest))
        totals = places.groupBy("part").agg(F.count("*").alias("total"))
        ranked = leaves.join(places, ["part", "leaf"])
    return ranked.join(totals, "part")


def fold(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Fold (part, slot, total, digest) to one digest a part.

    Returns the blocks of each step, lowest first, and (part, digest).
    """
    steps = []
    most = nodes.agg(F.max("total")).first()[0] or 1
    while True:
        depth = F.size(F.filter(F.array(*[F.lit(FANOUT ** i) for i in range(DEPTH)]), lambda reach: reach < F.col("total")))
        blocks = sess.materialize(
            nodes.groupBy("part", F.expr(f"slot div {BLOCK}").alias("block"), "total")
            .agg(F.sort_array(F.collect_set(F.struct("slot", "digest"))).alias("nodes"))
            .withColumn("depth", depth).withColumn("levels", F.expr(_FOLD)).drop("nodes")
        )
        steps.append(blocks)
        top = F.element_at(F.element_at("levels", -1), 1)
        nodes = blocks.select(
            "part", F.col("block").alias("slot"), F.ceil(F.col("total") / BLOCK).alias("total"), top.alias("digest")
        )
        if most <= BLOCK:
            return steps, nodes.select("part", "digest")
        most = -(-most // BLOCK)


def paths(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """(part, slot, digest, path, ...) of every lowest node.

    ``above`` has the path of each part's top, and columns that all its nodes take over.
    A path lists, from the node up, the digests left and right of it in its run.
    """
    above = above.withColumn("slot", F.lit(0).cast("bigint"))
    for blocks in reversed(steps):
        placed = blocks.withColumn("node", F.explode(F.expr(
            f"transform(levels[0], (digest, at) -> named_struct('digest', digest, 'at', at, 'path', {_PATH}))"
        ))).select("part", "block", "node")
        more = above.withColumnRenamed("slot", "block").withColumnRenamed("path", "rest").drop("digest")
        above = placed.join(more, ["part", "block"]).withColumn("slot", F.col("block") * BLOCK + F.col("node.at")).withColumn(
            "digest", F.col("node.digest")
        ).withColumn("path", F.concat("node.path", "rest")).drop("node", "block", "rest")
    return above


def folded_root(leaf: Column | str, path: str = "path") -> Column:
    """The root that a leaf digest leads to along its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(documents: DataFrame, received: str = "text") -> DataFrame:
    """The leaf, path and roots of each document, and whether the text received fits them.

    Columns: doc_id, leaf, subroot (of the source), root, path, folded_root and verified.
    ``received`` names a column with each text as it arrived; ``folded_root`` starts from
    it and equals ``root`` only if it is the original text. Sources are ordered by their
    bytes, null first. Any column may be null; see ``with_places`` for missing and repeated
    ids. Other columns are ignored, and an empty table gives an empty manifest.
    """
    # One text for each source, smallest for null, in the order of the sources.
    part = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = sess.materialize(documents.select(
        part.alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"), leaf_digest().alias("leaf"), leaf_digest(received).alias("arrived")
    ))
    placed = sess.materialize(with_places(leaves))
    steps, subroots = fold(placed.select("part", "slot", "total", F.col("leaf").alias("digest")))
    numbered = sess.materialize(number_rows(subroots, [F.col("part")], "nth"))
    sources = numbered.select(F.lit("").alias("part"), (F.col("nth") - 1).cast("bigint").alias("slot"),
                              F.lit(numbered.count()).cast("bigint").alias("total"), "digest")
    root_steps, root = fold(sources)
    step = "array<struct<left: string, right: string>>"
    top = root.select("part", F.col("digest").alias("root"), F.array().cast(step).alias("path"))
    by_source = paths(root_steps, top).select((F.col("slot") + 1).alias("nth"), F.col("digest").alias("subroot"), "root", "path")
    above = sess.materialize(numbered.select("part", "nth").join(by_source, "nth").drop("nth"))
    proven = placed.drop("total").join(paths(steps, above).drop("digest"), ["part", "slot"])
    return proven.withColumn("folded_root", folded_root("arrived")).select(
        "doc_id", "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def proof_digest(path: str = "path") -> Column:
    """One digest of all digests that a proof consists of, from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: F.array(step["left"], step["right"]))), ""), 256)
