"""Delete repeated runs of lines with a suffix array over line ids.

The corpus is read as one sequence of line ids. Suffixes are ordered by prefix
doubling: a suffix's name stands for its first n lines, and its name joined with
that of the suffix n lines further on stands for its first 2n. Names are hashes,
so the array is in hash order, which puts equal prefixes side by side as well as
any other order and needs no global numbering. Suffixes of one name are an
interval of the array whose common prefix has n lines or more: a repeated run.
In every interval all but the earliest copy are deleted, and only suffixes in
intervals of several documents or places go on to the next round.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import StringType

from offerline import session as sess
from offerline.llm.columns import unused


def line_table(documents: DataFrame) -> DataFrame:
    """(doc_id, key, line, name) for every line with visible characters."""
    lines = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "said"))
    return lines.filter(F.col("said").rlike(r"\S")).select("doc_id", "key", "line", F.xxhash64("said").alias("name"))


def repeated_runs(lines: DataFrame, min_lines: int = 1) -> DataFrame:
    """(key, line, depth) for each line that starts a later copy of a run.

    ``depth`` is the largest power of two for which the run from this line on
    occurs earlier, in order of doc_id and line; it is at least ``min_lines``,
    which must be a power of two.
    """
    at = F.struct("doc_id", "key", "line")
    suffixes, depth = sess.materialize(lines), 1
    found = suffixes.select("key", "line", F.lit(0).alias("depth")).limit(0)
    while True:
        # Written before the join, so that a very common name can be split there.
        intervals = sess.materialize(
            suffixes.filter("name IS NOT NULL").groupBy("name").agg(F.min(at).alias("first"), F.max(at).alias("last"))
            .filter("first != last").select("name", "first")
        )
        if intervals.isEmpty():
            break
        held = suffixes.join(intervals, "name")
        if depth == 1:
            held = held.dropDuplicates(["key", "line"])
        ahead = F.first("name").over(Window.partitionBy("key").orderBy("line").rangeBetween(depth, depth))
        suffixes = sess.materialize(held.select(
            "doc_id", "key", "line", (at != F.col("first")).alias("later"),
            F.when(ahead.isNotNull(), F.xxhash64("name", ahead)).alias("name"),
        ))
        if depth >= min_lines:
            found = found.unionByName(suffixes.filter("later").select("key", "line", F.lit(depth).alias("depth")))
        depth *= 2
    return found.groupBy("key", "line").agg(F.max("depth").alias("depth"))


@pandas_udf(StringType())
def _without(text: pd.Series, runs: pd.Series) -> pd.Series:
    out = []
    for said, dropped in zip(text, runs):
        if dropped is None:
            out.append(said)
            continue
        gone = {n for run in dropped for n in range(run["line"], run["line"] + run["depth"])}
        out.append("\n".join(x for i, x in enumerate(said.split("\n")) if i not in gone or not x.strip()))
    return pd.Series(out, dtype=object)


# Spark would otherwise run it again for each use of the new text, in a Python worker of its own.
_without = _without.asNondeterministic()


def delete_repeats(documents: DataFrame, min_lines: int = 1) -> tuple[DataFrame, str]:
    """The documents with later copies of line runs deleted from ``text``, and
    the name of an added column with the deleted runs (null if none).

    Blank lines are neither compared nor deleted. Null and empty texts stay as
    they are. Fully repeated rows count as one document and change alike.
    """
    runs = repeated_runs(line_table(documents), min_lines)
    per_doc = runs.groupBy("key").agg(F.collect_list(F.struct("line", "depth")).alias("runs"))
    key, column = unused(documents, "row_key"), unused(documents, "deleted_runs")
    per_doc = per_doc.select(F.col("key").alias(key), F.col("runs").alias(column))
    joined = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(per_doc, key, "left").drop(key)
    return joined.withColumn("text", _without("text", column)), column


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after line dedup, with the number of places where a
    deleted run starts and the longest power of two of lines copied there."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cleaned, runs = delete_repeats(documents)
    return cleaned.select(
        "doc_id", "text", F.coalesce(F.size(runs), F.lit(0)).alias("n_deleted"),
        F.coalesce(F.array_max(F.transform(runs, lambda r: r["depth"])), F.lit(0)).alias("longest_run"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of lines; those that lose all are dropped.

    ``n_chars`` follows the new text where the table has it; other columns stay.
    """
    sess.prepare(spark)
    cleaned, runs = delete_repeats(docs)
    kept = cleaned.filter(F.col(runs).isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(runs).isNull(), F.col("n_chars")).otherwise(length))
    return kept.select(*docs.columns)
