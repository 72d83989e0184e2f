"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes all documents that the one before it kept. Between stages the
documents are written as Parquet below ``spark.checkpoint.dir`` and read again,
so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerline import session as sess
from offerline.llm.decontaminate import drop_contaminated
from offerline.llm.line_dedup import drop_repeated_lines
from offerline.llm.near_dedup import keep_one_per_group
from offerline.llm.packing import packed_sequences
from offerline.llm.toxicity import drop_toxic

# (name, function of (spark, docs, tables_dir)); all but the last return the columns of documents.
STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = sess.materialize(stage(spark, docs, tables_dir))
    return docs
