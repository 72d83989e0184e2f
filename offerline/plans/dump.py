"""Import of a text dump: typed tables, and a quarantine for rows that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.sources import dump
from offerline.sources.tables import write_snapshot


def import_dump(lines: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the dumped tables below ``folder``; returns (target, id, violations) of every row.

    ``lines`` holds the text lines of each table, as from ``dump.dumped_lines``. Rows without
    violations land in typed tables; the others in ``quarantine`` as they were dumped, with
    their table and violations. Dates of only zeros become NULL.
    """
    parsed = {name: sess.materialize(dump.parse_lines(rows, name)) for name, rows in lines.items()}
    result, quarantine = None, None
    for name, rows in parsed.items():
        seen = rows.select(F.lit(name).alias("target"), "id", "violations")
        rejected = rows.filter("size(violations) > 0").select(F.lit(name).alias("target"), "violations", "line")
        result = seen if result is None else result.unionByName(seen)
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
    if result is None:
        raise ValueError("the dump holds no declared table")
    fitting = {name: rows.filter("size(violations) = 0").drop("violations", "line") for name, rows in parsed.items()}
    write_snapshot(result.sparkSession, {**fitting, "quarantine": quarantine}, folder)
    return result


def import_dump_job(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Import the dump in a folder of ``<table>.tsv`` files into a new snapshot."""
    sess.prepare(spark)
    return import_dump(dump.dumped_lines(spark, dump_dir), sess.new_run_dir(sess.checkpoint_root(spark), "imported"))
