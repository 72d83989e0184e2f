"""Helpers for tables whose columns the caller names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
