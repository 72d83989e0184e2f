"""Text helpers: label keys, blank handling, attribute lookup, HTML escaping."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Executors run this module's UDFs without having the package installed:
# the functions travel by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(label: str | None) -> str | None:
    if label is None:
        return None
    text = label.rstrip(" ")
    if not text.isascii():
        text = "".join(
            ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch)
        )
    return text.lower()


@pandas_udf(T.StringType())
def _label_key_udf(labels: pd.Series) -> pd.Series:
    return labels.map(_fold, na_action="ignore")


def label_key(label: Column | str) -> Column:
    """Comparison key of a brand or category label.

    Trailing spaces are removed, accents are removed (canonical
    decomposition, combining marks dropped) and the text is lower-cased.
    Leading spaces and inner text count. Spark has no Unicode
    normalisation function, so this is an Arrow-batched pandas UDF; pure
    ASCII labels skip the decomposition.
    """
    return _label_key_udf(F.col(label) if isinstance(label, str) else label)


def fold_label(label: str | None) -> str | None:
    """The label key of one Python string, for tests and small lookups."""
    return _fold(label)


def blank_to_null(text: Column | str) -> Column:
    """An empty string becomes NULL; white space is kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.nullif(col, F.lit(""))


def display_default(text: Column | str, default: str = "N/A") -> Column:
    """NULL or empty text is shown as ``default``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


def first_attribute(attributes: Column | str, key: str) -> Column:
    """Value of the first attribute whose key equals ``key`` exactly.

    A later attribute with the same key is never used, so an empty first
    value gives NULL even when a later one is filled.
    """
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    match = F.get(F.filter(attrs, lambda a: a["Key"] == F.lit(key)), 0)
    return F.nullif(match["Value"], F.lit(""))


# HTML entities for the five characters that must not reach markup raw, in
# the order they are replaced (the ampersand first).
HTML_ENTITIES = [
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
]


def html_escape(text: Column | str) -> Column:
    """Escape ``& < > " '`` as HTML entities, JVM-side."""
    col = F.col(text) if isinstance(text, str) else text
    for raw, entity in HTML_ENTITIES:
        col = F.replace(col, F.lit(raw), F.lit(entity))
    return col
