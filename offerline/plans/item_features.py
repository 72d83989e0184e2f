"""Feature tables: single features of items, taken from their free-form features text."""

from __future__ import annotations

import json
import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from offerline import session as sess
from offerline.functions.features import read_json
from offerline.operators import merge
from offerline.operators import observations as ob
from offerline.operators.ids import number_rows
from offerline.sources.tables import Tables, write_snapshot

# Executors run this module's UDF without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ListItems(HTMLParser):
    """Collects the text of each list item, and all text beside it."""

    def __init__(self):
        super().__init__()
        self.items: list[list[str]] = []
        self.open: list[list[str] | None] = []  # items not yet ended, None for each list
        self.all: list[str] = []

    def end_item(self):
        if self.open and self.open[-1] is not None:
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if tag in ("ul", "ol"):
            self.open.append(None)
        elif tag == "li":
            self.end_item()
            self.items.append([])
            self.open.append(self.items[-1])

    def handle_endtag(self, tag):
        if tag == "li":
            self.end_item()
        elif tag in ("ul", "ol"):
            self.end_item()
            if self.open:
                self.open.pop()

    def handle_data(self, data):
        self.all.append(data)
        if self.open and self.open[-1] is not None:
            self.open[-1].append(data)


def html_features(text: str) -> list[tuple[str, None]]:
    """The text of each ``li`` element, or all text if there is none."""
    reader = _ListItems()
    reader.feed(re.sub(r"<!\[[^>]*>?", "", text))  # marked sections are comments in HTML
    reader.close()
    labels = ["".join(parts) for parts in (reader.items or [reader.all])]
    return [(re.sub("[ \t\n\r\f\v]+", " ", label).strip(" "), None) for label in labels]


def split_features(text: str) -> list[tuple[str, str | None]]:
    """(label, value) of each feature in a text, in its order.

    A JSON object has one per member, with its last value where names repeat; other JSON values
    and HTML list items are labels without a value. Empty and null labels give no feature.
    """
    try:
        found, complete = read_json(text, exact=True)
    except (ValueError, RecursionError):
        return [f for f in html_features(text) if f[0]]

    def said(value) -> str | None:
        if value is None:
            return None
        return complete(value if isinstance(value, str) else json.dumps(value, ensure_ascii=False))

    if isinstance(found, dict):
        pairs = [(said(name), said(value)) for name, value in found.items()]
    else:
        pairs = [(said(value), None) for value in (found if isinstance(found, list) else [found])]
    return [pair for pair in pairs if pair[0]]


@pandas_udf(T.ArrayType(T.StructType().add("label", "string").add("value", "string")))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"label": a, "value": b} for a, b in split_features(text)], na_action="ignore")


def item_features(items: DataFrame) -> DataFrame:
    """(id_items, source_item_id, sequence, label, value) of the items' features.

    ``sequence`` counts from 1 for each item. Of several rows with one source id, that with the
    smallest id counts; items without a source id, and those without features, give no rows.
    """
    first = items.filter("source_item_id IS NOT NULL").groupBy("source_item_id").agg(
        F.min("id").alias("id_items"), F.min_by("features", "id").alias("features")
    )
    return first.select("id_items", "source_item_id", F.posexplode(_features("features")).alias("at", "f")).select(
        "id_items", "source_item_id", (F.col("at") + 1).alias("sequence"), "f.*"
    )


def feature_tables(found: DataFrame) -> dict[str, DataFrame]:
    """``features``, each distinct label and value once, and ``item_features``, which links items to them."""
    distinct = found.select("label", "value").distinct()
    features = sess.materialize(number_rows(distinct, [F.col("label"), F.col("value")], "id").select(F.col("id").cast("bigint"), "label", "value"))
    f, g = found.alias("f"), features.alias("g")
    same = (F.col("f.label") == F.col("g.label")) & F.col("f.value").eqNullSafe(F.col("g.value"))
    links = f.join(g, same).select("f.id_items", F.col("g.id").alias("id_features"), "f.sequence")
    return {"features": features, "item_features": links}


def item_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature tables of all items after a load, and return the features of each item."""
    t = Tables(spark, tables_dir)
    rows = ob.item_rows(ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses))))
    found = sess.materialize(item_features(merge.upsert_items(t.stored_items, rows)))
    write_snapshot(spark, feature_tables(found), sess.new_run_dir(sess.checkpoint_root(spark), "features"))
    return found.select("source_item_id", "sequence", "label", "value")
