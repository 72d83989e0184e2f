from datetime import datetime
from decimal import Decimal

import pytest

from offerline.functions import (
    expected_price,
    feature_kind,
    first_attribute,
    format_date,
    format_money,
    html_escape,
    label_key,
    normalize_timestamp,
    render_features,
    timestamp_text,
    to_cents,
    to_whole_units,
)
from offerline.functions.features import render_json_text
from offerline.functions.text import fold_label


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2020-03-04T05:06:07.899+02:00", datetime(2020, 3, 4, 3, 6, 7)),
        ("2026-09-01T15:00:00.000Z", datetime(2026, 9, 1, 15, 0, 0)),
        ("2026-08-31T22:00:00-07:00", datetime(2026, 9, 1, 5, 0, 0)),
        ("2026-09-01T05:06:07", datetime(2026, 9, 1, 5, 6, 7)),
        ("2026-09-01", datetime(2026, 9, 1, 0, 0, 0)),
        ("2026-09-01T05:06:07.123456789Z", datetime(2026, 9, 1, 5, 6, 7)),
        ("2026-13-45T00:00:00Z", None),
        ("2026-02-30", None),
        ("05:06:07", None),
        ("TBD", None),
        ("", None),
        (" 2026-09-01", None),
        ("2026-09-01T24:00:00Z", None),
        ("2026-09-01T05:06:07.1234567890Z", None),
        (None, None),
    ],
)
def test_normalize_timestamp(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "raw string").select(
        normalize_timestamp("raw").alias("ts"), timestamp_text(normalize_timestamp("raw")).alias("text")
    ).first()
    assert row.ts == expected
    assert row.text == (expected.strftime("%Y-%m-%d %H:%M:%S") if expected else "0000-00-00 00:00:00")


def test_price_rounding(spark):
    rows = spark.createDataFrame(
        [(Decimal("39.99"),), (Decimal("2.5"),), (Decimal("0.49"),), (Decimal("12.495"),), (None,)],
        "p decimal(18,6)",
    ).select(to_whole_units("p").alias("w"), to_cents("p").alias("c")).collect()
    assert [r.w for r in rows] == [Decimal(40), Decimal(3), Decimal(0), Decimal(12), None]
    assert [r.c for r in rows][:4] == [Decimal("39.99"), Decimal("2.50"), Decimal("0.49"), Decimal("12.50")]


def test_whole_units_overflow_is_null(spark):
    row = spark.createDataFrame([(Decimal("123456789012.5"),)], "p decimal(18,6)").select(
        to_whole_units("p").alias("w")
    ).first()
    assert row.w is None


def test_expected_price(spark):
    rows = spark.createDataFrame(
        [(None, Decimal(20)), (Decimal(0), Decimal(20)), (Decimal(30), Decimal(20))],
        "l decimal(18,6), s decimal(18,6)",
    ).select(expected_price("l", "s").alias("e")).collect()
    assert [r.e for r in rows] == [Decimal(20), Decimal(20), Decimal(30)]


def test_first_attribute(spark):
    df = spark.createDataFrame(
        [([("Color", ""), ("Color", "Red")],), ([("color", "Red")],), ([("Color", "Blue")],), (None,)],
        "a array<struct<Key:string,Value:string>>",
    )
    got = [r.c for r in df.select(first_attribute("a", "Color").alias("c")).collect()]
    assert got == [None, None, "Blue", None]


def test_label_key(spark):
    labels = ["Acme", "ACME ", "Crème Brûlée", " lead", "ÉCOLE  ", None, "áb"]
    got = [r.k for r in spark.createDataFrame([(x,) for x in labels], "l string")
           .select(label_key("l").alias("k")).collect()]
    assert got == ["acme", "acme", "creme brulee", " lead", "ecole", None, "ab"]
    assert got == [fold_label(x) for x in labels]


def test_html_escape(spark):
    row = spark.createDataFrame([("a<b & \"c\" 'd'>",)], "t string").select(html_escape("t").alias("e")).first()
    assert row.e == "a&lt;b &amp; &quot;c&quot; &#x27;d&#x27;&gt;"


def test_money_and_dates(spark):
    rows = spark.createDataFrame(
        [(Decimal(1234), datetime(2020, 3, 4, 15, 6, 7)), (Decimal(0), datetime(2020, 3, 4, 0, 1, 2)), (None, None)],
        "p decimal(10,0), t timestamp",
    ).select(format_money("p").alias("m"), format_date("t").alias("d")).collect()
    assert [r.m for r in rows] == ["$1234.00", "$0.00", "N/A"]
    assert [r.d for r in rows] == ["3/4/2020, 3:06:07 PM", "3/4/2020, 12:01:02 AM", "N/A"]


@pytest.mark.parametrize(
    "text, is_json",
    [
        ("1", True), ("null", True), ('{"a":1,"a":2}', True), (' [1, 2] ', True), ('"x"', True),
        ("60 watt bulb", False), ("[1,]", False), ("NaN", False), ("", False), ("{\"a\":1} x", False),
        ("<p>html</p>", False),
    ],
)
def test_json_detection(text, is_json):
    assert (render_json_text(text) is not None) == is_json


def test_render_features(spark):
    df = spark.createDataFrame(
        [('{"b": [1, {}], "a": "é", "b": []}',), ("plain <b>text</b>",), ("",), (None,)], "f string"
    )
    rows = df.select(feature_kind("f").alias("k"), render_features("f").alias("r")).collect()
    assert [r.k for r in rows] == ["json", "other", "empty", "empty"]
    assert rows[0].r == '<pre>{\n  "b": [],\n  "a": "é"\n}</pre>'
    assert rows[1].r == "plain <b>text</b>"
    assert rows[2].r == rows[3].r == "N/A"
