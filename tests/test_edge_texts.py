"""Rare texts that once went wrong. All values are made up for the test."""

import pytest

from offerline.functions.features import render_json_text
from offerline.functions.times import normalize_timestamp
from offerline.plans.insights import title_terms_of
from offerline.sources.tables import read_if_present


def test_dates_take_no_line_break(spark):
    df = spark.createDataFrame([("2026-09-01",), ("2026-09-01\n",)], "t string")
    assert [r[0] is None for r in df.select(normalize_timestamp("t")).collect()] == [False, True]


def test_dotted_capital_i_stays_in_its_word(spark):
    df = spark.createDataFrame([(1, "İstanbul Rug")], "offer_id int, title string")
    assert sorted(r.term for r in title_terms_of(df).collect()) == ["i̇stanbul", "rug"]


def test_json_numbers_and_surrogates():
    assert render_json_text('"\\ud83d"') == '"\\ud83d"'
    assert render_json_text("[1e400, 1.5]") == "[\n  1e400,\n  1.5\n]"
    assert render_json_text("9" * 5000) == "9" * 5000
    assert render_json_text('{"a": NaN}') is None


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad.parquet").write_text("not parquet at all")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "bad.parquet")).collect()
