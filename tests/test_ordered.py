"""Range-partitioned order steps against brute force, with a hot key."""

import math
import random
from collections import defaultdict

from offerline.operators.ids import assign_ids, number_rows
from offerline.operators.ordered import fill_forward, lower_median, previous_values, rank_within
from pyspark.sql import functions as F


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(2000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 40)}"
        rows.append((key, i, rng.choice([None, rng.randint(0, 9)])))
    return rows


def test_previous_fill_rank_median(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v int")
    prev = {(r.k, r.o): (r.prev_v, r.has_prev) for r in previous_values(df, ["k"], ["o"], ["v"]).collect()}
    ff = {(r.k, r.o): r.f for r in fill_forward(df, ["k"], ["o"], "v", "f").collect()}
    rk = {(r.k, r.o): r.r for r in rank_within(df, ["k"], ["o"], "r").collect()}
    med = {r.k: r.m for r in lower_median(df, ["k"], "v", "m").collect()}
    by_key = defaultdict(list)
    for k, o, v in rows:
        by_key[k].append((o, v))
    for k, seq in by_key.items():
        seq.sort()
        last = None
        for i, (o, v) in enumerate(seq):
            assert prev[(k, o)] == ((seq[i - 1][1] if i else None), i > 0)
            last = v if v is not None else last
            assert ff[(k, o)] == last
            assert rk[(k, o)] == i + 1
        values = sorted(v for _, v in seq if v is not None)
        assert med.get(k) == (values[math.ceil(len(values) / 2) - 1] if values else None)


def test_assign_ids_follow_first_seq(spark):
    keys = spark.createDataFrame(
        [(f"k{i}", (i % 3, i % 5, i)) for i in range(200)],
        "key string, first_seq struct<run_id:bigint,page:int,pos:int>",
    )
    got = {r.key: r.id for r in assign_ids(keys, "first_seq", 1000).collect()}
    expected = sorted(((i % 3, i % 5, i), f"k{i}") for i in range(200))
    assert [got[k] for _, k in expected] == list(range(1001, 1201))


def test_number_rows_is_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    rows = number_rows(df, [F.col("x").desc()], "pos").collect()
    assert sorted((r.pos, r.x) for r in rows) == [(i + 1, 4999 - i) for i in range(5000)]
