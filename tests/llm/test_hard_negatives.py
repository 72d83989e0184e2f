"""Hard negatives against brute force. All vectors are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from offerline.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, Anchor_ID string"


def expected(rows):
    """Every result row, from scores of all pairs."""
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, _ in rows if y is not None and fine(v)]
    out = set()
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, y) for i, v, y in rows if len(v) == len(a))
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            kept = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            out |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(kept, 1)}
    return out


def sample(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        centre = rng.randrange(5)
        vector = [rng.gauss(0.5 if j == centre else 0.1, 0.2) for j in range(6)]
        rows.append((i, vector, centre if rng.random() < 0.7 else rng.randrange(5), "x"))
    rows += [(n + i, rows[0][1], 3, "x") for i in range(30)]
    rows += [(n + 40, None, 1, "x"), (n + 41, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (n + 50, [float("nan")] * 6, 1, "x"),
             (n + 60, rows[1][1], None, "x"), (n + 70, [0.0] * 6, 2, "x"), (n + 80, [1.0, 2.0], 2, "x"), (n + 81, [1.0, 1.0], 1, "x")]
    return rows


def mined(spark, rows):
    return [tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "TILE_ROWS", 60)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 16)
    monkeypatch.setattr(H, "PAGE_ROWS", 8)
    rows = sample(400, 2)
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_tree_search_opens_few_boxes():
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(8) * 200, 400, axis=0) + rng.integers(-9, 9, (3200, 8))
    tree, anchor = H.Tree(np.arange(3200), vectors.astype(float)), np.eye(8)[3] * 50
    least, most = tree.bounds(anchor[None])
    opened = {}
    found = tree.best(anchor, least[0].tolist(), most[0].tolist(), 5, -np.inf, np.inf, None, opened)
    assert found == sorted((-s, i) for i, s in enumerate(vectors @ anchor))[:5]
    assert len(opened) < len(tree.pages) / 2


def test_repeated_ids_and_empty_table(spark):
    rows = [(10, [1.0, 0.0], 1, "x"), (10, [1.0, 0.0], 1, "x"), (11, [0.9, 0.0], 1, "x"), (12, [0.5, 0.1], 2, "x")]
    assert [r[:4] for r in mined(spark, rows)] == [(10, 11, 1, 12)]
    assert mined(spark, []) == []
