"""Repeated byte strings against brute force. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np

from offerline.llm import substrings as S
from offerline.llm.suffix_array import suffix_array


def expected(texts):
    """(kept bytes, removed spans) of each text, by counting every window."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + S.LENGTH] for t in raw for i in range(len(t) - S.LENGTH + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - S.LENGTH + 1):
            if seen[t[i:i + S.LENGTH]] > 1:
                gone[i:i + S.LENGTH] = [True] * S.LENGTH
        edges = [i for i in range(len(t) + 1) if (i and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def found(spark, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, Key string")
    got = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in S.delete_repeats(rows).collect()}
    return [got[i] for i in range(len(texts))]


def test_suffix_array_equals_sorted_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(500):
        names = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 60)), 0)
        suffixes = names.tolist()
        assert suffix_array(names).tolist() == sorted(range(len(names)), key=lambda i: suffixes[i:])


def sample_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, exact = prose(60), prose(90)
    edited = exact[:230] + "X" + exact[231:]
    return [
        prose(120), exact, exact, edited, prose(20) + shared + prose(30), shared[7:] + prose(50), "zz" + shared[:201],
        prose(9) + shared[:199], shared[1:199] + "q" + prose(40), None, "", "short", "short", "a" * 450, "b" * 201 + "c" * 199,
        "日本語の文章" * 40, "0123456789abcdef" * 30, prose(5) + "\n" + exact[40:300] + exact[40:300], "line one\n" * 60,
        "Qx7" * 10 + "".join(rng.choices("abcdef0123", k=260)),
    ] + [shared[-150:] + f" {i} " + prose(30) for i in range(5)]


def test_equals_brute_force(spark):
    texts = sample_texts()
    assert found(spark, texts) == expected(texts)


def test_common_seeds_are_split_further(spark, monkeypatch):
    monkeypatch.setattr(S, "SEED_BYTES", 1000)
    texts = sample_texts()
    assert found(spark, texts) == expected(texts)


def test_long_texts_are_read_in_slices():
    rng = np.random.default_rng(5)
    raw = rng.integers(0, 4, 5000).astype(np.uint8)
    bounds = np.array([0, 150, 150, 2000, 5000])
    start, windows, *_ = S.segments(raw, bounds, 64)
    inside = [i for a, b in zip(bounds[:-1], bounds[1:]) for i in range(a, b - S.LENGTH + 1)]
    assert [i for a, n in zip(start, windows) for i in range(a, a + n)] == inside


def test_report_of_a_table(spark, tmp_path):
    text = "the quick brown fox " * 11
    spark.createDataFrame([(1, text), (2, "other"), (3, None)], "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = {r.doc_id: r for r in S.deduplicated_substrings(spark, str(tmp_path)).collect()}
    assert (rows[1].n_bytes, rows[1].n_removed, rows[1].n_spans) == (220, 220, 1)
    assert rows[2].kept_sha256 == hashlib.sha256(b"other").hexdigest() and rows[3].n_bytes == 0


def test_empty_table(spark):
    assert S.delete_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
