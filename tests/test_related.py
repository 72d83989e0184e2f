"""Related titles against cosines of all pairs. All titles are made up for the tests."""

import math
import random

import pytest

from offerline.plans import related


def brute_force(titles, n):
    """item -> similarities of its ten best others, best first, and every pair's similarity."""
    counts = {}
    for terms in titles.values():
        for t in terms:
            counts[t] = counts.get(t, 0) + 1
    weight = {t: math.log(n / d) for t, d in counts.items()}
    square = lambda terms: sum(weight[t] ** 2 for t in terms)
    pairs = {}
    for a, x in titles.items():
        for b, y in titles.items():
            if a != b and square(x) and square(y):
                pairs[a, b] = square(x & y) / math.sqrt(square(x) * square(y))
    best = {a: sorted((s for (x, _), s in pairs.items() if x == a and s > 0), reverse=True)[:10] for a in titles}
    return best, pairs


@pytest.mark.parametrize("rare", [50, 3])
def test_equals_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(related, "RARE", rare)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    skewed = lambda: words[min(int(rng.expovariate(0.06)), 119)]
    titles = {f"i{i}": {skewed() for _ in range(rng.randrange(1, 8))} | ({"the"} if rng.random() < 0.5 else set()) for i in range(260)}
    titles |= {f"same{i}": {"w1", "w2", "w90"} for i in range(14)}
    titles |= {"alone": {"unique"}, "common": {"the"}}
    rows = spark.createDataFrame([(i, sorted(t)) for i, t in titles.items()], "source_item_id string, terms array<string>")
    got = {}
    for r in related.related_items(rows, len(titles) + 2).collect():
        got.setdefault(r.source_item_id, {})[r["rank"]] = (r.related_item_id, r.similarity)
    best, pairs = brute_force(titles, len(titles) + 2)
    for item, want in best.items():
        found = got.get(item, {})
        assert sorted(found) == list(range(1, len(want) + 1))
        assert [found[i + 1][1] for i in range(len(want))] == pytest.approx(want)
        assert len({other for other, _ in found.values()}) == len(want)
        assert all(pairs[item, other] == pytest.approx(s) for other, s in found.values())


def test_terms_of_all_items_relate_nothing(spark):
    rows = spark.createDataFrame([("a", ["x"]), ("b", ["x"])], "source_item_id string, terms array<string>")
    assert related.related_items(rows, 2).count() == 0


def test_frequent_words_are_compared_in_bounded_blocks(spark, monkeypatch):
    """Every word is frequent, so counts alone must tell which titles can matter."""
    monkeypatch.setattr(related, "RARE", 3)
    monkeypatch.setattr(related, "BLOCK", 25)
    rng = random.Random(8)
    titles = {f"i{i:03}": {f"w{min(int(rng.expovariate(0.2)), 19)}" for _ in range(rng.randrange(2, 6))} for i in range(400)}
    rows = spark.createDataFrame([(i, sorted(t)) for i, t in titles.items()], "source_item_id string, terms array<string>")
    best, pairs = brute_force(titles, 400)
    got = {(r.source_item_id, r["rank"]): r.similarity for r in related.related_items(rows, 400).collect()}
    assert got == pytest.approx({(i, n + 1): s for i, found in best.items() for n, s in enumerate(found)})

    vectors = related.title_vectors(rows, 400).cache()
    names = {r.id: r["class"] for r in vectors.collect()}
    floors = {names[r.id]: r.floor for r in related.similarity_bounds(vectors).collect()}
    tenth = {a: sorted((pairs[a, b] for b in names.values() if a != b), reverse=True)[9] for a in names.values()}
    assert all(floor <= tenth[a] + 1e-9 for a, floor in floors.items())
    assert sum(floor >= 0.6 * tenth[a] for a, floor in floors.items()) > 0.9 * len(names)
