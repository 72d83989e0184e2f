"""Near-duplicate titles and sketches against exact answers."""

import itertools

from pyspark.sql import functions as F

from offerline.plans import insights, similarity
from tests.conftest import tables_dir
from offerline.sources.tables import Tables
from offerline.operators import observations as ob


def test_near_duplicates_match_brute_force(spark):
    # Made-up titles: families of near-identical titles and unrelated ones.
    base = ["alpha bravo charlie delta echo foxtrot golf hotel india juliet",
            "kilo lima mike november oscar papa quebec romeo sierra tango"]
    titles = []
    for f, words in enumerate(base):
        w = words.split()
        titles.append((f"f{f}a", " ".join(w)))
        titles.append((f"f{f}b", " ".join(w) + " Extra"))
        titles.append((f"f{f}c", " ".join(w).upper()))
        titles.append((f"f{f}d", " ".join(w[:5])))
    titles.append(("solo", "uniform victor whiskey"))
    titles.append(("empty", "—"))
    acc = spark.createDataFrame(
        [(t[0], 1, 1, i, t[1]) for i, t in enumerate(titles)],
        "source_item_id string, run_id bigint, page int, pos int, title string",
    )
    got = {(r.item_a, r.item_b): r.jaccard for r in similarity.near_duplicate_titles(acc).collect()}
    sets = {r.source_item_id: set(r.terms) for r in similarity.item_terms(acc).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= similarity.THRESHOLD:
            expected[(a, b)] = j
    assert got == expected
    assert ("f0a", "f0c") in got and ("f0a", "f0b") in got


def test_approx_distinct_items_exact_for_small_groups(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    acc = ob.accepted(ob.build(t.feed_pages, t.offer_responses))
    est = {r.label_key: r.items_estimate for r in insights.approx_distinct_items(acc).collect()}
    pairs = acc.select("source_item_id", F.explode("categories").alias("label")).filter("label is not null")
    from offerline.functions import label_key

    exact = {r.k: r.n for r in pairs.withColumn("k", label_key("label")).groupBy("k").agg(
        F.count_distinct("source_item_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_price_quantiles_within_rank_error(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    acc = ob.accepted(ob.build(t.feed_pages, t.offer_responses))
    got = {r.top_category: r for r in insights.approx_price_quantiles(acc).collect()}
    latest = insights.latest_per_offer(acc.filter("sale_price_exact is not null"), ["categories", "sale_price_exact"])
    from offerline.functions.text import fold_label

    groups = {}
    for r in latest.collect():
        tops = {fold_label(c).split("/", 1)[0] for c in (r.categories or []) if c is not None}
        for top in tops:
            groups.setdefault(top, []).append(float(r.sale_price_exact))
    assert set(got) == set(groups)
    for top, values in groups.items():
        n = len(values)
        assert got[top].offers == n
        for q, v in ((0.5, got[top].p50), (0.9, got[top].p90)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            tolerance = 0.01 * n + 1
            # With repeated prices the value covers ranks below+1 .. at_or_below.
            assert below - tolerance <= q * n <= at_or_below + tolerance
