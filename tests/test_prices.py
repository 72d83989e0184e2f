"""Price comparison and running totals on made-up rows, one item holding 40 % of them."""

import random
from decimal import Decimal

from offerline.operators.ordered import totals_before
from offerline.plans.prices import lowest_prices

ROWS = "run_id long, page int, pos int, source_offer_id string, source_item_id string, status string, price_discounted decimal(10,0)"


def compared(spark, rows, deals, items):
    got = lowest_prices(
        spark.createDataFrame(rows, ROWS),
        spark.createDataFrame(deals, "id long, source_offer_id string, id_items long, price_discounted decimal(10,0)"),
        spark.createDataFrame(items, "id long, source_item_id string"),
    ).collect()
    return {r.source_offer_id: (r.source_item_id, r.price, r.lowest_before, r.average_before and round(r.average_before, 9), r.is_lowest) for r in got}


def test_own_rows_do_not_count(spark):
    rows = [
        (1, 1, 0, "o1", "i", "live", Decimal(10)), (1, 1, 1, "o2", "i", "live", Decimal(7)), (2, 1, 0, "o1", "i", "live", Decimal(5)),
        (2, 1, 1, "o3", "i", "sold out", Decimal(1)), (3, 1, 0, "o1", "i", "live", Decimal(6)), (3, 1, 1, "o4", "j", "live", Decimal(3)),
        (3, 1, 2, "o5", "i", "live", None),
    ]
    deals = [(1, "o1", 1, Decimal(2)), (2, None, 2, Decimal(9)), (3, "old", 3, Decimal(0)), (4, "old", 1, None)]
    got = compared(spark, rows, deals, [(1, "i"), (2, "i"), (3, "I")])
    assert got == {
        "o1": ("i", 6, 1, round((7 + 1 + 9) / 3, 9), False), "o2": ("i", 7, 2, round((10 + 2 + 9) / 3, 9), False),
        "o4": ("j", 3, None, None, None),
    }


def test_equals_brute_force_with_a_hot_item(spark):
    rng = random.Random(8)
    item = lambda: "hot" if rng.random() < 0.4 else f"i{rng.randrange(30)}"
    price = lambda: None if rng.random() < 0.1 else Decimal(rng.randrange(1, 60))
    home = {f"o{i}": item() for i in range(150)}
    rows = []
    for run in range(6):
        for pos, offer in enumerate(rng.sample(sorted(home), 90)):
            rows.append((run, 1, pos, offer, home[offer], rng.choice(["live", "live", "sold out"]), price()))
    items = [(i, f"i{i}") for i in range(30)] + [(30, "hot"), (31, "hot"), (32, None)]
    deals = [(i, rng.choice([None, f"o{rng.randrange(200)}"]), rng.choice([30, 31, 32, 99, rng.randrange(30)]), price()) for i in range(200)]
    names = dict(items)
    want = {}
    for offer in home:
        own = [r for r in rows if r[3] == offer]
        if not own or max(own)[5] != "live" or max(own)[6] is None:
            continue
        last = max(own, key=lambda r: r[:3])
        before = [r[6] for r in rows if r[4] == last[4] and r[:3] < last[:3] and r[3] != offer]
        before += [d[3] for d in deals if names.get(d[2]) == last[4] and d[1] != offer]
        before = [p for p in before if p is not None]
        low = min(before, default=None)
        want[offer] = (last[4], last[6], low, round(float(sum(before)) / len(before), 9) if before else None, last[6] <= low if before else None)
    assert compared(spark, rows, deals, items) == want


def test_totals_before_cross_slices(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.5 else rng.choice("abc"), i, rng.choice([None, rng.randrange(100)])) for i in range(300)]
    got = totals_before(spark.createDataFrame(rows, "k string, at int, x int"), ["k"], ["at"], {
        "s": ("sum", "x"), "low": ("min", "x"), "high": ("max", "x"),
    }).collect()
    for r in got:
        before = [x for k, at, x in rows if k == r.k and at < r["at"] and x is not None]
        assert (r.s, r.low, r.high) == (sum(before), min(before, default=None), max(before, default=None))
