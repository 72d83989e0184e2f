"""Deal versions on small made-up rows."""

from offerline.plans.history import deal_versions, states_at

STATE = "status string, price_expected int, price_discounted int, timestamp_expires timestamp, list_price int, sale_price int"


def state(status, price=None):
    return (status, None, price, None, None, None)


def versions(spark):
    rows = [
        (3, 1, 0, "a", *state("live", 5)), (1, 2, 0, "a", *state("live", 5)), (1, 1, 9, "a", *state("live", 9)), (2, 1, 0, "a", *state("live", 4)),
        (4, 1, 0, "a", *state("live", 5)), (5, 1, 0, "a", *state("sold out", 5)), (2, 1, 1, "b", *state("live")), (3, 1, 1, None, *state("live")),
    ]
    stored = [(9, "a", *state("live", 1)), (2, "a", *state("live", 5)), (3, "c", *state(None)), (4, None, *state("live"))]
    return deal_versions(
        spark.createDataFrame(rows, f"run_id long, page int, pos int, source_offer_id string, {STATE}"),
        spark.createDataFrame(stored, f"id long, source_offer_id string, {STATE}"),
    )


def test_equal_neighbours_are_one_version(spark):
    got = {(r.source_offer_id, r.from_run, r.to_run, r.status, r.price_discounted) for r in versions(spark).collect()}
    assert got == {
        ("a", None, 2, "live", 5), ("a", 2, 3, "live", 4), ("a", 3, 5, "live", 5), ("a", 5, None, "sold out", 5),
        ("b", 2, None, "live", None), ("c", None, None, None, None),
    }


def test_states_of_given_pulls(spark):
    asked = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("a", 99), ("b", 1), ("b", 2), ("x", 1)], "source_offer_id string, run_id long")
    got = {(r.source_offer_id, r.run_id): (r.status, r.price_discounted) for r in states_at(versions(spark), asked).collect()}
    assert got == {("a", 1): ("live", 5), ("a", 2): ("live", 4), ("a", 4): ("live", 5), ("a", 99): ("sold out", 5), ("b", 2): ("live", None)}
