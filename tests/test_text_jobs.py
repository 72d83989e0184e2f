"""Label hierarchies and title terms on made-up labels and titles."""

from offerline.plans import audits, insights


def test_category_tree_from_label_keys(spark):
    # Made-up labels: case and accent variants, a trailing space, an empty segment.
    cats = spark.createDataFrame(
        [(1, "HOME"), (2, "Home/Bath "), (3, "home/bath"), (4, "Home/Bäth/Towels"), (5, "a//b"), (6, None)],
        "id bigint, label string",
    )
    got = {r.path: (r.parent_path, r.depth, r.n_labels, r.n_under) for r in audits.category_tree(cats).collect()}
    assert got == {
        "home": (None, 1, 1, 4),
        "home/bath": ("home", 2, 2, 3),
        "home/bath/towels": ("home/bath", 3, 1, 1),
        "a": (None, 1, 0, 1),
        "a/": ("a", 2, 0, 1),
        "a//b": ("a/", 3, 1, 1),
    }


def test_title_terms_split_on_non_alphanumerics(spark):
    # Made-up titles with symbols, accents and digits.
    acc = spark.createDataFrame(
        [("o1", 1, 1, 0, "Café™ 4×6 Frame – Set★2"), ("o2", 1, 1, 1, "café frame frame"),
         ("o1", 2, 1, 0, "Café 4x6 frame")],
        "offer_id string, run_id bigint, page int, pos int, title string",
    )
    got = {r.term: (r.offers, r.occurrences) for r in insights.title_terms(acc).collect()}
    assert got == {"café": (2, 2), "4x6": (1, 1), "frame": (2, 3)}
