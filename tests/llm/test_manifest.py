"""Merkle manifests against a plain tree. All documents are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from offerline.llm import manifest as M

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, Leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    parts = [None if v is None else str(v) for v in row[:5]]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in parts))


def tree(digests):
    """(root, proof of each digest) with runs of three."""
    proofs, place = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(place):
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(digests)))
            proofs[i] += "".join(digests[j] for j in run if j != at)
            place[i] = at // 3
        digests = [sha("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0], proofs


def expected(rows):
    """doc_id -> (leaf, subroot, root, digest of the proof), for unique ids."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    built = [tree([leaf(r) for r in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in built])
    return {
        r[0]: (leaf(r), subroot, root, sha(proof + above))
        for group, (subroot, proofs), above in zip(groups, built, upper) for r, proof in zip(group, proofs)
    }


def rows_of(n, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-3000, 200_000), n)
    return [
        (i, rng.choice(["wiki"] * 6 + ["", "b", "é", "B", None]), rng.choice(["en", None]), rng.choice([7, None]),
         rng.choice([None, "", "a\nb", f"text {i}"]), "x") for i in ids
    ]


@pytest.mark.parametrize("n", [1, 2, 40, 1700])
def test_equals_plain_tree(spark, n):
    rows = rows_of(n, n)
    got = M.manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("proof", M.proof_digest()).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected(rows)
    assert len(got) == n and all(r.verified for r in got)


def test_changed_texts_do_not_verify(spark):
    documents = spark.createDataFrame(rows_of(60, 1), SCHEMA).withColumn("arrived", F.replace("text", F.lit("\n"), F.lit("")))
    got = {r.doc_id: r.verified for r in M.manifest(documents, "arrived").collect()}
    assert got == {r.doc_id: r.text != "a\nb" for r in documents.collect()}


def test_missing_and_repeated_ids(spark):
    same = (5, "s", "en", 1, "same", "x")
    rows = [same, same, (5, "s", "en", 1, "other", "x"), (None, "s", "en", 1, "p", "x"), (None, "s", "en", 1, "q", "x"), (9, "s", "en", 1, "r", "x")]
    got = M.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    first, second = sorted([leaf(same), leaf(rows[2])])
    order = [first, leaf(rows[5]), *sorted([second, leaf(rows[3]), leaf(rows[4])])]
    assert len(got) == 6 and all(r.verified for r in got) and {r.root for r in got} == {tree(order)[0]}


def test_empty_table(spark):
    assert M.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
