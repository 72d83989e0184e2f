"""Text operators against plain Python. All texts are made up for the tests."""

import json
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offerline.llm import decontaminate, line_dedup, near_dedup, notices, packing, passages, tokens
from offerline.llm import words as W

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def split_words(text):
    return WORD.findall((text or "").translate(ASCII))


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(60, 300)) for _ in range(40)]
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 50)}\n{passage}\n{sentence(rng, 40)}" for _ in range(10)]
    texts += [texts[0]] * 12
    near = texts[1].split()
    near[30] = "changed"
    texts += [" ".join(near), sentence(rng, 30_000), "Café ÜBER\u00a0naïve 12", "two words", "", None, "...", "  a\n \n b  "]
    out = [(i, t, "junk", 5) for i, t in enumerate(texts)]
    return out + [out[2], out[2], (None, texts[3], None, None), (3, "another text under a known id", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, row_key string, content int").repartition(3)


def test_words_match_the_pattern(rows):
    texts = [r[1] for r in rows]
    for block in W.blocks(pa.array(texts), 2000):
        found = W.words(block)
        got = [bytes(W.lower(block.raw[a:b])).decode() for a, b in zip(found.starts, found.ends)]
        assert got == [w for t in texts[block.first:block.last] for w in split_words(t)]
        assert len(set(found.hashes.tolist())) == len(set(got))


def test_decontamination_matches_brute_force(spark, docs, rows):
    long = split_words(rows[4][1])
    items = [(1, " ".join(long[20:45])), (2, "TWO, words"), (3, None), (4, ""), (10, " ".join(long[40:52])), (5, "absent phrase")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.search(decontaminate.build_index(docs), bench).collect()
    want = []
    for doc, text, *_ in rows:
        words, hit, held = split_words(text), set(), set()
        for item, phrase in items:
            p = split_words(phrase)
            for k in range(max(len(p) - 9, min(len(p), 1))):
                w = p[k:k + 10]
                for i in range(len(words) - len(w) + 1):
                    if words[i:i + len(w)] == w:
                        hit |= set(range(i, i + len(w)))
                        held.add(str(item))
        want.append((doc, len(words), len(hit), sorted(held)))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=repr) == sorted(want, key=repr)


def test_proximity_allows_other_words_between(spark):
    docs = spark.createDataFrame([(1, "alpha x beta gamma"), (2, "beta alpha gamma")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id bigint, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in decontaminate.search(decontaminate.build_index(docs), items).collect()}
    assert got == {1: ([], ["7"]), 2: ([], [])}


def test_near_duplicates_group_and_one_stays(spark, docs, rows):
    got = near_dedup.group_documents(docs).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.group_id) for r in got}
    assert {(i, 0) for i in [0, *range(50, 62)]} <= groups
    assert (62, 1) in groups and (40, 40) in groups
    kept = near_dedup.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and not any(ids[i] for i in range(50, 63)) and ids[2] == 1
    assert all(ids[i] for i in range(63, 70))


def test_copies_alike_only_through_their_original_form_one_group(spark, monkeypatch):
    rng = random.Random(8)
    original = sentence(rng, 300).split()
    texts = [" ".join(original)]
    for copy in range(400):
        words = list(original)
        for n, at in enumerate(range(rng.randrange(20), 300, 60)):
            words[at + rng.randrange(40) if at < 240 else at] = f"changed{copy}x{n}"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for size in (near_dedup.BLOCK_SHINGLES, 10_000):  # buckets of one block, and of several
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", size)
        groups = Counter(r.group_id for r in near_dedup.group_documents(frame).collect())
        assert groups[0] >= 398


def test_likeness_bound_is_never_too_low():
    rng = np.random.default_rng(6)
    sets = [np.sort(rng.choice(60, rng.integers(20, 60), replace=False)).astype(np.uint64) for _ in range(40)]
    weights = [rng.integers(1, 4, len(s)).astype(np.uint32) for s in sets]
    bound = near_dedup.most_alike(sets, weights, 15)
    for i in range(15):
        for j in range(15, 40):
            assert bound[i, j - 15] >= near_dedup.probability_jaccard(sets[i], weights[i], sets[j], weights[j]) - 1e-5


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    shingles = np.arange(1, 601, dtype=np.uint64) * np.uint64(7919)
    weights = rng.integers(1, 4, (2, 600))
    a, b = shingles[:450], shingles[100:]
    doc = np.repeat([0, 1], [len(a), len(b)])
    weight = np.concatenate([weights[0, :450], weights[0, 100:]])
    signature = near_dedup.signatures(doc, np.concatenate([a, b]), weight, 2, slots=4000)
    exact = near_dedup.probability_jaccard(a, weights[0, :450], b, weights[0, 100:])
    x = {int(k): int(w) for k, w in zip(a, weights[0, :450])}
    y = {int(k): int(w) for k, w in zip(b, weights[0, 100:])}
    both = set(x) | set(y)
    slow = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in both) for i in x.keys() & y.keys())
    assert exact == pytest.approx(slow)
    assert (signature[0] == signature[1]).mean() == pytest.approx(exact, abs=0.04)


def test_passages_are_found_despite_edits(docs, rows):
    got = passages.repeated_passages(docs).collect()
    found = {i for r in got for i in (r.doc_id, r.other_doc_id)}
    assert set(range(40, 50)) <= found and set(range(50, 63)) <= found
    assert not found & {5, 6, 7, 8, 9, 63, 64, 65, 66, 67, 68, 69}
    for r in got:
        assert r.similarity >= 0.8 and r.last_word - r.first_word + 1 >= 28


def test_only_first_copies_of_lines_stay(docs, rows):
    cleaned, _ = line_dedup.delete_repeats(docs)
    got = Counter((r.doc_id, r.text) for r in cleaned.collect())
    first, want = {}, Counter()
    order = sorted({r[:2] for r in rows if r[1] is not None and r[0] is not None}, key=lambda r: r[0])
    for doc, text in [(None, rows[3][1]), *order]:
        for n, line in enumerate(text.split("\n")):
            if line.strip():
                first.setdefault(line, (doc, n))
    for doc, text, *_ in rows:
        if text is not None:
            text = "\n".join(x for n, x in enumerate(text.split("\n")) if not x.strip() or first[x] == (doc, n))
        want[doc, text] += 1
    assert got == want


def test_notices_exact_and_fuzzy(spark):
    texts = ["Released CC-BY, all\nRights  reserved.", "under the Genral Public Licence here", "mitten license", None, "cc by cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(n["label"], n["first_word"], n["edits"]) for n in r.notices] for r in notices.find_notices(docs).collect()}
    assert got == {0: [("cc-by", 1, 0), ("reserved", 3, 0)], 1: [("gpl", 2, 2)], 2: [], 3: [], 4: [("cc-by", 0, 0), ("cc-by", 2, 0)]}


def test_sequences_hold_all_token_ids(spark, docs, rows):
    slow, got = Tokenizer.from_file(TOKENIZER), Counter()
    for r in packing.packed_sequences(spark, docs, "", TOKENIZER).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == sum(p.length for p in r.pieces) <= 1024
        for p in r.pieces:
            got[p.doc_id, p.start, tuple(ids[p.offset:p.offset + p.length].tolist())] += 1
    want = Counter()
    for doc, text, *_ in rows:
        ids = slow.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want.update((doc, a, tuple(ids[a:b])) for a, b in zip(cuts[:-1], cuts[1:]))
    assert got == want


def test_token_ids_are_stored_in_two_bytes_where_they_fit(spark, docs, monkeypatch, tmp_path):
    """The second tokenizer has one more word, made up, with an id above 16 bits."""
    stored = json.loads(Path(TOKENIZER).read_text())
    stored["model"]["vocab"]["zqzqzq"] = 70_000
    (tmp_path / "large.json").write_text(json.dumps(stored))
    written, results, write = [], [], packing.sess.materialize
    monkeypatch.setattr(packing.sess, "materialize", lambda df: written.append(write(df)) or written[-1])
    for path, width in ((TOKENIZER, 2), (str(tmp_path / "large.json"), 4)):
        written.clear()
        results.append(sorted((bytes(r.ids) for r in packing.packed_sequences(spark, docs, "", path).collect())))
        assert {len(r.ids) / r.length for r in written[0].collect()} == {width}
    assert results[0] == results[1]


def test_exact_notices_are_whole_words(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    joins = [" ", "-", "“", "” ", "é", "’s ", "🙂", "\n", "\u00a0", ". ", "x"]
    rng = random.Random(6)
    texts = ["".join(rng.choice(["CC BY", "cc", "by", "All rights\nreserved", "general public license", "it license"]) + rng.choice(joins)
                     for _ in range(rng.randrange(12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in notices.find_notices(docs).collect():
        said = split_words(texts[r.doc_id])
        want = sorted((phrases[p], i) for p in phrases for i in range(len(said)) if said[i:i + len(p.split())] == p.split())
        assert sorted((n["label"], n["first_word"]) for n in r.notices if n["edits"] == 0 and n["phrase"] in phrases) == want
        assert "mit" not in {n["label"] for n in r.notices}


def test_token_ids_equal_the_tokenizer(rows):
    slow, fast = Tokenizer.from_file(TOKENIZER), tokens.token_ids(TOKENIZER)
    odd = ["a  b", "a   b", "a \n b", " x", "x ", "a\n\n  b", "é\u00a0 b", "it's <|endoftext|> x", "a\t b 3.4 !! "]
    for text in odd + [r[1] or "" for r in rows]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark, docs, rows):
    pieces = packing.tokenised_pieces(docs, TOKENIZER).cache()
    placed = packing.pack(pieces).toPandas()
    slow = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc, text, *_ in rows:
        ids, start, piece = slow.encode(text or "", add_special_tokens=False).ids + [2], 0, 0
        size = len(ids) % 1024 or 1024
        while start < len(ids):
            want[str(doc), piece, start, zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes())] += 1
            start, piece, size = start + size, piece + 1, 1024
    name = lambda d: "None" if d != d or d is None else str(int(d))
    assert want == Counter((name(r.doc_id), r.piece, r.start, zlib.crc32(bytes(r.ids))) for r in placed.itertuples())
    for _, held in placed.sort_values("offset").groupby("sequence_id"):
        assert (held.offset.to_numpy() == np.append(0, held.length.cumsum())[:-1]).all() and held.length.sum() <= 1024
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 1024) + 2


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert decontaminate.search(decontaminate.build_index(none), bench).count() == 0
    assert near_dedup.group_documents(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert line_dedup.delete_repeats(none)[0].count() == 0
    assert notices.find_notices(none).count() == 0
    assert packing.pack(packing.tokenised_pieces(none, TOKENIZER)).count() == 0


def test_lines_are_deleted_once_a_row(spark, capsys):
    """Filter, length and text use one result, so a task needs one Python worker."""
    docs = spark.createDataFrame([(1, "a\nb", 3), (2, "a\nc", 3), (3, "a", 1)], "doc_id bigint, text string, n_chars int")
    kept = line_dedup.drop_repeated_lines(spark, docs, "")
    kept.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, kept.collect())) == [(1, "a\nb", 3), (2, "c", 1)]
