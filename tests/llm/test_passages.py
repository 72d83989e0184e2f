"""Shared passages that are edited, repeated or hidden by earlier pieces. All texts are made up."""

import random

import pyarrow as pa

from offerline.llm import passages
from offerline.llm import words as W


def words(rng, n):
    return [f"w{rng.randrange(20_000)}" for _ in range(n)]


def found(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    return passages.repeated_passages(docs).collect()


def test_edited_passages_are_found(spark):
    """Passages of 60 words with a word changed in every 8 to 15; 100 pairs."""
    rng, texts = random.Random(4), []
    for n in range(100):
        passage = words(rng, 60)
        texts.append(words(rng, 30) + passage + words(rng, 30))
        step = 8 + n % 8
        edited = [f"edit{n}x{i}" if i % step == step - 1 else w for i, w in enumerate(passage)]
        texts.append(words(rng, 50) + edited + words(rng, 10))
    rows = found(spark, texts)
    pairs = {frozenset((r.doc_id, r.other_doc_id)) for r in rows}
    assert pairs <= {frozenset((2 * n, 2 * n + 1)) for n in range(100)}
    assert len(pairs) >= 90
    for r in rows:
        start = {0: 30, 1: 50}
        assert r.similarity >= 0.8 and r.first_word >= start[r.doc_id % 2] - 1 and r.last_word <= start[r.doc_id % 2] + 60


def test_earlier_pieces_do_not_hide_a_passage(spark):
    """Forty documents each hold 20 words of a passage that only two share whole."""
    rng = random.Random(5)
    passage = words(rng, 60)
    texts = [words(rng, 40) + passage[i:i + 20] + words(rng, 40) for i in range(40)]
    texts += [words(rng, 40) + passage + words(rng, 40) for _ in range(2)]
    rows = found(spark, texts)
    assert any({r.doc_id, r.other_doc_id} == {40, 41} and r.last_word - r.first_word >= 55 for r in rows)
    assert all({r.doc_id, r.other_doc_id} <= {40, 41} for r in rows)


def test_every_place_in_a_document_is_reported(spark):
    rng = random.Random(6)
    passage = words(rng, 50)
    twice = [words(rng, 20) + passage + words(rng, 20) + passage + words(rng, 20) for _ in range(2)]
    [first, second] = sorted(found(spark, twice), key=lambda r: r.first_word)
    assert (first.first_word, first.last_word, second.first_word, second.last_word) == (20, 69, 90, 139)


def test_pieces_elsewhere_hide_no_short_or_edited_passage(spark):
    """Passages of 32 words, and of 60 with four words changed, whose every piece of 22 words is in other documents too."""
    rng, texts, pairs = random.Random(7), [], set()
    for n in range(24):
        passage = words(rng, 60 if n % 2 else 32)
        other = [f"edit{n}x{i}" if n % 2 and i % 15 == 14 else w for i, w in enumerate(passage)]
        pairs.add((len(texts), len(texts) + 1))
        texts += [words(rng, 30) + passage + words(rng, 30), words(rng, 40) + other + words(rng, 20)]
        for whole in (passage, other):
            texts += [words(rng, 40) + whole[i:i + 22] + words(rng, 40) for i in range(0, len(whole) - 20, 2)]
    rows = found(spark, texts)
    assert {tuple(sorted((r.doc_id, r.other_doc_id))) for r in rows} == pairs


def test_two_documents_apart_from_the_first_holder_are_linked(spark):
    """Of each six documents that share 20 words, three pairs go on with 20 words of their own."""
    rng, texts, pairs = random.Random(8), [], set()
    for _ in range(20):
        common = words(rng, 20)
        for _ in range(3):
            passage = common + words(rng, 20)
            pairs.add((len(texts), len(texts) + 1))
            texts += [words(rng, 20) + passage + words(rng, 20) for _ in range(2)]
    assert {tuple(sorted((r.doc_id, r.other_doc_id))) for r in found(spark, texts)} == pairs


def test_a_word_repeated_in_many_documents_gives_few_passages_each(spark):
    """Runs of 30 to 49 times one word are passages; every document has one, and two at most."""
    rng = random.Random(9)
    rows = found(spark, [words(rng, 20) + ["again"] * (30 + n) + words(rng, 20) for n in range(20)])
    assert {i for r in rows for i in (r.doc_id, r.other_doc_id)} == set(range(20))
    assert len(rows) <= 40
    # A passage can stand at the start or at the end of a run.
    assert all(20 <= r.first_word <= r.last_word - 29 and r.last_word < 50 + r.doc_id for r in rows)


def test_short_runs_of_a_word_lead_to_no_comparison_of_all_pairs(spark, monkeypatch):
    """Runs of fewer than 30 words are no passages, so documents that share only them are not paired."""
    rng, pairs, compared = random.Random(10), [], passages.compared

    def counted(*args):
        pairs.append(args[-1].select("doc", "other").distinct().count())
        return compared(*args)

    monkeypatch.setattr(passages, "compared", counted)
    assert found(spark, [words(rng, 20) + ["again"] * (16 + n % 14) + words(rng, 20) for n in range(40)]) == []
    assert sum(pairs) <= 80  # of 780


def test_copies_are_joined_to_one_of_them(spark):
    """Of ten copies, one is compared with the document that shares a part."""
    rng = random.Random(11)
    text = words(rng, 80)
    rows = found(spark, [text] * 10 + [words(rng, 20) + text[10:60] + words(rng, 20)])
    copies = [r for r in rows if {r.doc_id, r.other_doc_id} != {0, 10}]
    assert sorted(map(tuple, copies)) == [(n, 0, 79, 0, 0, 79, 1.0) for n in range(1, 10)]
    assert len(rows) == 10


def test_equal_words_hold_two_common_seeds_that_are_far_apart():
    """Any 30 equal words do, also where they begin or end inside runs of different length."""
    rng, texts, places = random.Random(12), [], []
    while len(texts) < 4000:
        passage = []
        while len(passage) < passages.MIN_WORDS:
            passage += [f"w{rng.randrange(30)}" for _ in range(rng.randint(1, 2))] * rng.choice([1, 1, rng.randint(2, 14)])
        passage = passage[:passages.MIN_WORDS]
        if passage[2:] != passage[:-2]:
            for _ in range(2):
                before = words(rng, 20) + passage[:1] * rng.randrange(40)
                texts.append(" ".join(before + passage + passage[-1:] * rng.randrange(40) + words(rng, 20)))
                places.append(len(before))
    held = [set() for _ in texts]
    for block in W.blocks(pa.array(texts)):
        for text, at, seed in zip(*(x.tolist() for x in passages.seeds(W.words(block)))):
            at -= places[block.first + text]
            if 0 <= at <= passages.MIN_WORDS - W.SHINGLE_WORDS:
                held[block.first + text].add((at, seed))
    for one, two in zip(held[::2], held[1::2]):
        common = {at for at, _ in one & two}
        assert any(passages.SPAN <= b - a < passages.SPAN + passages.WINDOW for a in common for b in common)


def test_two_words_repeated_in_turn_give_few_passages(spark):
    rng = random.Random(13)
    rows = found(spark, [words(rng, 20) + ["over", "again"] * (20 + n) + words(rng, 20) for n in range(20)])
    assert {i for r in rows for i in (r.doc_id, r.other_doc_id)} == set(range(20))
    assert len(rows) <= 60
