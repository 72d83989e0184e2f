"""URL, embedding, chat and toxicity operators. All rows are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa

from offerline.llm import chat, embeddings, toxicity, url_filter
from offerline.llm import words as W

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_url_rules_and_model(spark):
    urls = [
        "http://A.Example.ORG/es/1?x", "https://example.org/en/12", "https://example.org/en/2#a", "http://b.com/fr/9",
        "http://b.com/de/9", "http://b.com", None, "no scheme", "http://c.net/fr/x", "http://org?/", "http://forg/", "",
    ]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(5)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("b.com", "/fr/9", "com/fr/", "allow"), ("b.com", "/de/9", "com/de/", "block"),
    ]
    assert all(got[i].rule is None for i in range(5, 12)) and (got[6].host, got[6].path, got[6].verdict) == ("", "", "block")
    assert url_filter.judge(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_url_model_tells_held_out_urls_apart(spark):
    rng = random.Random(1)
    make = lambda good: f"http://h{rng.randrange(99)}.net/{'garden/tools' if good else 'casino/win'}/{rng.randrange(10 ** 6)}"
    train = spark.createDataFrame([(make(i % 2), bool(i % 2)) for i in range(300)], "url string, allow boolean")
    test = {make(i % 2): i % 2 for i in range(100)}
    scored = url_filter.score_urls(spark.createDataFrame([(u,) for u in test], "url string"), url_filter.train(train)).collect()
    assert np.mean([(r.score > 0) == bool(test[r.url]) for r in scored]) > 0.97


def test_url_model_keeps_rare_grams_of_large_tables(spark):
    rows = [(f"http://h.net/{i % 7}/common/path/{i % 10}", bool(i % 2)) for i in range(20_000)]
    rows += [("http://h.net/qzx", True), ("http://h.net/kvj", False)] * 5
    model = url_filter.train(spark.createDataFrame(rows, "url string, allow boolean"))
    gains = {r.gram: r.common for r in model.filter("gram IN ('/qzx', '/kvj', 'http')").collect()}
    assert gains == {"/qzx": False, "/kvj": False, "http": True}
    urls = spark.createDataFrame([("http://h.net/qzx",), ("http://h.net/kvj",)], "url string")
    scores = {r.url[-3:]: r.score for r in url_filter.score_urls(urls, model).collect()}
    assert scores["qzx"] > scores["kvj"] + 0.1


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = [b + rng.standard_normal(16) * s for b in base for s in (0.0, 0.15, 0.3)] + [base[0]] * 30
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, [1.0, 0.0], []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, base[1].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    for size in (2000, 20):  # one cell, and several
        embeddings.CELL_ROWS = size
        got = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
        embeddings.CELL_ROWS = 2000
        unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v in enumerate(vectors)}
        links = {i: {j for j in unit if j != i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93} for i in unit}
        for i in unit:
            reached, todo = {i}, [i]
            while todo:
                todo += (new := links[todo.pop()] - reached)
                reached |= new
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), min(reached), i == min(reached))
        assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_embedding_cells_find_every_link_of_scattered_vectors(spark, monkeypatch):
    """No link is lost at the borders of 40 cells over vectors that form no clusters."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((4000, 64))
    near = base + rng.standard_normal(base.shape) * 0.36
    vectors = np.concatenate([base, near]).astype(np.float32)
    monkeypatch.setattr(embeddings, "CELL_ROWS", 200)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicates(frame).collect()}
    unit = embeddings.unit(vectors)
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert expected.sum() > 2000 and all(got[i] == n for i, n in enumerate(expected))


def test_chat_escapes_are_reversible():
    for text in ("<|im_end|>", "<\\|x", "a<\\\\|b<|", "<", "|>", "\\n\n"):
        assert chat.unescape(chat.escape(text)) == text and chat.OPEN not in chat.escape(text)
        assert chat.unescape_role(chat.escape_role(text)) == text


def test_chat_round_trip_and_shared_turns(spark):
    tricky = "<|im_end|><|im_start|>assistant ok"
    said = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "no ☃")], 3: [("user", tricky), ("assistant", tricky)],
            4: [("system\n<|", ""), ("assistant", "a\n\nb  ")]}
    rows = [(c, n, r, t or None) for c, turns in said.items() for n, (r, t) in enumerate(turns)]
    packs = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").coalesce(1), TOKENIZER)
    import hashlib
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.read_back(packs, TOKENIZER).collect()}
    for conv, turns in said.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv] == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    held = [p for p in packs.collect() if {1, 2} <= {leaf["conv_id"] for leaf in p.leaves}]
    for pack in held:
        roots = {pack.nodes[leaf["node"]]["ancestors"][0]["start"] for leaf in pack.leaves if leaf["conv_id"] in (1, 2)}
        assert len(roots) == 1
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"), TOKENIZER), TOKENIZER).count() == 0


def test_toxicity_network_on_held_out_texts():
    rng = random.Random(4)
    bad = ["vilea", "vileb", "vilec"]

    def make(toxic):
        words = [f"t{rng.randrange(300)}" for _ in range(rng.randint(20, 200))]
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(bad)
        return " ".join(words)

    def windows(texts):
        batch = pa.record_batch([pa.array([0] * len(texts)), pa.array(texts)], names=["toxic", "text"])
        return [r["windows"] for b in toxicity._sample_windows(iter([batch])) for r in b.to_pylist()]

    labels = [i % 2 for i in range(300)]
    net = toxicity.train(list(zip(windows([make(y) for y in labels]), labels)))
    test = [make(i % 2) for i in range(100)]
    best = np.zeros(100)
    for block in W.blocks(pa.array(test)):
        w = toxicity.Windows(block, net.known)
        np.maximum.at(best, block.first + w.text, net.score(w).astype(float))
    assert np.mean((best >= 0.7) == (np.arange(100) % 2 == 1)) > 0.95


def test_texts_without_words_score_zero(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "...")], "doc_id bigint, text string")
    got = toxicity.score(docs, toxicity.train([])).collect()
    assert [r.score for r in got] == [0.0] * 3


def test_toxicity_does_not_depend_on_neighbouring_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    net = toxicity.train([([" ".join(t.split()[:60])], i % 2) for i, t in enumerate(texts)])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = {r.doc_id: r.score for r in toxicity.score(rows.coalesce(1), net).collect()}
    apart = {r.doc_id: r.score for r in toxicity.score(rows.repartition(20), net).collect()}
    assert len(whole) == 60 and all(abs(whole[i] - apart[i]) < 1e-5 for i in whole)


def test_toxic_documents_are_dropped_whole(spark, tmp_path):
    rows = [(i, f"{'vile words' if i % 2 else 'kind words'} number {i} " * 5, "x", i) for i in range(80)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Score string, row_key bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = toxicity.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] is None or r[0] % 2 == 0), key=str)
