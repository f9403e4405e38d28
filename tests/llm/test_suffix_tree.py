import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from emberflow.llm import suffix_tree
from emberflow.llm.language import fold
from emberflow.llm.suffix_tree import (
    DEPTH, SMOOTHING, ContextCounts, SuffixTree, kept_contexts, pack_grams, packed_grams, places, read_on, score_texts,
    unpack_grams)

LOWER = {i: i + 32 for i in range(65, 91)}


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


def test_base_scores_match_direct_counts(docs, odd_texts):
    texts = odd_texts + ["the cat sat on the mat", "The dog sat"] * 3
    learned = docs(texts[:-1])
    counts = Counter(token for text in texts[:-1] for token in tokens(text))
    total = sum(counts.values())
    for row in score_texts(docs(texts), learned).collect():
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_next_bytes_have_a_distribution_in_every_state(docs):
    tree = SuffixTree(kept_contexts(docs(["abra kadabra abra kadabra"] * 5), 1).toPandas())
    unseen = int((tree.symbol == 0).sum())
    chance = 10 ** tree.scores.astype(float)
    assert len(chance) > 5
    assert chance[:, 1:].sum(axis=1) + unseen * chance[:, 0] == pytest.approx(1, abs=1e-4)


def test_strides_do_not_change_scores(docs):
    text = "abra kadabra " * 300
    tree = SuffixTree(kept_contexts(docs([text]), 1).toPandas())
    data, state, one_by_one = np.frombuffer(text.encode(), np.uint8), 0, []
    start = tree.symbol[[0] * DEPTH]
    for symbol in (*start, *tree.symbol[data]):
        one_by_one.append(tree.scores[state, symbol])
        state = tree.leads[state, symbol]
    assert tree.scores.ravel()[places(data, tree.symbol, tree.leads)] == pytest.approx(one_by_one[DEPTH:])


def padded(text):
    """The bytes that the tree reads for a text: ends, then its words with a space or an end after each."""
    words = [word.encode() for word in tokens(text)[:-1]]
    return b"\n" * DEPTH + b" ".join(words) + b"\n"


def brute_force(texts, evidence):
    """Kept contexts, and a function that scores any text with them."""
    follows = {}
    for text in map(padded, texts):
        for at in range(DEPTH, len(text)):
            for size in range(DEPTH + 1):
                follows.setdefault(text[at - size:at], Counter())[text[at]] += 1

    def saved(context):
        own, suffix = follows[context], follows[context[1:]]
        return sum(n * math.log(n / own.total() / (suffix[b] / suffix.total())) for b, n in own.items())

    kept = {context for context in follows if context and saved(context) >= evidence}
    alphabet = 256

    def chance(context, byte):
        if not context:
            return (follows[b""][byte] + 0.5) / (follows[b""].total() + 0.5 * alphabet)
        shorter = chance(context[1:], byte)
        own = follows[context] if context in kept else Counter()
        return (own[byte] + SMOOTHING * shorter) / (own.total() + SMOOTHING) if own else shorter

    def score(text):
        text = padded(text)
        return sum(math.log10(chance(text[at - DEPTH:at], text[at])) for at in range(DEPTH, len(text)))

    return kept, score


def test_contexts_and_scores_match_brute_force(docs, odd_texts):
    learned = ["the cat sat on the mat", "The dog sat on the cat", "a cat and a dog"] * 4 + odd_texts[:5]
    texts = learned + ["the dot sat", "zebra", "the cat sat on the mat and the dog"]
    kept, score = brute_force(learned, 4)
    rows = kept_contexts(docs(learned), 4).where("size > 0").collect()
    assert {(r.gram % (1 << 64) >> 8).to_bytes(r.size) for r in rows} == kept
    assert len(kept) > 20
    for states in (1000, 20, 0):  # all contexts in memory, some, or none
        got = {r.doc_id: r.score for r in score_texts(docs(texts), docs(learned), 4, states).collect()}
        assert got == pytest.approx({i: score(text) for i, text in enumerate(texts)}, rel=1e-4)


def test_scores_do_not_depend_on_where_contexts_are_held(docs, odd_texts):
    learned = ["the cat sat on the mat", "The dog sat on the cat", "a cat and a dog"] * 4 + odd_texts[:5]
    texts = learned + ["the dot sat", "zebra", "the cat sat on the mat and the dog"]
    _, score = brute_force(learned, 4)
    for states, held in ((20, 0), (20, 20), (0, 40), (0, 0)):
        got = {r.doc_id: r.score for r in score_texts(docs(texts), docs(learned), 4, states, held).collect()}
        assert got == pytest.approx({i: score(text) for i, text in enumerate(texts)}, rel=1e-4)


def test_only_contexts_kept_elsewhere_are_asked_for(monkeypatch):
    monkeypatch.setattr(suffix_tree, "MARK_BITS", 3)  # so few that all contexts share marks
    grams = np.array([int.from_bytes(text) for text in (b"the cats", b"the dogs", b"a kitten")], np.uint64)
    held = pd.DataFrame({"size": [1], "gram": [int.from_bytes(b"ts")], "count": [5], "total": [9]})
    for elsewhere, asked in (([], []), ([2 << 56 | int.from_bytes(b"og")], [1])):
        counted = ContextCounts(held, np.array(elsewhere, np.uint64))
        scores, sizes = np.full(3, -1.0), np.zeros(3, np.int32)
        assert read_on(grams, scores, sizes, counted).tolist() == asked
        assert sizes.tolist() == [1, 0, 0]
        assert scores == pytest.approx([math.log10((5 + SMOOTHING * 0.1) / (9 + SMOOTHING)), -1, -1])


def test_counting_grams_takes_little_memory():
    rng = np.random.default_rng(1)
    texts = [rng.integers(97, 123, 1 << 16, np.uint8).tobytes().decode() for _ in range(160)]  # random letters
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        total = sum(int(unpack_grams(value)[1].sum()) for part in packed_grams([batch], 3, 12) for value in part.column(1).to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == sum(len(text) + 1 for text in texts)
    assert peak < 150 << 20


def test_packed_grams_come_back_whole_and_small():
    text = np.frombuffer(" ".join(f"line {i} of the text" for i in range(5000)).encode(), np.uint8)
    grams, counts = np.unique(np.lib.stride_tricks.sliding_window_view(text, 8).copy().view(">u8").astype(np.uint64),
                              return_counts=True)
    packed = pack_grams(grams, counts)
    again, times = unpack_grams(packed)
    order = np.argsort(again)
    assert (again[order] == grams).all() and (times[order] == counts).all()
    assert len(packed) < 3 * len(grams)


def test_more_text_keeps_more_contexts(docs):
    lines = [f"line {i * i} of {i % 7} has {i * 37 % 101} words" for i in range(300)]
    few, many = (kept_contexts(docs(lines[:n])).count() for n in (60, 300))
    assert many > few


def test_rows_that_share_an_id_keep_their_own_scores(docs):
    texts, learned = ["rare words here", "rare words here", "others"], docs(["some text"])
    scores = lambda ids: sorted((r.n_tokens, r.base_score, r.score) for r in score_texts(docs(texts, ids), learned).collect())
    assert scores([1, 1, 1]) == scores([1, 2, 3])


def test_context_helps_on_held_out_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    rows = score_texts(table.where(fold(10) == 0), table.where(fold(10) != 0)).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_empty_tables(docs):
    assert score_texts(docs([]), docs(["text"])).collect() == []
    row = score_texts(docs(["some text"]), docs([])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
