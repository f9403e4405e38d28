import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberflow.llm.language import Lattice, fit_pieces, fold, identify, pack, read_pieces


def test_forward_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    keys = pack(pieces)
    weight = dict(zip(keys.tolist(), (0.1, 0.2, 0.3, 0.15, 0.25)))
    word = b"abab"
    expected = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0] + ends, ends)]
        expected += np.prod([weight.get(int.from_bytes(p, "big"), 0) for p in parts])
    lattice = Lattice(np.frombuffer(word, np.uint8), np.array([0]), np.array([4]), keys)
    weights = np.array(list(weight.values()))[:, None]
    assert lattice.totals(weights)[0, 0] == pytest.approx(np.log(expected))


def test_held_out_accuracy(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    pieces = read_pieces()
    guesses = identify(table, pieces, *fit_pieces(table.where(fold(3) != 1), pieces))
    rows = guesses.join(table, "doc_id").where((fold(3) == 1) & F.col("lang").isNotNull()).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, docs, odd_texts):
    labelled = docs(["the cat and the dog", "der Hund und die Katze"]).withColumn(
        "lang", F.when(F.col("doc_id") == 0, "en").otherwise("de"))
    pieces = read_pieces()
    languages, weights = fit_pieces(labelled, pieces)
    texts = odd_texts + ["123 456", "é", "—", "the dog"]
    rows = {r.doc_id: r for r in identify(docs(texts), pieces, languages, weights).collect()}
    for doc, text in enumerate(texts):
        assert (rows[doc].lang_pred == "und") == (not any(map(str.isalpha, text or ""))), text
    assert rows[len(texts) - 1].lang_pred == "en"
    assert identify(docs([]), pieces, languages, weights).collect() == []
    languages, weights = fit_pieces(docs(["no label"]), pieces)
    assert identify(docs(["some text"]), pieces, languages, weights).first().lang_pred == "und"
