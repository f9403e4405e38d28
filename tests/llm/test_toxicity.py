import os

import pytest
from pyspark.sql import functions as F

from emberflow.llm.language import fold
from emberflow.llm.toxicity import OUTCOMES, grammar, learn_stems, outcomes, score_toxicity


@pytest.mark.parametrize("clause, outcome", [
    ("..i.", "i"), ("y.i", "a"), ("yn.i", "x"), ("n.....i", "i"), ("r...i", "q"), ("ry.i", "q"), ("ty", "m"), ("t.....y", None),
])
def test_composed_grammar_rewrites_insults(clause, outcome):
    counts = dict(zip(OUTCOMES, outcomes(grammar(), clause)))
    assert {name for name, n in counts.items() if n} == ({outcome} if outcome else set())


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(table, labels.where(fold(3) != 1)).join(labels, "doc_id").where(fold(3) == 1)
    rows = scored.where(F.col("toxic").isNotNull()).collect()
    toxic = [r.score >= 0.7 for r in rows if r.toxic]
    clean = [r.score >= 0.7 for r in rows if not r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic) > 0
    assert sum(clean) <= 0.01 * len(clean)


def test_copies_of_one_toxic_text_teach_no_words(docs):
    names = [a + b for a in "abcdefghijklmnopqrst" for b in "aeiouaeiouaeiouaeiou"]
    toxic = [f"{name} zorbl{end} {name}" for name, end in zip(names, "abcdefghijkl")]
    toxic += ["always the same blurfen words"] * 30
    clean = [f"{name} kind words here" for name in names]
    labelled = docs(toxic + clean).withColumn("toxic", (F.col("doc_id") < len(toxic)).cast("long"))
    assert learn_stems(labelled, labelled.select("doc_id", "toxic"), least=8, odds=5) == [b"zorbl"]


def test_odd_texts_and_no_labels(docs, odd_texts):
    texts = odd_texts + ["You are an idiot.", "He is not an idiot."]
    labels = docs([]).withColumn("toxic", F.lit(1))
    scores = {r.doc_id: r.score for r in score_toxicity(docs(texts), labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert scores[len(texts) - 2] >= 0.7 > scores[len(texts) - 1] > scores[0] == scores[1]
    assert score_toxicity(docs([]), labels).collect() == []
