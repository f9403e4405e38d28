"""Score toxicity with a weighted grammar of small transducers over clauses.

Words become symbols: insults, threats, people they may be aimed at,
negations and verbs of reported speech.  Four transducers, composed into one
machine, rewrite an insult by what surrounds it in its clause, so "you are an
idiot", "not an idiot" and "she called him an idiot" differ.  The weight of
each outcome is fitted to labelled texts, and so are the stems of
further words that act like insults there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import LOWER, Powers, SpanHash, byte_codes, byte_set, slices, text_bytes, word_bounds
from emberflow.llm.frames import documents, map_batches
from emberflow.llm.language import NOT_LETTERS, fold

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "itynr."
WORDS = {
    INSULT: "idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass fool loser losers scum scumbag trash "
            "garbage worthless pathetic disgusting clown clowns jerk bastard bitch asshole cretin coward vermin filth ugly",
    THREAT: "kill hurt destroy murder strangle beat stab shoot burn punish",
    TARGET: "you your yourself u he she him her they them their these those",
    NEGATION: "not no never isn aren wasn weren don doesn nor neither hardly",
    REPORT: "said says called calls wrote writes reported reports quoted quotes alleged claimed",
}
#: What the composed machine writes, with its weight before any label is seen.
AIMED, DENIED, QUOTED, MENACE = "axqm"
OUTCOMES = {INSULT: 4.0, AIMED: 5.0, DENIED: 1.0, QUOTED: 1.0, MENACE: 4.0}
BIAS = -3.0
STEM = 4, 12  # shortest and longest learned beginning of a word, in bytes
CLAUSE_ENDS = byte_set((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3B, 0x3B), (0x3F, 0x3F))


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol a step; a pair without a rule keeps its symbol and leads to ``rest``."""

    rules: dict[tuple[int, str], tuple[int, str]]
    rest: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.rules.get((state, symbol), (self.rest.get(state, state), symbol))


def within(trigger: str, changes: dict[str, str], words: int | None) -> Transducer:
    """Change symbols that follow a trigger within so many words, or up to the end of the clause."""
    scope = words or 1
    rules = {(s, trigger): (scope, trigger) for s in range(scope + 1)}
    left = {s: s - 1 if words else s for s in range(1, scope + 1)}
    rules |= {(s, old): (left[s], new) for s in left for old, new in changes.items()}
    return Transducer(rules, left)


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """One transducer that does what both do in turn, over the pairs of states that can occur."""
    number, todo, rules = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = pair = todo.pop()
        for symbol in symbols:
            to_a, middle = first.step(a, symbol)
            to_b, out = second.step(b, middle)
            if (to_a, to_b) not in number:
                number[to_a, to_b] = len(number)
                todo.append((to_a, to_b))
            rules[number[pair], symbol] = number[to_a, to_b], out
    return Transducer(rules, {})


def grammar() -> Transducer:
    """Negation, reported speech, aim and threat, in this order."""
    symbols = INSULT + THREAT + TARGET + NEGATION + REPORT + OTHER
    machine = within(NEGATION, {INSULT: DENIED, THREAT: OTHER}, 3)
    for part in (within(REPORT, {INSULT: QUOTED, THREAT: OTHER}, None), within(TARGET, {INSULT: AIMED}, 4),
                 within(THREAT, {TARGET: MENACE}, 3)):
        machine = compose(machine, part, symbols)
    return machine


def outcomes(machine: Transducer, clause: str) -> list[int]:
    """How often each outcome is written for the symbols of a clause."""
    state, written = 0, []
    for symbol in clause:
        state, out = machine.step(state, symbol)
        written.append(out)
    return [written.count(outcome) for outcome in OUTCOMES]


def count_outcomes(texts: DataFrame, stems: list[bytes]) -> DataFrame:
    """The outcomes of all clauses of each text, with the number in the first column: ``key, counts``."""
    lexicon = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def run(batches):
        powers, machine, seen = Powers(), grammar(), {}

        def hashed(words: list) -> np.ndarray:
            data, offsets = text_bytes(pa.array(words))
            return SpanHash(byte_codes(data), powers).of(offsets[:-1], offsets[1:])

        keys = hashed(list(lexicon))
        begins = {n: np.sort(hashed([s for s in stems if len(s) == n])) for n in set(map(len, stems))}
        order = np.argsort(keys)
        keys, symbols = keys[order], np.array([ord(s) for s in lexicon.values()], np.uint8)[order]
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                starts, ends, first = word_bounds(data, offsets, NOT_LETTERS)
                span = SpanHash(byte_codes(LOWER[data]), powers)
                hashes = span.of(starts, ends)
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                line = np.where(keys[at] == hashes, symbols[at], ord(OTHER)).astype(np.uint8)
                for n, marks in begins.items():
                    long = np.flatnonzero(ends - starts >= n)
                    hashes = span.of(starts[long], starts[long] + n)
                    line[long[marks[np.minimum(np.searchsorted(marks, hashes), len(marks) - 1)] == hashes]] = ord(INSULT)
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                clause = np.cumsum(CLAUSE_ENDS[data])[starts] + rows
                heads = np.flatnonzero(np.append(True, clause[1:] != clause[:-1])) if len(clause) else clause
                bounds = np.append(heads, len(clause))
                matter = np.flatnonzero((line == ord(INSULT)) | (line == ord(THREAT)))
                total = np.zeros((len(first) - 1, len(OUTCOMES)), np.int32)
                for n in np.unique(np.searchsorted(heads, matter, side="right") - 1).tolist():
                    text = line[bounds[n]:bounds[n + 1]].tobytes().decode()
                    if text not in seen:
                        if len(seen) > 100_000:
                            seen.clear()
                        seen[text] = outcomes(machine, text)
                    total[rows[bounds[n]]] += np.array(seen[text], np.int32)
                ends = pa.array(np.arange(len(total) + 1) * len(OUTCOMES), pa.int32())
                yield pa.record_batch([batch.column(0).slice(row, len(total)),
                                       pa.ListArray.from_arrays(ends, pa.array(total.ravel()))], names=["key", "counts"])

    return map_batches(texts, "key long, counts array<int>", run)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``toxic, text`` of about ``rows`` labelled documents, chosen by a hash of doc_id.

    The labels are sampled before the join, so what is broadcast is bounded
    and the texts stay where they are.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(chosen), "doc_id").select("toxic", "text"))


def learn_stems(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, least: int = 8, odds: float = 50.0) -> list[bytes]:
    """Beginnings of words that mark toxic texts, from ``doc_id, text`` and ``doc_id, toxic``.

    Learns from about ``max_docs`` texts.  A stem must occur in at least
    ``least`` toxic texts and be ``odds`` times as common there as in others.
    Each word of a text counts once, and only once for all texts where the
    same word comes before it, so copies of one toxic text prove nothing.
    """
    sample = labelled_sample(docs, labels, max_docs)

    def run(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = word_bounds(data, offsets, NOT_LETTERS)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                before = np.array([b"", *words], object)[:len(words)]
                before[first[:-1][np.diff(first) > 0]] = b""
                seen = pd.DataFrame({"word": words, "before": before, "row": rows,
                                     "toxic": batch.column(0).slice(row, len(first) - 1).to_numpy()[rows]})
                seen = seen.drop_duplicates(["word", "row"])[["word", "before", "toxic"]].drop_duplicates()
                yield pa.RecordBatch.from_pandas(seen, pa.schema(
                    [("word", pa.binary()), ("before", pa.binary()), ("toxic", pa.int64())]), preserve_index=False)

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return []
    counts = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    words = (map_batches(sample, "word binary, before binary, toxic long", run).distinct()
             .withColumn("clean", 1 - F.col("toxic")).groupBy("word").agg(*counts))
    length = F.explode(F.sequence(F.lit(STEM[0]), F.least(F.lit(STEM[1]), F.octet_length("word"))))
    stems = (words.where(F.octet_length("word") >= STEM[0]).select("word", "toxic", "clean", length.alias("length"))
             .groupBy(F.substring("word", F.lit(1), F.col("length")).alias("stem")).agg(*counts)
             .where((F.col("toxic") >= least) & (F.col("toxic") * (sizes[0] / sizes[1]) >= odds * (F.col("clean") + 1))))
    found = {bytes(r["stem"]): r["toxic"] for r in stems.collect()}
    # Of "idi", "idio" and "idiot", all as common, the longest says most.
    longer = {stem[:-1] for stem, n in found.items() if n >= 0.95 * found.get(stem[:-1], n + n)}
    return sorted(stem for stem in found if stem not in longer)


def fit_weights(counts: np.ndarray, toxic: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Bias and weights of a logistic model, drawn towards the weights that hold before any label is seen.

    Each row stands for as many texts as ``times`` says.
    """
    start = np.array([BIAS, *OUTCOMES.values()])
    weights, inputs = start.copy(), np.column_stack([np.ones(len(counts)), np.log2(1 + counts)])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (times * (toxic - chance)) - 0.1 * (weights - start)
        curve = (inputs * (times * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return np.maximum(weights, np.append(-np.inf, np.zeros(len(OUTCOMES))))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Probability that a text is toxic, learned from labelled ones.

    Takes ``doc_id, text`` and ``doc_id, toxic``; other columns are
    ignored.  Weights are fitted to about ``max_rows`` labelled texts, and
    stay at their defaults without any.  Returns one row per input row:
    ``doc_id, score``.  Null and empty texts get the score of a text in which
    the grammar matches nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    stems = learn_stems(docs, labels)
    # Most texts have the same few counts, so the driver gets each once, with its number of texts.
    seen = count_outcomes(labelled_sample(docs, labels, max_rows), stems).groupBy("key", "counts").count().toPandas()
    counts = np.array(seen["counts"].tolist()).reshape(len(seen), len(OUTCOMES))
    weights = fit_weights(counts, seen["key"].to_numpy(float), seen["count"].to_numpy(float)).tolist()
    parts = [F.lit(weight) * F.log2(1 + F.col("counts")[at]) for at, weight in enumerate(weights[1:])]
    total = sum(parts, F.lit(weights[0]))
    return count_outcomes(texts, stems).select(F.col("key").alias("doc_id"), (1 / (1 + F.exp(-total))).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(3) != 1)
    return score_toxicity(docs, labels).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

