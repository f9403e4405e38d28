"""Remove passages that an earlier document has, using suffix automata of reference texts.

The words of earlier documents make up a suffix automaton.  A later document
is streamed through it, which gives for every word the length of the longest
string ending there that the reference has; where it reaches the threshold,
the passage is a repeat.  The references are sharded by the places that can
match, and each shard's automaton meets only the texts that share its places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import WHITE_SPACE, row_slices, text_bytes, word_bounds
from emberflow.llm.frames import documents, map_batches, packed_texts, unpacked
from emberflow.llm.repeats import Unit, covered, repeated_spans

SHARD_WORDS = 200_000


class SuffixAutomaton:
    """All strings of words that a set of texts contains."""

    def __init__(self) -> None:
        self.leads: list[dict] = [{}]
        self.suffix = [-1]
        self.length = [0]

    def _state(self, leads: dict, suffix: int, length: int) -> int:
        self.leads.append(leads)
        self.suffix.append(suffix)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for what ``state`` reads with ``word``, no longer than that."""
        target = self.leads[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.leads[target]), self.suffix[target], self.length[state] + 1)
        self.suffix[target] = copy
        while state >= 0 and self.leads[state].get(word) == target:
            self.leads[state][word] = copy
            state = self.suffix[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.leads[last]:
                last = self._split(last, word)
                continue
            state, own = last, self._state({}, 0, self.length[last] + 1)
            while state >= 0 and word not in self.leads[state]:
                self.leads[state][word] = own
                state = self.suffix[state]
            if state >= 0:
                self.suffix[own] = self._split(state, word)
            last = own

    def match(self, words: list[bytes]) -> np.ndarray:
        """Length of the longest known string that ends at each word."""
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in self.leads[state]:
                state = self.suffix[state]
                length = self.length[state]
            if word in self.leads[state]:
                state, length = self.leads[state][word], length + 1
            out.append(length)
        return np.array(out, np.int64)


def match_words(texts: list[bytes], docs: np.ndarray, counts: np.ndarray, groups: np.ndarray, window: int) -> np.ndarray:
    """Which windows of each text an earlier document of its group has."""
    hits = []
    shards, size, waiting = [SuffixAutomaton()], 0, []
    for at, text in enumerate(texts):
        new_group = at and groups[at] != groups[at - 1]
        if new_group:
            shards, size, waiting = [SuffixAutomaton()], 0, []
        elif at and docs[at] != docs[at - 1]:
            for words in waiting:
                if size > SHARD_WORDS:
                    shards.append(SuffixAutomaton())
                    size = 0
                shards[-1].add(words)
                size += len(words)
            waiting = []
        words = text.split(b" ")
        longest = np.max([shard.match(words) for shard in shards], axis=0)
        hits.append(longest[window - 1:window - 1 + counts[at]] >= window)
        waiting.append(words)
    return np.concatenate(hits)


def drop_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 14) -> DataFrame:
    """Remove every word that lies in ``window`` words which an earlier document has too.

    Takes ``doc_id, text``; other columns are ignored.  Words are separated by
    white space and compared unchanged; earlier means a smaller doc_id, and
    passages are judged on the texts as given, not on what is left of them.
    Returns one row per input row: ``doc_id, n_words, n_removed`` and
    ``kept``, the other words joined by spaces.  A null text has no words.
    Rows without a doc_id are kept whole; rows that share one do not count as
    earlier than each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = packed_texts(texts)
    spans = repeated_spans(texts, packed, Unit(words=True, window=window, gram=gram), match_words)

    def run(batches):
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                unpacked_texts = unpacked(batch.column(1))
                for low, stop in row_slices(unpacked_texts):
                    data, offsets = text_bytes(unpacked_texts.slice(low, stop - low))
                    starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
                    gone = covered(batch.column(2).slice(low, stop - low), first)
                    raw, kept = data.tobytes(), np.flatnonzero(~gone)
                    words = [raw[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]
                    bounds = np.searchsorted(kept, first)
                    yield pa.record_batch(
                        [batch.column(0).slice(low, stop - low), pa.array(np.diff(first)),
                         pa.array(np.diff(first) - np.diff(bounds)),
                         pa.array([b" ".join(words[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())],
                                  pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(packed.join(spans, "doc_id", "left"), "doc_id long, n_words long, n_removed long, kept string", run)


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages of 50 words that an earlier one has."""
    return drop_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
