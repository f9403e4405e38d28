"""Language identification with unigram models that sum over all segmentations.

A language's model gives a probability to every piece of a fixed public
vocabulary.  A word can be cut into pieces in many ways; its probability is
the sum over all of them, found by a forward pass over the word.  The piece
probabilities are fitted by expectation maximisation on words of labelled
texts.  Each distinct word of a slice of texts is scored once.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import LOWER, Powers, SpanHash, byte_codes, byte_set, slices, word_bounds
from emberflow.llm.frames import documents, map_batches
from emberflow.session import ship_package

NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LONGEST_PIECE = 8  # bytes, so that a piece fits into a 64-bit number
LONGEST_WORD = 32  # longer words are scored in parts
SLICE = 6 << 20


def read_pieces(path: str | None = None) -> list[bytes]:
    """Letter pieces of a sentencepiece model in lower case, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = (model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size()))
    pieces = {w.encode() for w in words if w.isalpha()}
    return sorted({p for p in pieces if len(p) <= LONGEST_PIECE} | {bytes([b]) for b in range(1, 256)})


def pack(pieces: list[bytes]) -> np.ndarray:
    return np.array(sorted(int.from_bytes(p, "big") for p in pieces), np.uint64)


class Lattice:
    """All pieces that occur in a set of words, by the position where they end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: np.ndarray) -> None:
        slot = lambda keys: (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
        known = np.zeros(1 << 22, bool)
        known[slot(pieces)] = True
        self.order = np.argsort(-lengths, kind="stable")
        starts, self.lengths = starts[self.order], lengths[self.order]
        self.edges = []
        last = np.zeros(len(starts), np.uint64)
        for end in range(1, int(self.lengths[0]) + 1 if len(starts) else 0):
            live = int(np.searchsorted(-self.lengths, -end, side="right"))
            last = (last[:live] << np.uint64(8)) | data[starts[:live] + end - 1]
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                keys = last & np.uint64((1 << 8 * size) - 1)
                word = np.flatnonzero(known[slot(keys)])
                piece = np.minimum(np.searchsorted(pieces, keys[word]), len(pieces) - 1)
                same = pieces[piece] == keys[word]
                if same.any():
                    self.edges.append((end - size, end, word[same], piece[same]))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Sum over segmentations of each word's beginnings; ``weights``: piece by language."""
        sums = np.zeros((int(self.lengths[0]) + 1, len(self.lengths), weights.shape[1]))
        sums[0] = 1
        for begin, end, word, piece in self.edges:
            sums[end, word] += sums[begin, word] * weights[piece]
        return sums

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of each word, in the order the words were given."""
        out = np.empty((len(self.lengths), weights.shape[1]))
        if len(out):
            out[self.order] = np.log(self.forward(weights)[self.lengths, np.arange(len(self.lengths))])
        return out

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in the words, each seen ``counts`` times."""
        counts, at = counts[self.order], np.arange(len(self.lengths))
        ahead = self.forward(weights)
        behind = np.zeros_like(ahead)
        behind[self.lengths, at] = (counts / ahead[self.lengths, at, 0])[:, None]
        uses = np.zeros(len(weights))
        for begin, end, word, piece in reversed(self.edges):
            share = behind[end, word] * weights[piece]
            behind[begin, word] += share
            uses += np.bincount(piece, (ahead[begin, word] * share)[:, 0], len(weights))
        return uses


def word_parts(data: np.ndarray, offsets: np.ndarray):
    """Starts and lengths of all words, long ones in parts, and the row of each."""
    starts, ends, first = word_bounds(data, offsets, NOT_LETTERS)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    parts = -(-(ends - starts) // LONGEST_WORD)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + part * LONGEST_WORD
    return begin, np.minimum(np.repeat(ends, parts) - begin, LONGEST_WORD), np.repeat(rows, parts)


def fit_pieces(labelled: DataFrame, pieces: list[bytes], rounds: int = 4, max_docs: int = 10_000,
               max_words: int = 50_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece in each of them.

    Takes ``doc_id, text, lang``.  Learns from about ``max_docs`` texts, chosen
    by a hash of doc_id, and the ``max_words`` commonest words of each language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    keys = pack(pieces)

    def count_words(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                data = LOWER[data]
                begin, length, rows = word_parts(data, offsets)
                text = data.tobytes()
                words = pd.DataFrame({"lang": batch.column(0).slice(row, len(offsets) - 1).to_pandas().to_numpy()[rows],
                                      "word": [text[b:b + n] for b, n in zip(begin.tolist(), length.tolist())]})
                yield pa.RecordBatch.from_pandas(words.value_counts().rename("n").reset_index(), pa.schema(
                    [("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())]), preserve_index=False)

    def fit(words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values(["n", "word"], ascending=False)[:max_words]
        length = words["word"].map(len).to_numpy()
        lattice = Lattice(np.frombuffer(b"".join(words["word"]), np.uint8), np.cumsum(length) - length, length, keys)
        weights = np.full((len(keys), 1), 1 / len(keys))
        for _ in range(rounds):
            uses = lattice.expected(weights, words["n"].to_numpy(float)) + 0.01
            weights = (uses / uses.sum())[:, None]
        return pd.DataFrame({"lang": words["lang"].iloc[0], "weights": [weights[:, 0]]})

    counts = (map_batches(sample.select("lang", "text"), "lang string, word binary, n long", count_words)
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    ship_package(labelled.sparkSession)
    models = counts.groupBy("lang").applyInPandas(fit, "lang string, weights array<double>").toPandas()
    models = models.sort_values("lang")
    return models["lang"].tolist(), np.array(models["weights"].tolist()).reshape(len(models), len(keys)).T


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))


def identify(docs: DataFrame, pieces: list[bytes], languages: list[str], weights: np.ndarray) -> DataFrame:
    """The likeliest language of every text.

    Takes ``doc_id, text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``lang_pred`` and ``score``, the language's share of
    the probability with equal priors.  A text that is null or has no letter
    is ``und`` with score 0, as is every text if no language was learned.
    """
    keys = pack(pieces)

    def run(batches):
        powers = Powers()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1), SLICE):
                data = LOWER[data]
                begin, length, rows = word_parts(data, offsets)
                hashes = SpanHash(byte_codes(data), powers).of(begin, begin + length)
                _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
                scores = Lattice(data, begin[one], length[one], keys).totals(weights)
                n = len(offsets) - 1
                total = np.stack([np.bincount(rows, scores[word, k], n) for k in range(len(languages))], axis=1)
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                ascii_letter = np.bincount(rows, data[begin] < 128, n) > 0
                text = data.tobytes()
                known = np.array([letter or (a < b and has_letter(text[a:b])) for letter, a, b in
                                  zip(ascii_letter.tolist(), offsets.tolist(), offsets[1:].tolist())], bool)
                yield pa.record_batch(
                    [batch.column(0).slice(row, n),
                     pa.array([languages[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                     pa.array(np.where(known, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not languages:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return map_batches(texts, "doc_id long, lang_pred string, score double", run)


def fold(parts: int) -> Column:
    """The part, from 0, that a document falls into by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs, pieces = documents(spark, folder), read_pieces()
    languages, weights = fit_pieces(docs.where(fold(3) != 1), pieces)
    return identify(docs, pieces, languages, weights).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
