"""Byte-pair encoding and decoding of whole texts through tables of distinct words.

A word's tokens do not depend on the words around it, since the tokenizer
drops white space and never merges across it.  So a text need not be encoded
as a whole: its words are looked up in a table that encodes each distinct
word once, and the ids are joined back by the words' positions.  Each task
keeps its own table.  One table for the whole corpus would need every word
occurrence to travel to it and back, several times the size of the input.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import row_slices
from emberflow.llm.frames import documents, map_batches

WORDS_KEPT = 1 << 20


def load_tokenizer(text: str):
    """The tokenizer that a JSON text describes, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTable:
    """Distinct words and their token ids, each word encoded when first met."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The table row of each word."""
        if len(self.rows) > WORDS_KEPT:
            self.clear()
        new = [w for w in words if w not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.counts = np.append(self.counts, np.fromiter(map(len, coded), np.int64, len(coded)))
            self.ids = np.append(self.ids, np.fromiter((i for ids in coded for i in ids), np.uint32))
        return np.fromiter((self.rows[w] for w in words), np.int64, len(words))


def encode_texts(texts: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in order, and where each text's ids begin (one more entry than texts)."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    rows = table.look_up(coded.dictionary.to_pylist())
    at = rows[coded.indices.to_numpy(zero_copy_only=False)]
    first = np.cumsum(table.counts) - table.counts
    lengths = table.counts[at]
    ends = np.append(0, np.cumsum(lengths))
    joined = table.ids[np.repeat(first[at] - ends[:-1], lengths) + np.arange(ends[-1])]
    bounds = words.offsets.to_numpy()
    return joined, ends[bounds - bounds[0]]


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Takes ``doc_id, text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned
    32-bit integers as binary) and ``decoded``, the pieces of the ids joined
    by a space.  A null text counts as empty: no ids, an empty decoded text.
    ``tokenizer_json`` is the text of a tokenizer file, a few MB for any
    corpus, whose words end at white space and which has no decoder of its own.
    """

    def run(batches):
        tokenizer = load_tokenizer(tokenizer_json)
        table = WordTable(tokenizer)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for whole in batches:
            for row, stop in row_slices(whole.column(1)):
                batch = whole.slice(row, stop - row)
                ids, bounds = encode_texts(batch.column(1), table)
                decoded = pc.binary_join(
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces.take(pa.array(ids))), " ")
                raw = pa.Array.from_buffers(
                    pa.binary(), batch.num_rows,
                    [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch(
                    [batch.column(0), pa.array(np.diff(bounds)), raw, decoded],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       "doc_id long, n_tokens long, ids binary, decoded string", run)


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode(documents(spark, folder), read_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
