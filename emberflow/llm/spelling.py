"""Spelling variants: words that differ in one letter, hung on their most frequent neighbour.

Of two words, the longer one gives two chunks that don't overlap, and the
other one gives its grams of the same length.  One edit leaves one of the
chunks whole, moved by one place at most, so the two meet in a join on chunk
and place.  Frequent chunks ("tion") would bring too many words together,
so the rest of each word is cut by the same rule once more.

The joins ask for a merge.  Spark plans with the size of the stored words, which
is far below that of their chunks in memory, and would collect those on the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.llm.frames import map_batches
from emberflow.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
HELD = 300_000  # distinct words that a task counts before it passes them on


def count_words(texts: DataFrame, min_length: int) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least ``min_length`` letters, ASCII letters in lower case."""
    pattern = f"[{LETTERS}]{{{min_length},}}"

    def run(batches):
        find, counts = re.compile(pattern).findall, Counter()

        def held():
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                   names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(find((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield held()
                    counts.clear()
        yield held()

    return map_batches(texts, "word string, n long", run).groupBy("word").agg(F.sum("n").alias("n"))


def chunk_keys(length: Column) -> Column:
    """Chunks of a word as if it had ``length`` letters, each with a chunk of the rest.

    The chunks are the first and the last half.  An edit in one half moves
    the other by the difference in length, so a gram at any other place of
    the shorter word could not meet a chunk and is not made.
    """
    half = F.shiftright(length, 1)
    quarter = F.shiftright(length - half, 1)
    size = F.char_length("word")
    head, tail = F.substring("word", F.lit(1), half), F.substring("word", size - half + 1, half)
    after, before = F.substring("word", half + 1, size - half), F.substring("word", F.lit(1), size - half)
    keys = []
    for chunk, rest in ((head, after), (tail, before)):
        for piece in (F.substring(rest, F.lit(1), quarter), F.substring(rest, size - half - quarter + 1, quarter)):
            keys.append(F.struct((length * 4 + len(keys)).alias("place"), F.concat(chunk, piece).alias("letters")))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words ``a, b`` one edit apart once, with their counts ``n`` and ``m``."""
    size = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), "n", F.explode(chunk_keys(size)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("m"),
                         F.explode(F.concat(chunk_keys(size), chunk_keys(size + 1))).alias("key"))
    shorter = F.char_length("b") < F.char_length("a")
    return (chunks.join(grams.hint("merge"), "key")
            .where((shorter | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n", "b", "m").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` up to a form that has none; returns ``word, root``.

    Each step joins the paths found so far to each other and so doubles their length.
    """
    paths = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not paths.where("moved").isEmpty():
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = materialize(
            paths.join(further.hint("merge"), "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return paths.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Find the more usual form of every word that is one letter off.

    Takes ``text``; other columns are ignored.  Words are runs of Latin
    letters (``LETTERS``) of at least ``min_length`` code points that occur
    ``min_count`` times or more in all texts; only ASCII letters are put in
    lower case.  Two words are near if one inserted, deleted or replaced code
    point makes one the other.  A word's ``form`` is its most frequent near
    word (ties: the first in code-point order), if that is at least ``times``
    as frequent (2 or more).  Returns one row per word: ``word``, ``form`` or
    null, ``root``, where following the forms ends (the word itself if it has
    none), ``n``, ``n_near`` and the form's count ``form_n``.  Null and empty
    texts have no words; repeated rows count as often as they occur.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need 4 letters or more, and forms twice the count or more")
    words = materialize(count_words(docs.select(F.col("text").cast("string")), min_length)
                        .where(F.col("n") >= min_count), "words")
    pairs = materialize(near_words(words), "near_words")
    both = pairs.union(pairs.select("b", "m", "a", "n"))
    best = both.groupBy(F.col("a").alias("word"), "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), F.col("b").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = materialize(best.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                                     F.when(usual, -F.col("best.less")).alias("form_n")), "judged_words")
    roots = last_forms(judged.where(F.col("form").isNotNull()))
    return (words.join(judged.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
