"""Score texts with a probabilistic suffix tree over characters.

The tree predicts each byte of a text from the bytes before it.  How many of
them count depends on the context: a longer context is kept only if what
follows it differs enough from what follows its suffix.  Next-byte
distributions are smoothed towards those of the suffix, so every text has a
probability.  A text is scored from the longest kept suffix at each byte.

Every context is tested on its own evidence, so a larger corpus keeps more of
them.  The most frequent ones make up a tree that each task reads texts with,
and the counts of the next ones are looked up by hash; both have a bound.  The
counts of the others stay in a table that texts join where they reach one;
tasks only know which contexts those are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm.buffers import LOWER, WHITE_SPACE, Powers, SpanHash, byte_codes, mix, slices, word_bounds
from emberflow.llm.frames import documents, input_mb, map_batches, shuffle_width
from emberflow.llm.language import fold
from emberflow.session import materialize

DEPTH = 7  # longest context, in bytes; with the next byte it fills a long
END = 10  # stands after the last word, and DEPTH times before the first
SPACE = 32
STRIDE = 256
SLICE = 1 << 19  # bytes of text read at once
GRAMS = 1 << 21  # counted grams that a task holds at once
#: A context is kept if its own counts make the corpus this many nats likelier.
EVIDENCE = 200.0
STATES = 30_000  # the most frequent contexts, which make up the tree that each task reads texts with
HELD = 300_000  # the next ones, whose counts each task looks up
MARK_BITS = 25
BLOCK = 1 << 15  # bytes of text whose contexts are looked up at once
SMOOTHING = 2.0
#: Words with at least this share of all tokens are looked up in each task, at most 1 / FREQUENT of them.
FREQUENT = 3e-7
END_TOKEN = 0  # stands for the end of a text among the word hashes


def lower_words(data: np.ndarray, offsets: np.ndarray):
    """The bytes in lower case, where each word starts and ends, and where each row's words begin."""
    data = LOWER[data]
    return data, *word_bounds(data, offsets, WHITE_SPACE)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    return SpanHash(byte_codes(data), powers).of(starts, ends).view(np.int64)


def padded_rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
    """The bytes that are scored, and where those of each row begin and stop.

    A row's bytes are DEPTH ends, then its words in lower case, each followed
    by a space or, after the last one, by an end.  They begin after the ends.
    """
    counts, size = np.diff(first), ends - starts + 1
    before = np.append(0, np.cumsum(size))
    length = np.maximum(before[first[1:]] - before[first[:-1]], 1)
    stop = np.cumsum(length + DEPTH)
    begin = stop - length
    padded = np.full(int(stop[-1]) if len(stop) else 0, END, np.uint8)
    shift = np.repeat(begin - before[first[:-1]], counts) + before[:-1]
    inside = ~WHITE_SPACE[data]
    padded[np.arange(int(inside.sum())) + np.repeat(shift - (before[:-1] - np.arange(len(size))), size - 1)] = data[inside]
    last = np.zeros(len(size), bool)
    last[first[1:][counts > 0] - 1] = True
    padded[(shift + size - 1)[~last]] = SPACE
    return padded, begin, stop


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs: ``word, count``."""

    def run(batches):
        powers, parts = Powers(SLICE), []

        def held():
            words, counts = merged(parts)
            return pa.record_batch([pa.array(words), pa.array(counts)], names=["word", "count"])

        for batch in batches:
            for _, data, offsets in slices(batch.column(1), SLICE):
                data, starts, ends, first = lower_words(data, offsets)
                words, counts = np.unique(word_hashes(data, starts, ends, powers), return_counts=True)
                parts.append((np.append(words, END_TOKEN), np.append(counts, len(first) - 1)))
                if sum(len(p[0]) for p in parts) > 1 << 20:
                    yield held()
        if parts:
            yield held()

    return map_batches(texts, "word long, count long", run).groupBy("word").agg(F.sum("count").alias("count"))


def low_bytes(n: int) -> np.uint64:
    """Mask of the last ``n`` bytes of a gram."""
    return np.uint64((1 << 8 * n) - 1)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each gram once, in order, with the sum of its counts; empties the list, so that its memory is free for this."""
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    del order
    heads = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def gram_at_each_place(padded: np.ndarray) -> np.ndarray:
    """The DEPTH bytes before each byte, and the byte itself, as one number."""
    return np.ndarray(len(padded), ">u8", np.append(np.zeros(DEPTH, np.uint8), padded).tobytes(), 0, (1,)).astype(np.uint64)


def pack_grams(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Distinct grams and their counts as one value.

    Sorted by the bytes before the last one, nearest first, neighbours mostly
    differ in a few low bits.
    """
    order = (grams >> np.uint64(8)).byteswap() | grams & np.uint64(255)
    places = np.argsort(order)
    steps = np.diff(order[places], prepend=np.uint64(0))
    return zstandard.compress(b"".join(np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T).tobytes()
                                       for x in (steps, counts[places].astype(np.int64))), 1)


def unpack_grams(value: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = (np.ascontiguousarray(x.T).view(np.uint64).ravel()
                     for x in np.frombuffer(zstandard.decompress(value), np.uint8).reshape(2, 8, -1))
    order = np.cumsum(steps, dtype=np.uint64)
    return (order & ~np.uint64(255)).byteswap() << np.uint64(8) | order & np.uint64(255), counts.view(np.int64)


def packed_grams(batches, low: int, buckets: int):
    """Count the grams of a task's texts: batches of ``bucket, grams``."""
    parts = []

    def batch_of(grams, counts):
        bucket = ((mix(grams >> np.uint64(8) & low_bytes(low)) >> np.uint64(48)).astype(np.int64) * buckets >> 16).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        own = {b: order[ends[b]:ends[b + 1]] for b in range(buckets) if ends[b] < ends[b + 1]}
        return pa.record_batch([pa.array(own.keys(), pa.int32()),
                                pa.array([pack_grams(grams[x], counts[x]) for x in own.values()], pa.binary())],
                               names=["bucket", "grams"])

    for batch in batches:
        for _, data, offsets in slices(batch.column(1), SLICE):
            padded, begin, _ = padded_rows(*lower_words(data, offsets))
            scored = np.ones(len(padded), bool)
            scored[(begin[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
            parts.append(np.unique(gram_at_each_place(padded)[scored], return_counts=True))
            if sum(len(p[0]) for p in parts) > GRAMS:
                parts.append(merged(parts))
                if len(parts[0][0]) > GRAMS // 2:
                    yield batch_of(*parts.pop())
    if parts:
        yield batch_of(*merged(parts))


def count_grams(texts: DataFrame, low: int, buckets: int) -> DataFrame:
    """How often each byte follows each context of DEPTH bytes: ``bucket, grams``, summed within parts of tasks only.

    The grams travel packed; a partition has all whose contexts end in the same ``low`` bytes.
    """
    return (map_batches(texts, "bucket int, grams binary", lambda batches: packed_grams(batches, low, buckets))
            .repartitionById(buckets, "bucket"))


def tested(grams: DataFrame, low: int, high: int, evidence: float) -> DataFrame:
    """Compare the contexts of ``low + 1`` to ``high`` bytes with their suffixes.

    Takes ``gram, count`` or packed grams; contexts that end in the same
    ``low`` bytes must be in one partition.  Returns the rows ``size, gram,
    count, total`` of the contexts that pass, one for each distinct gram, and
    the counts of all contexts of ``low`` bytes, which have no total.
    """
    packed = "grams" in grams.columns

    def run(batches):
        if packed:
            parts = [unpack_grams(value) for b in batches for value in b.column(1).to_pylist()]
        else:
            parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        grams, counts = merged(parts)

        def totals(grams, counts):
            """Number of each gram's context, and the sum of its counts."""
            own = np.append(0, np.cumsum(grams[1:] >> np.uint64(8) != grams[:-1] >> np.uint64(8)))
            return own, np.bincount(own, counts)[own]

        def batch_of(size, grams, counts, total):
            return pa.record_batch([pa.array(np.full(len(grams), size, np.int32)), pa.array(grams.view(np.int64)),
                                    pa.array(counts), total], names=["size", "gram", "count", "total"])

        for size in range(high, low, -1):
            shorter, parent = np.unique(grams & low_bytes(size), return_inverse=True)
            sums = np.bincount(parent, counts).astype(np.int64)
            own, total = totals(grams, counts)
            share = counts / total / (sums / totals(shorter, sums)[1])[parent]
            keep = (np.bincount(own, counts * np.log(share)) >= evidence)[own]
            yield batch_of(size, grams[keep], counts[keep], pa.array(total[keep].astype(np.int64)))
            grams, counts = shorter, sums
        yield batch_of(low, grams, counts, pa.nulls(len(grams), pa.int64()))

    return map_batches(grams, "size int, gram long, count long, total long", run)


def kept_contexts(texts: DataFrame, evidence: float = EVIDENCE) -> DataFrame:
    """What follows the contexts that predict better than their suffixes: ``size, gram, count, total``.

    A gram is a context of ``size`` bytes and the byte after it; ``total`` is
    how often its context occurs.  The empty context is always kept.
    """
    width = shuffle_width(texts.sparkSession, input_mb(texts), 8)
    grams, kept = count_grams(texts, 3, width), []
    for low, high, tasks in ((3, DEPTH, width), (1, 3, 16), (0, 1, 1)):
        if kept:
            suffix = F.shiftrightunsigned("gram", 8).bitwiseAND((1 << 8 * low) - 1)
            grams = grams.select("gram", "count").repartition(tasks, suffix)
        level = materialize(tested(grams, low, high, evidence), "contexts")
        kept.append(level.where("total IS NOT NULL"))
        grams = level.where("total IS NULL")
    root = grams.withColumn("total", F.lit(grams.agg(F.sum("count")).first()[0] or 0).cast("long"))
    return root.unionByName(kept[0]).unionByName(kept[1]).unionByName(kept[2])


class SuffixTree:
    """The kept contexts as states: what follows each, and where each next byte leads."""

    def __init__(self, kept: pd.DataFrame) -> None:
        grams = kept["gram"].to_numpy(np.int64).view(np.uint64)
        kept = kept.assign(context=(grams >> np.uint64(8)).astype(np.int64), next=(grams & np.uint64(255)).astype(np.int64))
        root = kept[kept["size"] == 0]
        used = np.unique(np.append(root["next"].to_numpy(np.int64), [END, SPACE]))
        self.symbol = np.zeros(256, np.int64)  # 0: any byte that was never met
        self.symbol[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        # A state for every part of a kept context, so that reading on never loses one.
        levels: list[np.ndarray] = [kept.loc[kept["size"] == n, "context"].unique().astype(np.int64)
                                    for n in range(DEPTH + 1)]
        levels[0] = np.zeros(1, np.int64)
        for n in range(DEPTH, 1, -1):
            levels[n - 1] = np.concatenate([levels[n - 1], levels[n] >> 8, levels[n] & ((1 << 8 * (n - 1)) - 1)])
            levels[n] = np.unique(levels[n])
        levels[1] = np.unique(levels[1])
        base = np.cumsum([0] + [len(x) for x in levels])
        at = lambda size, contexts: base[size] + np.searchsorted(levels[size], contexts)
        chance = np.empty((base[-1], width))
        self.leads = np.zeros((base[-1], width), np.int32)
        counts = np.full(256, 0.5)
        np.add.at(counts, root["next"].to_numpy(np.int64), root["count"].to_numpy(float))
        chance[0, 1:] = counts[used] / counts.sum()
        chance[0, 0] = 0.5 / counts.sum()
        for n in range(1, DEPTH + 1):
            if not len(levels[n]):
                break
            own = slice(base[n], base[n + 1])
            suffix = at(n - 1, levels[n] & ((1 << 8 * (n - 1)) - 1))
            rows = kept[kept["size"] == n]
            seen = np.zeros((len(levels[n]), width))
            seen[at(n, rows["context"].to_numpy(np.int64)) - base[n], self.symbol[rows["next"].to_numpy(np.int64)]] = rows["count"]
            total = seen.sum(axis=1, keepdims=True)
            chance[own] = np.where(total > 0, (seen + SMOOTHING * chance[suffix]) / (total + SMOOTHING), chance[suffix])
        for n in range(DEPTH + 1):  # follow the suffix, unless the longer context is a state
            if n and len(levels[n]):
                self.leads[base[n]:base[n + 1]] = self.leads[at(n - 1, levels[n] & ((1 << 8 * (n - 1)) - 1))]
            if n < DEPTH and len(levels[n + 1]):
                self.leads[at(n, levels[n + 1] >> 8), self.symbol[levels[n + 1] & 255]] = np.arange(base[n + 1], base[n + 2])
        self.scores = np.log10(chance).astype(np.float32)
        self.sizes = np.repeat(np.arange(DEPTH + 1), np.diff(base)).astype(np.int32)


def places(padded: np.ndarray, symbol: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """Where the score of every byte lies in the table of a suffix tree, found in many strides at once.

    Each stride first reads the DEPTH bytes before it, which is all that its
    first state depends on.
    """
    n = len(padded)
    strides = -(-n // STRIDE)
    symbols = np.zeros(DEPTH + strides * STRIDE, np.int64)
    symbols[DEPTH:DEPTH + n] = symbol[padded]
    width, leads = leads.shape[1], leads.ravel()
    state = np.zeros(strides, np.int64)
    out = np.empty((STRIDE, strides), np.int64)
    for step in range(STRIDE + DEPTH):
        place = state * width + symbols[step::STRIDE][:strides]
        if step >= DEPTH:
            out[step - DEPTH] = place
        state = leads[place]
    return out.T.ravel()[:n]


def frequency_level(total: str) -> Column:
    """How frequent a context is, in eighths of a doubling."""
    return F.floor(8 * F.log2(total))


def least_levels(kept: DataFrame, *limits: int) -> list[int]:
    """For each limit, the frequency level from which on there are at most that many contexts."""
    levels = (kept.where("size > 0").groupBy("size", F.shiftrightunsigned("gram", 8))
              .agg(F.first(frequency_level("total")).alias("level"))
              .groupBy("level").count().toArrow().to_pandas().sort_values("level", ascending=False))
    fitting = [levels["level"][levels["count"].cumsum() <= limit] for limit in limits]
    return [int(x.min()) if len(x) else 1 << 20 for x in fitting]


def context_keys(sizes: np.ndarray | np.uint64, contexts: np.ndarray) -> np.ndarray:
    """One number for a context and its size."""
    return contexts | sizes << np.uint64(56)


def marks(keys: np.ndarray) -> np.ndarray:
    """The bit that stands for each context among 1 << MARK_BITS."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


class ContextCounts:
    """What follows each of a set of contexts, found by hash.

    Of the contexts in ``elsewhere`` it only knows that they are kept.
    """

    def __init__(self, kept: pd.DataFrame, elsewhere: np.ndarray) -> None:
        grams = kept["gram"].to_numpy(np.int64).view(np.uint64)
        contexts = context_keys(kept["size"].to_numpy().astype(np.uint64), grams >> np.uint64(8))
        own, heads = np.unique(contexts, return_index=True)
        marked = np.zeros(1 << MARK_BITS, bool)
        marked[marks(own)] = marked[marks(elsewhere)] = True
        self.marked = np.packbits(marked)
        keys = np.concatenate([mix(own), self.next_keys(contexts, grams), mix(elsewhere)])
        counts = np.concatenate([kept["total"].to_numpy(np.int64)[heads], kept["count"].to_numpy(np.int64),
                                 np.full(len(elsewhere), -1)])
        order = np.argsort(keys)
        # Keys are spread evenly, so their leading bits tell where to look.
        self.keys, self.counts = np.append(keys[order], np.uint64((1 << 64) - 1)), np.append(counts[order], 0)
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        leading = np.arange(1 << 64 - int(self.shift), dtype=np.uint64)
        self.starts = np.searchsorted(keys[order], leading << self.shift).astype(np.int32)

    @staticmethod
    def next_keys(contexts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        return mix(mix(contexts) + (grams & np.uint64(255)) + np.uint64(1))

    def _of(self, keys: np.ndarray) -> np.ndarray:
        at = self.starts[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return np.where(self.keys[at] == keys, self.counts[at], 0)

    def may_have(self, contexts: np.ndarray) -> np.ndarray:
        """Whether each context has a mark; a few that are not kept share one."""
        mark = marks(contexts)
        return (self.marked[mark >> 3] << (mark & 7).astype(np.uint8) & 128).astype(bool)

    def totals(self, contexts: np.ndarray) -> np.ndarray:
        """How often each context occurs; 0 if it is not kept, and -1 if its counts are elsewhere."""
        return self._of(mix(contexts))

    def seen(self, contexts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """How often the last byte of each gram follows its context."""
        return self._of(self.next_keys(contexts, grams))


def read_on(grams: np.ndarray, scores: np.ndarray, sizes: np.ndarray, held: ContextCounts):
    """Go on from the tree's contexts, of ``sizes`` bytes, to the longer ones that a task holds.

    Updates scores and sizes.  Returns the places where a still longer context
    is kept elsewhere.
    """
    further = np.zeros(len(grams), bool)
    for start in range(0, len(grams), BLOCK):
        part = slice(start, start + BLOCK)
        own, score, known = grams[part], scores[part], sizes[part]
        for size in range(1, DEPTH + 1):
            keys = context_keys(np.uint64(size), own >> np.uint64(8) & low_bytes(size))
            at = np.flatnonzero(held.may_have(keys) & (known < size))
            total = held.totals(keys[at])
            further[start + at[total < 0]] = True
            at, total = at[total > 0], total[total > 0]
            seen = held.seen(keys[at], own[at])
            score[at] = np.log10((seen + SMOOTHING * 10 ** score[at]) / (total + SMOOTHING))
            known[at] = size
    return np.flatnonzero(further)


def longer_context_gains(scored: DataFrame, rare: DataFrame) -> DataFrame:
    """What the contexts that no task holds add to the score of each text: ``row, gain``.

    The gain depends on the gram alone, so each distinct one is looked up once.
    """
    reached = scored.select("row", F.explode("reached").alias("at")).select("row", "at.*")
    longer = (reached.groupBy("gram").agg(F.min("score").alias("score"), F.min("size").alias("size"))
              .withColumn("size", F.explode(F.sequence(F.col("size") + 1, F.lit(DEPTH))))
              .withColumn("context", F.shiftrightunsigned("gram", 8).bitwiseAND(F.expr("shiftleft(1L, 8 * size) - 1")))
              .join(rare, ["size", "context"]))
    seen = F.coalesce(F.element_at("next", F.col("gram").bitwiseAND(255).cast("int")), F.lit(0))
    chance = F.aggregate(
        F.array_sort(F.collect_list(F.struct("size", seen.alias("seen"), "total"))), F.pow(F.lit(10.0), F.first("score")),
        lambda chance, x: (x["seen"] + SMOOTHING * chance) / (x["total"] + SMOOTHING))
    gains = longer.groupBy("gram").agg((F.log10(chance) - F.first("score")).alias("gain"))
    return reached.join(gains, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))


def score_texts(docs: DataFrame, training: DataFrame, evidence: float = EVIDENCE, states: int = STATES,
                held: int = HELD) -> DataFrame:
    """Log10 probabilities of all texts under models learned from ``training``.

    Both take ``doc_id, text``; other columns are ignored.  Words are separated
    by white space and ASCII letters count in lower case; every text ends with
    one end token, and a null text has no other.  Returns one row per input
    row: ``doc_id``; ``n_tokens``; ``n_known``, those seen in training;
    ``train_tokens``; ``base_score`` from single-token counts with 0.1 added to
    each; and ``score`` from the suffix tree.  A context is kept for at least
    ``evidence`` nats.  ``states`` and ``held`` only set how many contexts each
    task holds in memory, as a tree and as counts, not the scores.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    training = training.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words = materialize(count_words(training), "word_counts")
    sums = words.where(F.col("count") > 0).agg(F.sum("count").alias("n"), F.count("*").alias("v")).first()
    n, v = int(sums["n"] or 0), int(sums["v"])
    frequent = words.where((F.col("count") >= FREQUENT * n) & (F.col("count") > 0)).toArrow().to_pandas().sort_values("word")
    kept = kept_contexts(training, evidence)
    level, (tree_level, held_level) = frequency_level("total"), least_levels(kept, states, states + held)
    tree = SuffixTree(kept.where((F.col("size") == 0) | (level >= tree_level)).toArrow().to_pandas())
    rare = materialize(
        kept.where((F.col("size") > 0) & (level < held_level)).groupBy("size", F.shiftrightunsigned("gram", 8).alias("context"))
        .agg(F.first("total").alias("total"),
             F.map_from_entries(F.collect_list(F.struct(F.col("gram").bitwiseAND(255).cast("int"), "count"))).alias("next")),
        "rare_contexts")
    elsewhere = rare.select(F.shiftleft(F.col("size").cast("long"), 56).bitwiseOR(F.col("context")).alias("key")).toArrow()
    counted = ContextCounts(kept.where((F.col("size") > 0) & (level < tree_level) & (level >= held_level)).toArrow().to_pandas(),
                            elsewhere.to_pandas()["key"].to_numpy(np.int64).view(np.uint64))
    model = spark.sparkContext.broadcast((
        (tree.symbol, tree.leads), tree.scores.ravel(), tree.sizes, counted,
        frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64)))
    floor = float(np.log10(n + 0.1 * (v + 1)))

    def lists(rows, size, values):
        """One list for each of ``size`` rows from values in the order of their rows."""
        ends = np.append(0, np.cumsum(np.bincount(rows, minlength=size))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), values)

    def run(batches):
        powers, done = Powers(SLICE), TaskContext.get().partitionId() << 40
        tree, scores, state_sizes, counted, common, counts = model.value
        width = tree[1].shape[1]
        for batch in batches:
            for row, data, offsets in slices(batch.column(1), SLICE):
                data, starts, ends, first = lower_words(data, offsets)
                hashes, size = word_hashes(data, starts, ends, powers), len(first) - 1
                padded, begin, stop = padded_rows(data, starts, ends, first)
                at = places(padded, *tree)
                # A byte's state is that of the bytes before it.
                own, sizes, grams = scores[at].astype(np.float64), state_sizes[at // width], gram_at_each_place(padded)
                sizes[(begin[:, None] - np.arange(1, DEPTH + 1)).ravel()] = DEPTH
                longer = read_on(grams, own, sizes, counted)
                sums = np.append(0, np.cumsum(own))
                # Contexts known elsewhere are asked for once a row.
                text, grams = np.searchsorted(stop, longer, side="right"), grams[longer]
                order = np.lexsort((grams, text))
                text, grams, longer = text[order], grams[order], longer[order]
                heads = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(text)])
                reached = pa.StructArray.from_arrays(
                    [pa.array(grams[heads].view(np.int64)), pa.array(np.diff(np.append(heads, len(text)))),
                     pa.array(own[longer[heads]]), pa.array(sizes[longer[heads]])],
                    names=["gram", "times", "score", "size"])
                rows = np.append(np.repeat(np.arange(size), np.diff(first)), np.arange(size))
                words = np.append(hashes, np.full(size, END_TOKEN))
                known = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                found = common[known] == words if len(common) else np.zeros(len(words), bool)
                base = np.bincount(rows[found], np.log10(counts[known[found]] + 0.1), size).astype(float)
                rare = np.argsort(rows[~found], kind="stable")
                yield pa.record_batch(
                    [pa.array(done + np.arange(size)), batch.column(0).slice(row, size), pa.array(np.diff(first) + 1),
                     pa.array(np.bincount(rows[found], minlength=size)), pa.array(base),
                     pa.array(sums[stop] - sums[begin]), lists(rows[~found], size, pa.array(words[~found][rare])),
                     lists(text[heads], size, reached)],
                    names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "reached"])
                done += size

    scored = materialize(map_batches(
        texts, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>, "
        "reached array<struct<gram: long, times: long, score: double, size: int>>", run), "scored_texts")
    rare_words = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
                  .join(words, "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
                  .groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                                      F.sum(F.col("times") * F.log10(F.col("count") + 0.1)).alias("rare_base")))
    return (scored.drop("rare", "reached").join(rare_words, "row", "left")
            .join(longer_context_gains(scored, rare), "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
                    (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from nine tenths of them."""
    docs = documents(spark, folder)
    return score_texts(docs, docs.where(fold(10) != 0)).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
