"""How much the vocabulary of each source differs from the other sources of its language.

Texts that occur many times are collapsed first: every distinct text of a
language is split into terms once, and its counts are added to each source as
often as the source has it.  Sources are then compared by the terms they have.
A term that neither of two sources has adds the same to every such pair, so
only their number is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.llm.frames import documents, map_batches
from emberflow.session import materialize

TERM = "[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+"  # ASCII letters and everything beyond ASCII
SCALE = 1_000_000_000
HELD = 300_000  # terms of all sources that a task counts before it passes them on
SUMMED = 1 << 20  # pairs of sources that a task adds up at a time


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once, with ``sources``: who has it, and how often."""
    text, row = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                       F.xxhash64(text).alias("high"), F.xxhash64(F.lit("low"), text).alias("low"),
                       row.alias("row"), text.alias("text"))
    key = ["lang", "high", "low"]
    copies = (rows.groupBy(*key, "source").agg(F.count("*").alias("n"), F.min("row").alias("row"))
              .groupBy(*key).agg(F.min("row").alias("row"), F.collect_list(F.struct("source", "n")).alias("sources")))
    # Equal rows that share a doc_id are still there several times after the join.
    return (rows.drop("source").join(copies, [*key, "row"]).dropDuplicates([*key, "row"])
            .select("lang", "text", "sources"))


def count_terms(texts: DataFrame) -> DataFrame:
    """Documents and occurrences of every term by ``lang, source``, as far as each task has seen them."""

    def run(batches):
        find = re.compile(TERM).findall
        docs, counts = defaultdict(Counter), defaultdict(Counter)

        def held():
            for group, own in counts.items():
                yield pa.record_batch(
                    [*(pa.array([name] * len(own), pa.string()) for name in group), pa.array(own.keys(), pa.string()),
                     pa.array([docs[group][term] for term in own], pa.int64()), pa.array(own.values(), pa.int64())],
                    names=["lang", "source", "term", "docs", "n"])
            docs.clear()
            counts.clear()

        for batch in batches:
            for lang, text, sources in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                terms = find(text.as_py().encode().lower().decode())
                own = None
                for source in sources:
                    group, times = (lang, source["source"]), source["n"]
                    if times == 1:
                        counts[group].update(terms)
                        docs[group].update(set(terms))
                    else:
                        own = own or Counter(terms)
                        counts[group].update({term: times * n for term, n in own.items()})
                        docs[group].update(dict.fromkeys(own, times))
                if sum(map(len, counts.values())) > HELD:
                    yield from held()
        yield from held()

    return map_batches(texts, "lang string, source string, term string, docs long, n long", run)


def kept_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language, with ``in_lang`` and the counts of each source.

    The tasks have added up their own counts, so one shuffle by term serves both sums.
    """
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("own"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1."""
    exact = [c.cast("decimal(20,0)") for c in (n + 2, total + 2 * terms)]
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * exact[0], exact[1]) + 1


def difference(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def shared_terms(terms: DataFrame) -> DataFrame:
    """What pairs of sources gain or lose by the terms that both have.

    Takes ``lang`` and, for each term, ``own``: place, share, and share of an
    absent term for every source that has it.  The differences are added up
    per pair within each task, so no row per term and pair is made.
    """

    def f(p, q):
        return (p - q) ** 2 // (p + q)

    def run(batches):
        for batch in batches:
            sources = batch.column(1).flatten()
            place, p, absent = (sources.field(i).to_numpy() for i in range(3))
            count = np.diff(batch.column(1).offsets.to_numpy())
            lang = batch.column(0).dictionary_encode()
            each = np.repeat(count, count)  # partners of each source of each term, itself included
            first = np.repeat(np.cumsum(count) - count, count)
            code = np.repeat(lang.indices.to_numpy(), count)
            ends = np.append(0, np.cumsum(each))
            start = 0
            while start < len(each):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SUMMED)) - 1)
                own = each[start:stop]
                a = np.repeat(np.arange(start, stop), own)
                b = np.arange(len(a)) - np.repeat(ends[start:stop] - ends[start], own) + first[a]
                value = f(p[a], p[b]) - f(p[a], absent[b]) - f(absent[a], p[b]) + f(absent[a], absent[b])
                order = np.lexsort((place[b], place[a], code[a]))
                a, b, value = a[order], b[order], value[order]
                pairs = np.column_stack([code[a], place[a], place[b]])
                new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(1)))
                yield pa.record_batch(
                    [lang.dictionary.take(pa.array(pairs[new, 0])), pa.array(pairs[new, 1]), pa.array(pairs[new, 2]),
                     pa.array(np.add.reduceat(value, new))], names=["lang", "place", "other", "value"])
                start = stop

    return (map_batches(terms, "lang string, place long, other long, value long", run)
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("both")))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare each source with the other sources of its language, and name the terms it has more of.

    Takes ``doc_id, text, lang, source``; other columns are ignored, and null
    stands for an empty value.  Terms are matches of ``TERM`` with ASCII
    letters in lower case; a language keeps those in at least ``min_docs`` of
    its documents.  ``share`` gives each kept term's share in a source, or in
    the whole language, and ``difference`` compares two shares.  Returns
    ``lang, source, part, item, value, rank``.  Rows of part ``pair`` have
    every other source and the sum of the differences over all kept terms;
    rows of part ``term`` have the ``top`` terms that the source has more of
    than its language.  Ranks go by value, ties by item.  Equal rows count as
    often as they occur; a source without terms is compared like any other.
    """
    kept = materialize(kept_terms(count_terms(distinct_texts(docs)), min_docs), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    counted = kept.select("lang", "term", "in_lang", F.explode("own").alias("own")).select("lang", "term", "in_lang", "own.*")
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = materialize(
        every.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
        .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "sources")
    shares = materialize(
        counted.join(groups, ["lang", "source"])
        .select("lang", "source", "place", "term", "absent", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")), "term_shares")

    both = shared_terms(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p", "absent")).alias("own"))
                        .select("lang", "own"))
    # What the terms of one source add if the other had none of them: equal shares are worked out once.
    others = groups.select("lang", F.col("place").alias("other"), F.col("absent").alias("other_absent"),
                           F.col("source").alias("item"))
    alone = (shares.groupBy("lang", "place", "absent", "p").agg(F.count("*").alias("times")).join(others, "lang")
             .groupBy("lang", "place", "other").agg(F.sum(F.col("times") * (
                 difference(F.col("p"), F.col("other_absent"))
                 - difference(F.col("absent"), F.col("other_absent")))).alias("alone")))
    back = alone.select("lang", F.col("place").alias("other"), F.col("other").alias("place"), F.col("alone").alias("back"))
    pair = ["lang", "place", "other"]
    zero = lambda name: F.coalesce(name, F.lit(0))
    pairs = (groups.select("lang", "source", "place", "absent", "terms").join(others, "lang")
             .where(F.col("place") != F.col("other"))
             .join(both, pair, "left").join(alone, pair, "left").join(back, pair, "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (zero("both") + zero("alone") + zero("back")
                      + F.coalesce(F.col("terms") * difference(F.col("absent"), F.col("other_absent")), F.lit(0))).alias("value")))
    terms = shares.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        difference(F.col("p"), F.col("q")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).union(terms.withColumn("rank", ranked).where(F.col("rank") <= top))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between all sources of the documents, language by language."""
    return source_divergence(documents(spark, folder))
