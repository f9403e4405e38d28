import random
import re
from collections import Counter, defaultdict

import pytest

from emberflow.llm.divergence import source_divergence

LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def brute_force(rows, min_docs=10, top=10):
    """Every source's dense vector of shares, compared with every other."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {lang for lang, _ in counts}:
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=lambda t: t.encode())
        whole = sum((own for (other, _), own in counts.items() if other == lang), Counter())

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {source: shares(n) for (other, source), n in counts.items() if other == lang}
        every = shares(whole)
        for source, p in own.items():
            pairs = [(sum(f(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(f(p[t], every[t]), t) for t in kept if counts[lang, source][t] and p[t] > every[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found[:most], 1):
                    yield lang, source, part, item, value, rank


@pytest.mark.parametrize("min_docs", [2, 10])
def test_matches_brute_force(spark, odd_texts, min_docs):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcÀéø漢") for _ in range(draw.randrange(1, 5))) for _ in range(120)]
    rows = []
    for i in range(300):
        source = f"s{draw.randrange(5)}"
        words = draw.choices(vocabulary, range(120, 0, -1), k=draw.randrange(30))
        rows.append((i, draw.choice(" .1").join(words), draw.choice(["en", "de", None]), source, "x", 1))
    rows += [(None, "Copied ABC text", "en", f"s{i % 3}", "x", 1) for i in range(30)] + rows[:20] + rows[:5]
    rows += [(500 + i, text, "en", None, None, None) for i, text in enumerate(odd_texts)]
    rows += [(600, None, "en", "silent", "x", 1), (601, "one", "xx", "a", "x", 1), (602, "two", "xx", "b", "x", 1)]
    got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs).collect()]
    assert sorted(got) == sorted(brute_force(rows, min_docs))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_counts_beyond_a_long(spark):
    from pyspark.sql import functions as F

    from emberflow.llm.divergence import share

    n, total, terms = 9 * 10**15, 10**16, 10**6
    row = spark.range(1).select(share(F.lit(n), F.lit(total), F.lit(terms)).alias("p")).first()
    assert row.p == 1 + 10**9 * (n + 2) // (total + 2 * terms)
