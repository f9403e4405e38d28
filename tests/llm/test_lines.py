from collections import defaultdict

from emberflow.llm.lines import LineRuns, drop_repeated_lines

LONG = "a line that is long enough to be judged as a repeat"


def brute_force(texts, min_chars=40, min_docs=5):
    lower = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs
                                               and doc != max(holders[key(line)]))]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_matches_brute_force(docs, odd_texts):
    texts = odd_texts + [f"only here {i}\n{LONG}\n  {LONG.upper()}\t\nshort" for i in range(5)]
    texts += [f"{'é' * 39}\n{LONG} twice\n{LONG} twice"] * 4 + ["\n".join([LONG] * 300)]
    rows = drop_repeated_lines(docs(texts)).collect()
    assert sorted(tuple(r) for r in rows) == sorted(brute_force(texts))


def test_rows_without_id_and_empty_table(docs):
    rows = drop_repeated_lines(docs([LONG] * 6, [None, 1, 2, 3, 4, 5])).collect()
    assert {r.doc_id: r.n_dropped for r in rows} == {None: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 0}
    assert drop_repeated_lines(docs([])).collect() == []


def test_runs_merge_by_level_and_know_earlier_lines(spark):
    runs = LineRuns(spark, fanout=2)
    for doc in range(5):
        runs.add(spark.createDataFrame([(doc, 1, 1), (doc, doc, 2)], "doc_id long, high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.high, r.low): (r.n_docs, r.last_doc) for r in runs.totals().collect()} == {
        (1, 1): (5, 4), **{(d, 2): (1, d) for d in range(5)}}
    batch = spark.createDataFrame([(9, 1, 1), (9, 7, 7)], "doc_id long, high long, low long")
    assert [r.high for r in runs.add(batch).collect()] == [7]


def test_lines_repeated_across_batches_stay_in_the_last_document(docs):
    texts = [f"{LONG} {i % 7}\n{LONG} {i % 40}\n{LONG} of {i} alone" for i in range(160)]
    for batches in (1, 3, 9):
        rows = drop_repeated_lines(docs(texts), min_docs=4, batches=batches).collect()
        assert sorted(tuple(r) for r in rows) == sorted(brute_force(texts, min_docs=4))
