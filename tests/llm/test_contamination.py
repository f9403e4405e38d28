import re

from emberflow.llm.contamination import find_contamination


def brute_force(texts, items, size=13):
    lower = {i: i + 32 for i in range(65, 91)}
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    for doc, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in enumerate(items):
            asked = words(passage)
            n = min(size, len(asked))
            windows = {tuple(asked[i:i + n]) for i in range(len(asked) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        yield doc, len(own), len(hit), sorted(found)


def test_matches_brute_force(spark, docs, odd_texts):
    passage = " ".join(f"w{i % 17}x{i}" for i in range(40))
    items = [passage, passage, "rare", "two words", "", None, "a a a a a a a a a a a a a a a", "Émile said: no"]
    texts = odd_texts + [
        passage, "before " + passage.upper() + ", after", " ".join(passage.split()[5:17]), " ".join(passage.split()[5:18]),
        "a " * 14, "a " * 12, "Rare; two\nwords two words", "émile émile Said no", "Émile said No", passage + " gap " + passage,
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [tuple(r) for r in find_contamination(docs(texts), benchmark).collect()]
    assert sorted(rows) == sorted(brute_force(texts, items))


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs([]), nothing).collect() == []
    assert [tuple(r) for r in find_contamination(docs(["some text"]), nothing).collect()] == [(0, 2, 0, [])]
