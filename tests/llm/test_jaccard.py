import random

from emberflow.llm.components import connected_components
from emberflow.llm.jaccard import similar_groups

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, words):
    own = (text or "").translate(LOWER).split()
    return {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def brute_force(texts, words, percent):
    sets = [shingles(text, words) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and 100 * len(one & other) >= percent * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    return [(doc, len(own), root[doc]) for doc, own in enumerate(sets)]


def test_matches_brute_force(docs):
    draw = random.Random(5)
    base = [f"w{draw.randrange(40)}" for _ in range(120)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two", "a b c", "a b c a b c a b c"]
    for change in (0, 1, 1, 2, 3, 4, 6, 8, 12, 20, 40):
        words = list(base)
        for at in draw.sample(range(len(words)), change):
            words[at] = f"new{draw.randrange(1000)}"
        texts += [" ".join(words), " ".join(words[change:])]
    for words, percent in ((3, 90), (5, 80), (1, 50)):
        rows = similar_groups(docs(texts), words, percent).collect()
        assert sorted(tuple(r) for r in rows) == brute_force(texts, words, percent)


def test_large_group_of_near_copies_is_one_component(docs):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i] + [f"x{i}"] + words[i + 1:]) for i in range(200)]
    assert {r.component_id for r in similar_groups(docs(texts)).collect()} == {0}


def test_empty_table_and_missing_id(docs):
    assert similar_groups(docs([])).collect() == []
    rows = similar_groups(docs(["same text"] * 3, [None, 7, 4])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {None: None, 7: 4, 4: 4}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (50, 60)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {
        *((i, 0) for i in range(1, 41)), (60, 50)}
