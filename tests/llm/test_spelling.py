import random
import re
from collections import Counter

import pytest

from emberflow.llm.spelling import near_words, spelling_variants
from emberflow.session import materialize

LOWER = {i: i + 32 for i in range(65, 91)}


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[same + 1:] == b[same + (len(a) == len(b)):]


def brute_force(texts, min_length=5, min_count=3, times=2):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def order(rows):
    return sorted(rows, key=lambda r: r[0])


def test_matches_brute_force(docs, odd_texts):
    draw = random.Random(4)
    letters = "abÀé"
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(4, 10))) for _ in range(500)]
    texts = odd_texts + [" ".join(draw.choices(words, range(1, 501), k=400)) for _ in range(20)]
    got = [tuple(r) for r in spelling_variants(docs(texts)).collect()]
    assert len(got) > 300 and sum(r[1] is not None for r in got) > 20
    assert order(got) == order(brute_force(texts))


def test_chain_of_forms_ties_and_edits_at_the_ends(docs):
    # Made-up misspellings, each twice as frequent as the one before.
    chain = ["alphabet", "alphabat", "alphabats", "alphabits", "xalphabits", "xalphabitz"]
    text = " ".join(f"{word} " * (3 << i) for i, word in enumerate(chain))
    texts = [text, "middle " * 3 + "fiddle " * 6 + "riddle " * 6, "lphabets! ALPHABETS, alphabets " * 3]
    got = {r.word: r for r in spelling_variants(docs(texts)).collect()}
    assert [tuple(r) for r in order(got.values())] == order(brute_force(texts))
    assert got["alphabet"].root == "xalphabitz" and got["middle"].form == "fiddle"


def test_empty_tables_and_short_words(docs):
    assert spelling_variants(docs([])).collect() == []
    assert spelling_variants(docs([None, "", "tiny word tiny tiny"])).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(docs([]), min_length=3)


def test_chunks_of_words_are_not_collected_on_the_driver(spark):
    words = materialize(spark.createDataFrame([("usual", 9), ("usuel", 3)], "word string, n long"), "words")
    near = near_words(words)
    assert near.count() == 1
    assert "Broadcast" not in near._jdf.queryExecution().sparkPlan().toString()
