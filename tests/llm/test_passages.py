import random
import re
from collections import Counter

import pytest

from emberflow.llm.byte_repeats import drop_repeated_bytes, match_bytes
from emberflow.llm.frames import packed_texts
from emberflow.llm.passages import SuffixAutomaton, drop_repeated_passages, match_words
from emberflow.llm.repeats import Unit, repeated_spans


def repeats(sequences, window):
    """Which items lie in a window that also starts in an earlier sequence."""
    seen, out = set(), []
    for items in sequences:
        windows = [items[i:i + window] for i in range(len(items) - window + 1)]
        hit = [False] * len(items)
        for at, one in enumerate(windows):
            if one in seen:
                hit[at:at + window] = [True] * window
        seen.update(windows)
        out.append(hit)
    return out


@pytest.fixture
def texts(odd_texts):
    draw = random.Random(8)
    words = lambda n: [draw.choice(["né", "ka", "to", "mi", "ro"]) + draw.choice("xyz") for _ in range(n)]
    shared, story = words(70), words(300)
    made = [words(100) + shared[:n] + words(30) for n in (70, 50, 49, 51, 60, 20)]
    for at in (0, 40, 45, 51, 130, 299):
        changed = list(story)
        changed[at] = "changed"
        made += [changed, list(story)]
    made += [["again"] * n for n in (49, 50, 120, 51, 200)] + [["a", "b"] * 80, ["b", "a"] * 60, words(40) + ["a", "b"] * 70]
    return odd_texts + [" ".join(m) for m in made] + ["x" * 5000, "x" * 50, "x" * 49, "y" + "x" * 60]


def test_automaton_gives_longest_matches():
    automaton = SuffixAutomaton()
    for text in ("abcbc", "bca", "ccab"):
        automaton.add(list(text))
    known = ["abcbc", "bca", "ccab"]
    for text in ("abcabcbcca", "zzcab", "bcbcbc"):
        expected = [max(n for n in range(end + 1) if any(text[end - n:end] in k for k in known))
                    for end in range(1, len(text) + 1)]
        assert automaton.match(list(text)).tolist() == expected


def test_words_match_brute_force(docs, texts):
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    expected = [(doc, len(own), sum(hit), " ".join(w for w, h in zip(own, hit) if not h))
                for doc, (own, hit) in enumerate(zip(words, repeats(words, 50)))]
    assert sorted(tuple(r) for r in drop_repeated_passages(docs(texts)).collect()) == expected


def test_bytes_match_brute_force(docs, texts):
    raw = [(text or "").encode() for text in texts]
    expected = []
    for doc, (own, hit) in enumerate(zip(raw, repeats(raw, 50))):
        runs = sum(h and not before for h, before in zip(hit, [False, *hit]))
        expected.append((doc, len(own), sum(hit), runs, bytes(b for b, h in zip(own, hit) if not h)))
    rows = [(*r[:4], bytes(r.kept)) for r in drop_repeated_bytes(docs(texts)).collect()]
    assert sorted(rows) == expected


@pytest.mark.parametrize("unit, match", [(Unit(True, 50, 14), match_words), (Unit(False, 50, 20), match_bytes)])
def test_passage_in_very_many_texts_is_split(docs, unit, match):
    draw = random.Random(5)
    items = lambda n: [draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)]
    shared = items(70)
    rows = [items(45) + shared[:draw.choice([49, 55, 70])] + items(45) for _ in range(2500)]

    def bounded(texts, ids, counts, groups, window):
        if max(Counter(groups.tolist()).values()) > 2000:
            raise MemoryError("one task holds the whole group")
        return match(texts, ids, counts, groups, window)

    texts = docs([(" " if unit.words else "").join(r) for r in rows]).select("doc_id", "text")
    found = {r.doc_id: r.spans for r in repeated_spans(texts, packed_texts(texts), unit, bounded).collect()}
    for doc, hit in enumerate(repeats([tuple(r) for r in rows], 50)):
        own = [False] * len(hit)
        for begin, end in found.get(doc, []):
            own[begin:end] = [True] * (end - begin)
        assert own == hit


def test_long_windows_match_brute_force(docs):
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(1000)}" for _ in range(n)]
    shared = words(900)
    rows = [tuple(words(draw.randrange(400)) + shared[at:] + words(200)) for at in (0, 10, 150, 299, 301, 0)]
    found = {r.doc_id: r.n_removed for r in drop_repeated_passages(docs([" ".join(r) for r in rows]), window=600).collect()}
    assert found == {doc: sum(hit) for doc, hit in enumerate(repeats(rows, 600))}


def test_empty_table_and_missing_id(docs):
    assert drop_repeated_passages(docs([])).collect() == []
    assert drop_repeated_bytes(docs([])).collect() == []
    text = " ".join(f"w{i}" for i in range(60))
    rows = drop_repeated_passages(docs([text] * 3, [None, 5, 3])).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, 5: 60, 3: 0}
