import numpy as np

from emberflow.llm.fingerprints import compare_versions, differences


def test_differences_are_recovered_at_any_size():
    draw = np.random.default_rng(3)
    shared, own, other = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (5000, 700, 3))
    left = np.zeros(5700, np.int64), np.concatenate([shared, own])
    right = np.zeros(5003, np.int64), np.concatenate([shared, other])
    assert [int(x[0]) for x in differences(left, right, 1)] == [700, 3]


def test_edits_and_order(docs, odd_texts):
    story = "\n".join(" ".join(f"word{i * j % 91}" for j in range(30)) for i in range(1, 20))
    texts = odd_texts + [story, story, story.replace("word5", "other"), "é" * 10]
    ids = [3 * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in compare_versions(docs(texts, ids)).collect()}
    assert len(rows) == len(texts)
    prints = {}
    for at, doc in enumerate(ids):
        text, after = texts[at] or "", texts[at - 1] or ""
        third = len(text) // 3
        assert rows[doc].n_chars == len(text)
        assert rows[doc].edited == text[:len(text) - third] + after[:third]
        assert prints.setdefault(text, rows[doc].fingerprint) == rows[doc].fingerprint
        assert prints.setdefault(rows[doc].edited, rows[doc].edited_fingerprint) == rows[doc].edited_fingerprint
        assert 0 <= rows[doc].near_edited <= 1 and 0 <= rows[doc].near_next <= 1
    assert len(set(prints.values())) == len(prints)
    last = len(odd_texts) + 1
    assert rows[3 * last].near_next == 1 > rows[3 * (last + 1)].near_next > 0.3


def test_empty_table_single_row_and_missing_id(docs):
    assert compare_versions(docs([])).collect() == []
    assert compare_versions(docs(["abcdef"])).first().edited == "abcdab"
    rows = compare_versions(docs(["abcdef", "uvwxyz"], [None, 4])).collect()
    assert {r.doc_id: r.edited for r in rows} == {4: "uvwxab", None: "abcduv"}
