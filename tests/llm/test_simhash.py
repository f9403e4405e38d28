import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from emberflow.llm.simhash import Anchors, close_pairs, simhash_groups, split_crowded, stars, at_anchors

LOWER = {i: i + 32 for i in range(65, 91)}


def brute_fingerprint(text, words=4):
    own = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in (text or "")).translate(LOWER).split(" ") if w]
    if not own:
        return 0
    hashes = [xxhash.xxh64(" ".join(own[i:i + words]), seed=42).intdigest() for i in range(max(1, len(own) - words + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_roots(values, most=4):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= most:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return [find(i) for i in range(len(values))]


def test_matches_brute_force(docs, odd_texts):
    draw = random.Random(3)
    base = [f"w{draw.randrange(400)}" for _ in range(600)]
    texts = odd_texts + odd_texts[:4]
    for change in (0, 0, 1, 1, 2, 3, 5, 9, 20, 80):
        words = list(base)
        for at in draw.sample(range(len(words)), change):
            words[at] = f"New{draw.randrange(1000)}"
        texts.append(" \n".join(words))
    values = [brute_fingerprint(text) for text in texts]
    want = [(i, f"{v:016x}", root) for i, (v, root) in enumerate(zip(values, brute_roots(values)))]
    assert sorted(tuple(r) for r in simhash_groups(docs(texts)).collect()) == want


def test_anchors_cover_all_values_and_close_ones_share_one():
    anchors = Anchors()
    values = np.random.default_rng(1).integers(0, 1 << 23, 300)
    rows, words = anchors.near(values)
    assert (np.bitwise_count(values[rows] ^ words) <= 4).all()
    nearest = {row: word for row, word in zip(rows.tolist(), words.tolist())
               if (int(values[row]) ^ word).bit_count() <= 3}
    assert len(nearest) == len(values)
    for bit in range(23):
        rows, words = anchors.near(values ^ (1 << bit))
        near = set(zip(rows.tolist(), words.tolist()))
        assert all(item in near for item in nearest.items())


@pytest.mark.parametrize("crowded", [3, 1000])
def test_every_link_is_found_with_and_without_splitting(spark, crowded):
    draw = random.Random(9)
    values = []
    for _ in range(25):
        value = draw.getrandbits(64)
        values.append(value)
        for _ in range(6):  # a chain whose ends may be far apart
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.choice((1, 3, 4, 5))))
            values.append(value)
    values = sorted(set(values), key=lambda v: v - (1 << 64) * (v >> 63))
    signed = [v - (1 << 64) * (v >> 63) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "value long").repartition(5)
    found = close_pairs(split_crowded(at_anchors(frame), crowded), 4).collect()
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in found:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    want = brute_roots(values)
    assert [find(v) for v in signed] == [signed[i] for i in want]


def test_near_copies_join_up_in_one_star():
    values = np.array([1 << i for i in range(60)], np.uint64)
    assert [(int(root), len(members)) for root, members in stars(values, 2)] == [(1, 59)]
    assert list(stars(values, 1)) == []


def test_missing_ids_and_empty_table(docs):
    rows = simhash_groups(docs(["one text", "one text", "other words here", "one text"], [None, 7, 7, 4])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, None), (4, 4), (7, 4), (7, 7)]
    assert simhash_groups(docs([])).collect() == []
    with pytest.raises(ValueError):
        simhash_groups(docs([]), most=5)
