"""Vector codes, duplicate vectors and shared prefixes against brute force; all rows are made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import vector_duplicates
from marketlens.llm.prefix_trie import extents, prefix_trie, sparse_table
from marketlens.llm.vector_codes import ENTRIES, PARTS, vector_codes
from marketlens.llm.vector_duplicates import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<double>, label int"


def odd_vectors(size):
    bad = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    return [(100_000 + i, v, None) for i, v in enumerate(bad)]


def coded_by_hand(rows):
    kept = sorted((i, [math.floor(256 * c) for c in v], label) for i, v, label in rows)
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), PARTS, -1)
    books = x[:ENTRIES].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        entry = distance.argmin(axis=2)
        for part in range(PARTS if not last else 0):
            for k in set(entry[:, part]):
                mine = x[entry[:, part] == k, part]
                books[part, k] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    errors, groups = distance.min(axis=2).sum(axis=1), Counter()
    for (_, _, label), error in zip(kept, errors):
        groups[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {i: (bytes(e.tolist()).hex(), d, groups[label], digest) for (i, _, label), e, d in zip(kept, entry, errors)}


@pytest.mark.parametrize("count, scale", [(1, 1), (40, 1), (1500, 1), (300, 1000)])
def test_codes_equal_a_search_of_all_entries(spark, count, scale):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(8, 32))[rng.integers(0, 8, count)] + rng.normal(size=(count, 32)) / 4) * scale
    x[count // 2 :: 7] = x[0]  # many equal vectors
    rows = [(int(i), v.tolist(), None if i % 5 == 0 else int(i % 3)) for i, v in zip(rng.permutation(count), x)]
    frame = spark.createDataFrame(rows + odd_vectors(32), VECTORS).selectExpr("*", "'x' AS id", "1 AS code", "2 AS error")
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes(frame).collect()}
    assert found == coded_by_hand(rows)
    assert vector_codes(frame.where("vec_id >= 100000")).count() == 0


def test_vectors_that_cannot_be_coded_exactly_are_refused(spark):
    for vector in ([1.0] * 30, [1e12] * 32):
        with pytest.raises(ValueError):
            vector_codes(spark.createDataFrame([(1, vector, 1)], VECTORS)).collect()


def clusters(count, size, seed):
    """Vectors around few centres at distances that put many pairs near the threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 12, size))
    x = centres[rng.integers(0, len(centres), count)] + rng.normal(size=(count, size)) * rng.uniform(0.02, 0.35, (count, 1))
    return x * rng.uniform(0.5, 3, (count, 1))


@pytest.mark.parametrize("cell, block", [(50, 3000), (1500, 200)])
def test_duplicate_vectors_equal_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    x = clusters(2000, 24, seed=4)
    x[100:500] = x[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(9000, [0.0] * 24, 0)] + odd_vectors(24)
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' AS id", "1 AS links", "2 AS copies")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame, cell=cell).collect()}
    assert len(found) == len(rows)
    for i in [9000, *(r[0] for r in odd_vectors(24))]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while True:
        low = np.array([min(label[i], label[linked[i]].min(initial=label[i])) for i in range(len(x))])
        if (low == label).all():
            break
        label = low
    mine = np.array([found[i].n_links for i in range(len(x))])
    assert (mine <= linked.sum(axis=1)).all() and mine.sum() >= 0.99 * linked.sum()
    agree = np.mean([found[i].component_id == label[i] for i in range(len(x))])
    assert agree >= 0.99
    assert all(found[i].kept == (found[i].component_id == i) for i in range(len(x)))


def test_no_vectors_no_duplicates(spark):
    frame = spark.createDataFrame(odd_vectors(8), VECTORS)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
    assert {r.kept for r in near_duplicate_vectors(frame).collect()} == {True}


def test_extents_equal_a_walk():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 64, 65):
        lcp = rng.integers(0, 5, n)
        row, depth = np.repeat(np.arange(n + 1), 6), np.tile(np.arange(6), n + 1)
        first, last = extents(sparse_table(lcp), row, depth)
        for r, d, f, e in zip(row, depth, first, last):
            low, high = r, r
            while low > 0 and lcp[low - 1] >= d:
                low -= 1
            while high < n and lcp[high] >= d:
                high += 1
            assert (f, e) == (low, high)


def nodes_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        mine = members[prefix]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = (len(mine) - 1) * words + sum(saved[c] for c in children[prefix])
        ends = ",".join(str(c) for c in sorted(mine) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(mine), len(prefix), parent, len(mine), len(children[prefix]), leaves[prefix], saved[prefix], digest))
    return out


def test_prefixes_equal_all_prefixes(spark):
    rng = np.random.default_rng(6)
    says = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("user", "é x  y\n")]
    conversations = {int(c): [says[k] for k in rng.integers(0, len(says), rng.integers(0, 5))] for c in rng.permutation(400)}
    conversations |= {c: [says[0]] * 3 for c in range(5000, 5400)}  # a large group of equal conversations
    conversations[7000] = [says[k] for k in rng.integers(0, len(says), 600)]
    conversations[7001] = conversations[7000][:500]
    rows = [(c, t, r or None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, r, x) for c, t, r, x in rows] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "conv_id long, turn int, role string, text string")
    turns = turns.selectExpr("*", "'x' AS depth", "'x' AS node", "'x' AS turns")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, ids).collect()
    assert {tuple(r) for r in found} == nodes_by_hand(conversations)
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == nodes_by_hand({c: t for c, t in conversations.items() if t})
    only_ids = prefix_trie(turns.limit(0), ids).collect()
    assert [(r.depth, r.n_convs, r.n_leaves) for r in only_ids] == [(0, len(conversations), 1)]
    assert prefix_trie(turns.limit(0)).count() == 0
