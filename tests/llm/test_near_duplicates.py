import random
from itertools import combinations

import numpy as np
import xxhash

from starkit.llm.near_duplicates import (
    BKTree,
    fingerprint_links,
    group_near_duplicates,
    keep_one_of_each_group,
    simhash,
)


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    out = {}
    for n in nodes:
        out.setdefault(find(n), set()).add(n)
    return {frozenset(g) for g in out.values()}


def test_simhash_of_a_single_run_is_its_hash():
    assert simhash("Two WORDS") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_tree_finds_all_neighbours():
    rng = np.random.default_rng(5)
    points = np.unique(rng.integers(0, 2**12, 300, dtype=np.uint64))
    for radius in (0, 2, 3):
        found = {(int(points[m]), int(points[q])) for m, near in BKTree(points).near(points, radius) for q in near}
        assert found == {(int(a), int(b)) for a in points for b in points if (int(a) ^ int(b)).bit_count() <= radius}


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(7)
    points = set()
    for _ in range(12):
        centre = rng.getrandbits(64) - 2**63
        points |= {centre} | {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
                              for _ in range(12)}
    near = [(a, b) for a, b in combinations(sorted(points), 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    for tree_size in (8192, 4):
        links = fingerprint_links(spark.createDataFrame([(p,) for p in points], "fp long"), 3, tree_size)
        assert groups(points, [tuple(r) for r in links.collect()]) == groups(points, near)


def test_groups_and_survivors(odd_docs, no_docs):
    found = group_near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    empty = [r for r in found if r.fp == 0]
    assert {r.id for r in empty} == {None, 1, 2, 3} and {r.component for r in empty} == {None}
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 4, 5, 6, 7}
    assert keep_one_of_each_group(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up copies whose smallest id is repeated or null, and a near copy of a text under the same id.
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(1, text, 0), (1, text, 1), (2, text, 2), (None, "other words here", 3), (None, "other words here", 4), (9, "other words here", 5),
            (1, "a third text", 6), (7, text + " more", 7)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _row int").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "other words here"), (1, "a third text"), (1, text)]
