import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quotewise.llm import components, line_dedup, simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("limit", [simhash.ANCHOR_LIMIT, 2])
def test_links_connect_what_all_pairs_would(spark, monkeypatch, limit):
    """Fingerprints around a few centres, so that anchors are crowded; a low limit splits them into midpoints."""
    monkeypatch.setattr(simhash, "ANCHOR_LIMIT", limit)
    pick = random.Random(3)
    values = {0}
    for _ in range(6):
        centre = pick.getrandbits(64)
        for _ in range(60):
            flipped = centre
            for bit in pick.sample(range(64), pick.randint(0, 7)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = components.components(spark, simhash.near_links(spark, fps)).collect()
    array = np.array(signed).view(np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(array[:, None] ^ array) <= 4, 1))
    expected = groups_of(signed, [(signed[a], signed[b]) for a, b in near])
    assert {n: n for n in signed} | {r.node: r.root for r in found} == expected


def test_code_tables_are_small():
    assert len(pickle.dumps(simhash.code_tables(2))) < 1 << 20  # every Python worker holds them


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (100, 101), (101, 100)], "u long, v long")
    roots = {r.node: r.root for r in components.components(spark, links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100}


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(spark, odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == 8
    assert all(r.fp % 2**64 == slow_fingerprint(texts[r.doc_id]) for r in rows)
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, None: None}
    kept = simhash.without_near_duplicates(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert simhash.near_duplicates(spark, no_docs).count() == 0


def test_shared_lines_are_dropped(spark, odd_docs, no_docs):
    texts = [r.text for r in odd_docs.collect()]
    holders = Counter(k for t in texts for k in set(line_dedup.line_keys(t)) if k)
    expected = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x, k in zip(lines, line_dedup.line_keys(text), strict=True) if holders[k] < 4]
        expected.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_shared_lines(spark, odd_docs, min_documents=4).collect()
    assert sorted((r.n_lines, r.n_dropped, r.text) for r in found) == sorted(expected)
    assert sum(r.n_dropped for r in found) == 4
    assert line_dedup.drop_shared_lines(spark, no_docs).count() == 0


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, f"shared\nown {i}\nShared ") for i in (3, 1, 2)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(spark, docs, 2, keep_first=True).collect()}
    assert found == {1: "shared\nown 1", 2: "own 2", 3: "own 3"}


def test_merged_filters_know_keys_met_in_two_parts():
    parts = [line_dedup.SeenTwice(16) for _ in range(3)]
    keys = [[b"a", b"b"], [b"b", b"c"], [b"c", b"d"]]
    for part, own in zip(parts, keys, strict=True):
        part.add(own)
    twice = line_dedup.merge(np.stack([p.once for p in parts]), np.stack([p.twice for p in parts]))[1]
    at = line_dedup.probes([b"a", b"b", b"c", b"d"], 16)
    assert ((twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0).tolist() == [False, True, True, False]


def test_other_columns_stay(spark, odd_docs):
    """Columns named like those that the operators use inside keep their values."""
    names = ["lost", "row_key", "kept_id"]
    docs = odd_docs.withColumns({c: F.lit(c) for c in names})
    for found in (line_dedup.drop_shared_lines(spark, docs, 2), simhash.without_near_duplicates(spark, docs)):
        assert {tuple(r) for r in found.select(names).collect()} == {tuple(names)}
