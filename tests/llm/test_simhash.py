"""Fingerprints and groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from odd_texts import documents, odd_texts

from roadlens.llm import simhash


def fingerprint(text, shingle=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reached(values, max_bits=2):
    """The smallest index that each value is connected with."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= max_bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def flipped(value, bits):
    for b in bits:
        value ^= 1 << b
    return value


@pytest.fixture(scope="module")
def values():
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    near = [flipped(draw.choice(seeds), draw.sample(range(64), draw.randint(1, 5))) for _ in range(150)]
    chain = [flipped(seeds[0], range(k)) for k in range(0, 30, 2)]
    return sorted({*seeds, *near, *chain})


def test_fingerprints_and_groups_of_texts(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 6000]
    rows = {r.doc_id: r for r in simhash.groups(documents(spark, texts)).collect()}
    values = [fingerprint(t) for t in texts]
    assert {i: r.fingerprint % 2**64 for i, r in rows.items() if i is not None} == {i: v for i, v in enumerate(values) if i != 5}
    root = reached(values)
    named = [min(j for j in range(len(texts)) if root[j] == r and j != 5) if any(root[j] == r and j != 5 for j in range(len(texts))) else None for r in root]
    assert {i: r.component_id for i, r in rows.items()} == {None if i == 5 else i: n for i, n in enumerate(named)}


@pytest.mark.parametrize("crowded", [1_000, 2])
def test_links_lose_no_connection(spark, values, crowded):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowded=crowded)
    root = {r.node: r.root for r in simhash.components(found).collect()}
    want = reached(values)
    groups = {}
    for v, r in zip(signed, want):
        groups.setdefault(r, set()).add(root.get(v, v))
    assert all(len(x) == 1 for x in groups.values())
    assert len({next(iter(x)) for x in groups.values()}) == len(groups)


def test_pairs_in_small_steps(values, monkeypatch):
    keys = np.array(values, np.uint64)
    want = {(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= 3}
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 16)
    got = [p for a, b in simhash.close_pairs(keys, 0, 3) for p in zip(a.tolist(), b.tolist())]
    assert len(got) == len(set(got)) and set(got) == want


def test_one_document_of_each_group_stays(spark):
    rows = documents(spark, ["a b c d e f g", "A b c  d e f g", None, "", "other words stand here", "x"])
    kept = simhash.first_of_each_group(rows)
    assert kept.schema == rows.schema
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4, None}


def test_one_document_stays_where_ids_repeat_or_are_missing(spark):
    one, two, three = "a b c d e f g", "other words stand here", "and a third text of its own"
    rows = spark.createDataFrame([(1, one), (1, two), (2, two), (1, one), (None, one), (None, three), (None, three)], "doc_id long, text string")
    kept = simhash.first_of_each_group(rows).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(one, 1), (three, None), (two, 1)]


def test_empty_table(spark):
    assert simhash.groups(documents(spark).limit(0)).collect() == []
