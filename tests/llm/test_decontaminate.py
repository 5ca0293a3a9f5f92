"""Hit words, items and removals against a search through plain word lists."""

from __future__ import annotations

import re

import pytest
from odd_texts import documents, odd_texts

from roadlens.llm.decontaminate import scan, window_index, without_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One small passage of a test that nobody should ever train on, in 2 parts."


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window):
    out = []
    for text in texts:
        have = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(have) - n + 1):
                    if have[j : j + n] == w[i : i + n]:
                        hit.update(range(j, j + n))
                        found |= {str(item_id)} if item_id is not None else set()
        out.append((len(have), len(hit), sorted(found)))
    return out


@pytest.fixture()
def case(spark):
    items = [(1, PASSAGE), (10, "the thing"), (2, PASSAGE.upper()), (None, "é語 12 and of"), (4, ""), (5, None), (6, "!!!"), (2, "of and the")]
    texts = [t for t in odd_texts() if t is None or len(t) < 3000]
    texts += [f"Before it. {PASSAGE} After.", "X " + PASSAGE.replace(" ", "\n") + "\nthe thing", PASSAGE[:40], "a test that nobody should"]
    return items, texts, window_index(spark.createDataFrame(items, "item_id long, text string"), window=5)


def test_scan(spark, case):
    items, texts, index = case
    rows = scan(documents(spark, texts), index).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(brute_force(texts, items, 5))


def test_removal(spark, case):
    items, texts, index = case
    rows = documents(spark, texts)
    clean = [t for t, found in zip(texts, brute_force(texts, items, 5)) if not found[1]]
    kept = without_hits(rows, index)
    assert kept.schema == rows.schema
    assert sorted(r.text or "" for r in kept.collect()) == sorted(t or "" for t in clean)
    cut = without_hits(rows, index, remove="spans")
    assert cut.count() == len(texts)
    left = [r.text for r in cut.collect()]
    assert "Before it. . After." in left
    assert {t for t in clean if t} <= set(left)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert scan(documents(spark), window_index(nothing)).where("n_hit > 0").count() == 0
    assert scan(documents(spark).limit(0), window_index(nothing)).count() == 0
