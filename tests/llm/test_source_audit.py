"""The audit against a plain sum over all terms of every pair of sources."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from odd_texts import odd_texts

from roadlens.llm.source_audit import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(rows, least, top):
    rows = [(lang or "", source or "", terms_of(text)) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in rows}:
        documents = Counter(t for l, _, terms in rows if l == lang for t in set(terms))
        kept = [t for t, n in documents.items() if n >= least]
        counts = {None: Counter()} | {s: Counter() for l, s, _ in rows if l == lang}
        for l, s, terms in rows:
            if l == lang:
                known = [t for t in terms if documents[t] >= least]
                counts[s].update(known)
                counts[None].update(known)
        p = {s: {t: 1 + 10**9 * (n[t] + 2) // (n.total() + 2 * len(kept)) for t in kept} for s, n in counts.items()}

        def f(a, b, t):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        sources = [s for s in counts if s is not None]
        found = [(s, "pair", o, sum(f(s, o, t) for t in kept)) for s, o in permutations(sources, 2)]
        found += [(s, "term", t, f(s, None, t)) for s in sources for t in kept if counts[s][t] and p[s][t] > p[None][t]]
        for s in sources:
            for part in ("pair", "term"):
                ranked = sorted((-v, item.encode(), item) for o, k, item, v in found if (o, k) == (s, part))
                out += [(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(out)


def corpus(n=250, seed=11):
    draw = random.Random(seed)
    words = ["the", "The", "a", "é", "É", "straße", "語", "x1y", "it's", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [
        (draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s10", "s2", "S", "é", None]), " ".join(draw.choices(words, k=draw.randint(0, 30))))
        for _ in range(n)
    ]
    return rows + rows[:30] + [("en", "odd", t) for t in odd_texts(10)] + [("xx", "one", "rare"), ("xx", "two", None)]


def frame(spark, rows):
    """The documents beside columns named like the audit's own."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int").repartition(4)


def test_audit_equals_the_sum_over_all_terms(spark):
    rows = corpus()
    found = sorted(map(tuple, divergence(frame(spark, rows), min_documents=5, top_terms=4).collect()))
    assert found == expected(rows, 5, 4)
    assert {r[0] for r in found} == {"", "en", "de", "xx"}


def test_empty_table(spark):
    assert divergence(frame(spark, corpus()).limit(0)).collect() == []
