"""Shared lines against counting in plain Python, and runs against one count."""

from __future__ import annotations

import re
from collections import Counter

from odd_texts import documents, odd_texts
from pyspark.sql import functions as F

from roadlens.llm.line_dedup import LineRuns, without_common_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(texts, least):
    distinct = {(i, t) for i, t in enumerate(texts)}
    counts = Counter(k for _, t in distinct for k in {key(x) for x in (t or "").split("\n")})
    common = {k for k, n in counts.items() if n >= least and k}
    return [
        t if not any(key(x) in common for x in (t or "").split("\n")) else "\n".join(x for x in t.split("\n") if key(x) not in common)
        for t in texts
    ]


def test_common_lines_go(spark):
    texts = [*odd_texts(), *(f"Own line {i}\n  SHARED line\t\n\nshared line\nÉ" for i in range(6)), "é\nshared LINE", "shared line"]
    out = without_common_lines(documents(spark, texts), min_documents=5, report="n_lines")
    assert out.columns == ["doc_id", "text", "n_words", "hit", "n_lines"]
    rows = out.collect()
    assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in expected(texts, 5))
    assert sum(r.n_lines.n_lines for r in rows) == sum((t or "").count("\n") + 1 for t in texts)
    assert max(r.n_lines.n_dropped for r in rows) >= 2


def test_columns_named_like_the_operators_own_pass_through(spark, monkeypatch):
    names = ["version", "doc", "line", "gone", "row", "position", "documents", "a.b"]
    table = documents(spark, ["own\nshared", "shared", "shared"]).withColumns({n: F.lit(n) for n in names})
    for most in (0, 10):
        monkeypatch.setattr("roadlens.llm.line_dedup.BROADCAST_LINES", most)
        rows = without_common_lines(table, min_documents=3).collect()
        assert sorted(r.text for r in rows) == ["", "", "own"]
        assert all(r[n] == n for r in rows for n in names)


def test_levels_of_runs_count_like_one(spark):
    runs = LineRuns(min_documents=3, fanout=2)
    rows = spark.range(200).select(F.col("id").alias("doc"), F.lit(0).alias("version"), (F.col("id") % 90).alias("line"))
    for k in range(5):
        runs.add(rows.where(F.col("id") % 5 == k))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.line for r in runs.common().collect()) == list(range(20))


def test_empty_table(spark):
    assert without_common_lines(documents(spark).limit(0)).collect() == []
