"""Text measures and personal data against plain Python. All personal data is made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import accumulate

from odd_texts import documents, odd_texts
from pyspark.sql import functions as F

from roadlens.llm import host_rules, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PRIVATE = [
    "é😀 mail a.b+c@d-e.f.g, x@y.zz_q@r.st and @a.b", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (743) 555-3824 +12 +1234567890123456 +49.30.1234567", "token = \"0123456789abcdef0123456789abcdef01234567\"", "1" * 3000 + ".2.3.4",
]


def measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split(".") if len(x) < 9) and max(map(len, value.split("."))) < 9
    if kind == "card":
        doubled = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_measures_and_hosts(spark):
    texts = [*odd_texts(), "a b c a b c a b", "same\nsame\n \n \nother\nsame"]
    rows = host_rules.judge(documents(spark, texts), host="n_words").collect()
    got = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted(map(measures, texts))
    bad = spark.createDataFrame([(i, "short", "bad") for i in range(40)] + [(99, " ".join(map(str, range(90))), h) for h in ("bad", "good", None)], "doc_id long, text string, source string")
    kept = {r.host for r in host_rules.judge(bad).where("kept").collect()}
    assert kept == {"good", None}


def test_certain_spans_and_redaction(spark):
    texts = [*odd_texts(), *PRIVATE]
    rows = personal_data.find(documents(spark, texts).withColumn("copy", F.col("text"))).collect()
    for r in rows:
        found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, r.copy or "") if valid(kind, m[0])]
        assert [tuple(s) for s in r.base_spans] == sorted(found)
        assert set(r.base_spans) <= set(r.spans)
    clean = {r.text for r in personal_data.redact(documents(spark, texts)).collect()}
    assert "é😀 mail [email], [email][email] and @a.b" in clean
    assert personal_data.find(documents(spark).limit(0)).collect() == []


def test_certain_matches_do_not_loosen_the_generators(spark):
    unnamed = ["see 0123456789abcdef0123456789abcdef01234567", "the-7-best-ways-to-cook-rice", "page 89abcdef0123456789abcdef0123456789abcdef"]
    named = [f'token = "{i:02}23456789abcdef0123456789abcdef01234567"' for i in range(5)]
    texts = [*unnamed, *named, *(f"from a{i}@b.org" for i in range(400))]
    rows = personal_data.find(documents(spark, texts).withColumn("copy", F.col("text"))).collect()
    assert {r.copy for r in rows if any(s.kind == "secret" for s in r.spans)} == set(named)


def verdicts(spark, hosts):
    rows = [(host, i < failures) for host, (n, failures) in hosts.items() for i in range(n)]
    return {r.host: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}


def test_hosts_that_fail_by_chance_are_kept(spark):
    # Three documents a host, each failing three times in ten: as many failures as chance gives.
    chance = {f"h{i}": (3, f) for i, f in enumerate([0] * 343 + [1] * 441 + [2] * 189 + [3] * 27)}
    found = verdicts(spark, chance)
    assert not any(r.rejected for r in found.values())
    assert all(abs(r.failure_rate - 0.3) < 0.01 for r in found.values())


def test_bad_hosts_stand_out_from_chance(spark):
    hosts = {f"good{i}": (200, 10) for i in range(30)} | {f"bad{i}": (200, 180) for i in range(10)} | {"one": (1, 1)}
    found = verdicts(spark, hosts)
    shares = [f / n for n, f in hosts.values()]
    mean, chance = sum(shares) / len(shares), sum(1 / n for n, _ in hosts.values()) / len(hosts)
    total = sum((s - mean) ** 2 for s in shares) / len(shares)
    strength = max(1.0, mean * (1 - mean) * (1 - chance) / (total - mean * (1 - mean) * chance) - 1)
    for host, (n, failures) in hosts.items():
        assert abs(found[host].failure_rate - (failures + mean * strength) / (n + strength)) < 1e-9
    assert {h for h, r in found.items() if r.rejected} - {"one"} == {f"bad{i}" for i in range(10)}


def test_running_values(spark):
    lists = [[], [5], [3, 0, 9, 2], [(i * 7919) % 101 for i in range(1000)]]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<int>")
    sums = personal_data.running(F.col("x"), lambda a, b: a + b, block=4)
    most = personal_data.running(F.col("x"), lambda a, b: F.greatest(a, b), block=4)
    for r in rows.select("x", sums.alias("sums"), most.alias("most")).collect():
        assert r.sums == list(accumulate(r.x))
        assert r.most == list(accumulate(r.x, max))


def test_unnamed_personal_data_is_found(spark):
    # All names, numbers and keys are made up.
    key = lambda i: f"AKIA{hashlib.md5(str(i).encode()).hexdigest()[:16].upper()}"
    sha = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    named = [f"Phone: Smith, (212) 555-{i:04}" for i in range(60)] + [f"access key = {key(i)}" for i in range(60)]
    named += [f"SSN 123-45-{i:04}" for i in range(60)] + [f"account no. 99{i:08}" for i in range(60)]
    unnamed = [f"Write to J. Smith, (212) 555-{i:04}" for i in range(100, 140)] + [f"export X={key(i)}" for i in range(100, 140)]
    clean = [f"commit {sha(i)}" for i in range(60)] + [f"see {sha(i)}" for i in range(60, 90)] + ["on 2024-01-31 at 12:30", "the-7-best-ways-to-cook-rice"]
    rows = personal_data.find(documents(spark, [*named, *unnamed, *clean]).withColumn("copy", F.col("text"))).collect()
    found = {r.copy for r in rows if r.spans}
    assert found >= set(named)
    assert len(found & set(unnamed)) >= 0.9 * len(unnamed)
    assert not found & set(clean)


def test_many_matches_in_one_text(spark):
    numbers = [f"{i % 256}.{i % 251}.0.{i % 13}" for i in range(200_000)]
    text = ",".join(numbers)
    docs = spark.createDataFrame([(text,)], "text string").withColumn("spans", F.lit("own value"))
    (row,) = personal_data.redact(docs).collect()
    assert row.text == ",".join(["[ip]"] * len(numbers))
    assert row.spans == "own value"
