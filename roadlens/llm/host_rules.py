"""Text rules per document and verdicts per host.

Each document is measured (words, symbols, repeated lines and passages) and
held against simple rules. A host's share of documents that fail them says
more about its other pages than one page does, but a small host's share is
mostly chance. So each share is shrunk towards the mean of all hosts by a
beta prior that is fitted to the spread of the hosts' shares beyond chance, and hosts whose
shrunk share is too high lose all their documents.

Defined results: null and empty texts have no words and fail. Documents
without a host are judged by their own rules alone. Every row counts,
repeated ones too. Very long texts are measured whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import let, read_columns, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_SHARE = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_HOST_FAILURES = 0.5
WINDOW_WORDS = 3
SALTS = 16
_SPACE = r"[\x20\x09-\x0D]+"


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more."""
    last = F.size(words) - WINDOW_WORDS
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])
    hashes = F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = lambda s: F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
        starts = F.sort_array(F.transform(let(placed, repeated), lambda x: x["i"]))
        added = lambda s: F.transform(s, lambda x, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(s, j + 1) - x, F.lit(WINDOW_WORDS))))
        return F.aggregate(let(starts, added), F.lit(0), lambda total, n: total + n)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_measures(text: Column) -> Column:
    """A struct of counts: words, their characters, symbols, repeated lines, words in repeated passages."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _words_in_repeats(w).cast("long").alias("n_repeat_words"),
        ),
    )


def host_verdicts(documents: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """For each ``host`` its documents, those that ``failed``, the shrunk share and ``rejected``."""
    hosts = documents.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    hosts = written(hosts, "host-failures")
    share = F.col("failures") / F.col("documents")
    mean, spread, chance = hosts.agg(F.avg(share), F.var_pop(share), F.avg(1 / F.col("documents"))).first()
    mean, variance = mean or 0.0, (mean or 0.0) * (1 - (mean or 0.0))
    # Shares of few documents differ by chance alone; the prior describes what hosts differ by beyond that.
    own_spread = (spread - variance * chance) / (1 - chance) if chance is not None and chance < 1 else 0.0
    # Moments of a beta distribution; its strength counts as that many documents of an average host.
    strength = min(1000.0, max(1.0, variance / own_spread - 1)) if own_spread > 0 else 1000.0
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") > max_failures)


def judge(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """For each document its measures, whether it fails its own rules, its host's rate, and ``kept``."""
    measured = documents.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"), text_measures(F.col(text)).alias("m")).select("doc_id", "host", "m.*")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    other = (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars")) | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    measured = written(measured.withColumn("base_failed", base).withColumn("failed", base | other), "text-measures")
    verdicts = host_verdicts(measured, max_failures).select("host", "failure_rate", "rejected")
    # A host may hold a large share of all documents: its rows are dealt out over several keys.
    spread = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(SALTS)))
    salted = verdicts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    rejected = F.coalesce("rejected", F.lit(False))
    return spread.join(salted, ["host", "salt"], "left").withColumn("kept", ~F.col("base_failed") & ~rejected).drop("salt", "rejected")


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether its own rules and its host's verdict keep it."""
    found = judge(read_columns(spark, data_dir, "documents", "doc_id", "text", "source"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "failure_rate")
