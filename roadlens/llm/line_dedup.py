"""Dropping lines that many documents share.

Line hashes are kept in sorted runs, each with the number of documents that
hold the line. A batch of documents is first held against the runs: lines
already known to be common need no further counting and are anti-joined away;
the rest becomes a new run on the lowest level. A level that has
:attr:`LineRuns.fanout` runs is merged into one run of the next level, so the
number of runs grows with the logarithm of the number of batches.

Lines are compared by the 64-bit hash of the line without white space at both
ends and with A-Z lower-cased.

Defined results: a null or empty text is one empty line. Empty lines never
count as common by default (``min_chars``). A repeated row is the
same document and counts once. A text whose lines all go becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import ascii_lower, let, read_columns, written

MIN_DOCUMENTS = 10
BATCHES = 4
# So many shared lines at most, of 8 bytes each, are sent to every executor.
BROADCAST_LINES = 1_000_000
WHITE_SPACE = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(text: Column, min_chars: int = 1) -> Column:
    """The hash of each line's key; null for keys shorter than ``min_chars``."""
    keys = F.transform(_lines(ascii_lower(text)), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


class LineRuns:
    """Sorted runs of line hashes with document counts, in levels."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fanout: int = 3) -> None:
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of documents: rows of ``doc``, ``version`` and the hash ``line``."""
        counts = lines.select("doc", "version", "line").distinct().groupBy("line").agg(F.count("*").alias("documents"))
        if self.levels:
            counts = counts.join(self.common(), "line", "left_anti")
        self._store(counts, 0)

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents hold."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= self.min_documents).select("line")

    def _store(self, counts: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        runs = self.levels[level]
        runs.append(written(counts.sortWithinPartitions("line"), "line-runs"))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._store(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))


def without_common_lines(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    batches: int = BATCHES,
    report: str | None = None,
) -> DataFrame:
    """``documents`` without the lines that ``min_documents`` of them share.

    The documents enter the runs in ``batches`` of about equal size. With
    ``report``, a column of that name tells ``n_lines`` and ``n_dropped``.
    """
    key = F.col(doc_id), F.xxhash64(text)
    lines = written(
        documents.select(key[0].alias("doc"), key[1].alias("version"), F.posexplode(line_hashes(F.col(text), min_chars)).alias("position", "line")).where("line IS NOT NULL"),
        "line-hashes",
    )
    runs = LineRuns(min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.pmod("version", F.lit(batches)) == batch))
    common = written(runs.common(), "common-lines")
    if common.count() <= BROADCAST_LINES:
        common = F.broadcast(common)  # a line in very many documents then stays where it is
    dropped = lines.join(common, "line", "left_semi").groupBy("doc", "version").agg(F.collect_set("position"))
    dropped = dropped.toDF("dropped_doc", "dropped_version", "gone")
    rows = documents.select(F.struct("*").alias("row"), key[0].alias("doc"), key[1].alias("version"))
    joined = rows.join(dropped, F.col("doc").eqNullSafe(F.col("dropped_doc")) & (F.col("version") == F.col("dropped_version")), "left")
    own_text = F.col("row").getField(text)
    gone = F.col("gone")

    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns[text] = F.when(gone.isNull(), own_text).otherwise(let(_lines(own_text), rest))
    if report:
        columns[report] = F.struct(F.size(_lines(own_text)).cast("long").alias("n_lines"), F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"))
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its lines, how many are shared by many documents, and a digest of the rest."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return without_common_lines(documents, report="lines").select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
