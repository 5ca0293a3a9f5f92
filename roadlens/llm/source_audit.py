"""How far the sources of a corpus diverge in their words, within each language.

Every source gives each term of its language a smoothed share, in whole
parts of a billion. Two sources differ by the sum of (p - q)^2 / (p + q) over all terms,
and a source stands out from its language by the terms with the highest such value.

Most terms are absent from most sources. So a pair's sum starts from the value for
terms that both lack, times the number of terms, and is corrected for the others:
once for each source's own terms, and once for terms that both have. The latter
come from a frequent-pattern tree. A term's row lists the sources that have
it, in a fixed order, with their shares; rows with a common beginning share a path
whose nodes know how many terms pass. Each pair of a node and one of its
ancestors then gives one correction for all those terms.

A term is a run of letters; characters beyond ASCII count as letters, and only A-Z are
lower-cased. Terms in fewer than ``min_documents`` documents of a language play no part.

Defined results: a null text, language or source is the empty string. Sources without terms
take part, with every term absent. Repeated rows count each time. Without any term
all pairs have the value 0. Equal values are ranked by name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.llm.common import read_columns, written

MIN_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000
SMOOTHING = 2
HELD_TERMS = 200_000
CORRECTIONS_AT_ONCE = 1 << 21

# ASCII letters in lower case, other ASCII as white space, all else as it is.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def term_counts(documents: DataFrame) -> DataFrame:
    """``n`` occurrences and ``documents`` of each ``term`` by ``lang`` and ``source``, added up in part."""

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in found.items():
            terms = pa.array(n, pa.binary()).cast(pa.string())
            same = [pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (lang, source)]
            counts = [pa.array(n.values(), pa.int64()), pa.array(map(documents.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays([*same, terms, *counts], ["lang", "source", "term", "n", "documents"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                terms = text.as_buffer().to_pybytes().translate(_LETTERS).split()
                n, documents = found[lang.as_py(), source.as_py()]
                held -= len(n)
                n.update(terms)
                documents.update(set(terms))
                held += len(n)
                if held > HELD_TERMS:
                    yield from rows(found)
                    found.clear()
                    held = 0
        yield from rows(found)

    return documents.mapInArrow(task, "lang string, source string, term string, n long, documents long")


def share(count: Column, total: Column) -> Column:
    """A term's smoothed share of ``total``, at least 1; null where there are no terms."""
    exact = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", exact, F.nullif(total, F.lit(0)).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Columns of (language, source, source, value), with one column for each pair."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.lexsort(rows[2::-1])]
    first = np.flatnonzero(np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))) if rows.shape[1] else []
    return np.vstack([rows[:3, first], np.add.reduceat(rows[3], first)]) if len(first) else rows


def tree_corrections(lang: np.ndarray, lengths: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Corrections for terms that both sources of a pair have.

    The sorted rows are paths of ``lengths`` nodes, each a ``source`` with its share ``p``
    and its share of ``absent`` terms; ``terms`` of them run along a path. Returns columns of
    (language, earlier source, later source, sum of corrections).
    """
    starts, found, held = np.cumsum(lengths) - lengths, [np.zeros((4, 0), np.int64)], 0
    above: list[tuple[np.ndarray, ...]] = []  # of each level: parent, source, p, absent
    rows, node = np.flatnonzero(lengths > 0), lang
    for depth in range(int(lengths.max(initial=0))):
        rows = rows[lengths[rows] > depth]
        at = starts[rows] + depth
        item = np.stack([node[rows], source[at], p[at]])
        # Rows are sorted, so those that share a node are neighbours.
        first = np.flatnonzero(np.append(True, (item[:, 1:] != item[:, :-1]).any(axis=0)))
        passing = np.add.reduceat(terms[rows], first)
        at, tongue = at[first], lang[rows[first]]
        ancestor = node[rows[first]]
        own, own_absent, number = p[at], absent[at], source[at]
        above.append((ancestor, number, own, own_absent))
        for parents, other, q, q_absent in reversed(above[:-1]):
            q, q_absent, name = q[ancestor], q_absent[ancestor], other[ancestor]
            both = _difference(q, own) - _difference(q, own_absent) - _difference(q_absent, own) + _difference(q_absent, own_absent)
            found.append(np.stack([tongue, name, number, both * passing]))
            ancestor, held = parents[ancestor], held + len(number)
            if held > CORRECTIONS_AT_ONCE:
                found, held = [_summed(found)], 0
        node = node.copy()
        node[rows] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
    return _summed(found)


def shared_term_corrections(paths: DataFrame) -> DataFrame:
    """The corrections of all ``paths`` (``lang``, ``path`` of (number, p, absent), ``terms``) by pair of sources."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            path = batch.column("path")
            nodes = [pc.struct_field(pc.list_flatten(path), c).to_numpy() for c in ("number", "p", "absent")]
            lengths = pc.list_value_length(path).to_numpy().astype(np.int64)
            lang, a, b, value = tree_corrections(langs.indices.to_numpy().astype(np.int64), lengths, *nodes, batch.column("terms").to_numpy())
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), *map(pa.array, (a, b, value))], ["lang", "a", "b", "value"])

    return paths.sortWithinPartitions("lang", "path").mapInArrow(task, "lang string, a long, b long, value long")


def _ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most) if most else ranked


def divergence(
    documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Each source's distance to the others of its language, and the terms that set it apart.

    Rows have ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item`` (the other
    source, or a term), ``value`` and ``rank``.
    """
    plain = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Both steps that follow find the rows of a term in one place.
    counted = term_counts(plain).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    common = counted.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("lang_documents"))
    # Both sides read the same columns of ``counted``, so that its shuffle is used twice.
    entries = written(counted.join(common.where(F.col("lang_documents") >= min_documents), ["lang", "term"]), "source-terms")

    # One row per source and language.
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = entries.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    groups = plain.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0, ["n", "terms"])
    by_lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang", "source", "terms",
        F.row_number().over(by_lang.orderBy("source")).cast("long").alias("number"),
        (F.col("n") + 2 * F.col("terms")).alias("total"),
        (F.sum("n").over(by_lang) + 2 * F.col("terms")).alias("lang_total"),
    )
    groups = written(groups.withColumn("absent", F.coalesce(share(F.lit(0), F.col("total")), F.lit(1))), "sources")

    shares = entries.join(groups, ["lang", "source"]).withColumns({"p": share(F.col("n"), F.col("total")), "q": share(F.col("in_lang"), F.col("lang_total"))})
    standing_out = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))

    path = F.sort_array(F.collect_list(F.struct("number", "p", "absent")))
    paths = shares.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    both = shared_term_corrections(paths)

    others = groups.select("lang", F.col("number").alias("b"), F.col("absent").alias("b_absent"))
    neither = difference(F.col("absent"), F.col("b_absent"))
    first = groups.withColumnRenamed("number", "a").join(others, "lang")
    start = first.where("a < b").select("lang", "a", "b", (neither * F.col("terms")).alias("value"))
    own = shares.groupBy("lang", F.col("number").alias("a"), "absent", "p").agg(F.count("*").alias("n")).join(others, "lang").where("a <> b")
    alone = own.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), ((difference(F.col("p"), F.col("b_absent")) - neither) * F.col("n")).alias("value"))

    sums = start.unionByName(alone).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    directions = F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other"))))
    pairs = sums.select("lang", directions.alias("pair"), "value").select("lang", "pair.*", "value")
    names = groups.select("lang", F.col("number").alias("own"), "source")
    pairs = pairs.join(names, ["lang", "own"]).join(names.toDF("lang", "other", "item"), ["lang", "other"]).select("lang", "source", "item", "value")

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return _ranked(pairs).withColumn("part", F.lit("pair")).select(columns).unionByName(
        _ranked(standing_out, top_terms).withColumn("part", F.lit("term")).select(columns)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of the ``documents`` table, compared within each language."""
    return divergence(read_columns(spark, data_dir, "documents", "text", "lang", "source"))
