"""Removing benchmark passages from training text.

A benchmark's items are cut into windows of consecutive words. The set of
all windows, hashed, is broadcast; every document's word windows are looked
up in it, hits are verified word by word, and the words inside them are
counted, cut out, or taken as grounds to drop the document.

Words are runs of digits, a-z and non-ASCII characters after A-Z is
lower-cased, so case, spacing and punctuation do not hide a copy.

Defined results: a null or empty text has no words and is clean. An item
shorter than a window is one window of its own length; one without words
never matches. Items that repeat an id count as one item. Items without an
id mark words as hit but are not listed. Very long texts are scanned whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_columns, text_blocks, utf8

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            _powers[k] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of a block of texts: byte ranges, row of each word, hashes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def windows(self, n: int) -> np.ndarray:
        """A hash for the ``n`` words from each word on; windows may cross rows."""
        count = max(0, len(self.hash) - n + 1)
        out = np.zeros(count, np.uint64)
        factor = _BASE
        for k in range(n):
            factor = (factor * 0xD1342543DE82EF95 + 1) % (1 << 64) | 1
            out += self.hash[k : k + count] * np.uint64(factor)
        return out ^ (out >> np.uint64(29))

    def text(self, first: int, n: int) -> bytes:
        return b" ".join(self.data[self.start[i] : self.end[i]].tobytes() for i in range(first, first + n))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.unique(offsets[inside[offsets] & before[offsets]])  # a row that ends and one that begins with a word
    start = np.sort(np.concatenate([np.flatnonzero(inside & ~before), cut]))
    end = np.sort(np.concatenate([np.flatnonzero(before & ~inside), cut]))
    row = np.searchsorted(offsets[1:], start, side="right")
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    hashed = (sums[end] - sums[start]) * inverse[start]
    hashed ^= hashed >> np.uint64(32)
    return Words(data, start, end, row, hashed * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class WindowIndex:
    """The benchmark's windows by length: their hashes, a filter, and the items that hold them."""

    hashes: dict[int, np.ndarray]
    likely: dict[int, np.ndarray]
    items: dict[bytes, list]

    @classmethod
    def build(cls, items: list[tuple[object, str | None]], window: int) -> WindowIndex:
        hashes: dict[int, list] = {}
        owners: dict[bytes, set] = {}
        for item_id, text in items:
            raw = (text or "").encode()
            words = split_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            n = min(window, len(words.start))
            if n:
                hashes.setdefault(n, []).append(words.windows(n))
                for i in range(len(words.start) - n + 1):
                    owners.setdefault(words.text(i, n), set()).add(None if item_id is None else str(item_id))
        found = {n: np.unique(np.concatenate(x)) for n, x in hashes.items()}
        likely = {}
        for n, x in found.items():
            likely[n] = np.zeros(1 << 22, bool)
            likely[n][x >> np.uint64(42)] = True
        return cls(found, likely, {k: sorted(v - {None}) for k, v in owners.items()})

    def hits(self, words: Words, rows: int) -> tuple[np.ndarray, list[set]]:
        """Which words lie inside a window of the benchmark, and each row's items."""
        marks = np.zeros(len(words.start) + 1, np.int64)
        found: list[set] = [set() for _ in range(rows)]
        for n, known in self.hashes.items():
            hashed = words.windows(n)
            at = np.flatnonzero(self.likely[n][hashed >> np.uint64(42)])
            at = at[np.isin(hashed[at], known)] if len(at) else at
            at = at[words.row[at] == words.row[at + n - 1]]
            for i in at.tolist():
                items = self.items.get(words.text(i, n))
                if items is not None:
                    marks[i] += 1
                    marks[i + n] -= 1
                    found[words.row[i]].update(items)
        return np.cumsum(marks[:-1]) > 0, found


def window_index(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW_WORDS) -> WindowIndex:
    """The windows of a benchmark, whose texts may hold :data:`MAX_BENCHMARK_BYTES` at most."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; split it and scan for each part")
    return WindowIndex.build([tuple(r) for r in benchmark.select(item_id, text).collect()], window)


def scan(documents: DataFrame, index: WindowIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its words, hit words, and the items found in it (``items``)."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words = split_words(*utf8(block.column("text")))
                hit, items = shared.value.hits(words, block.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id"),
                        pa.array(np.bincount(words.row, minlength=block.num_rows), pa.int64()),
                        pa.array(np.bincount(words.row[hit], minlength=block.num_rows), pa.int64()),
                        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(task, f"doc_id {kind}, n_words long, n_hit long, items array<string>")


def without_hits(documents: DataFrame, index: WindowIndex, text: str = "text", remove: str = "documents") -> DataFrame:
    """``documents`` without those that hold benchmark windows, or without the hit spans.

    With ``remove="spans"`` each run of hit words goes, from its first
    character to its last; the rest of the text stays as it is.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    shared = documents.sparkSession.sparkContext.broadcast(index)
    at = documents.columns.index(text)

    def cut(value: str | None, start: np.ndarray, end: np.ndarray) -> str | None:
        if value is None or not len(start):
            return value
        raw, kept, last = value.encode(), [], 0
        for a, b in zip(start.tolist(), end.tolist()):
            kept.append(raw[last:a])
            last = b
        return b"".join([*kept, raw[last:]]).decode()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [str(i) for i in range(batch.num_columns)]
            for block in text_blocks(pa.RecordBatch.from_arrays(batch.columns, names), str(at)):
                column = block.column(at)
                data, offsets = utf8(column)
                words = split_words(data, offsets)
                hit, _ = shared.value.hits(words, block.num_rows)
                if remove == "documents":
                    clean = np.bincount(words.row[hit], minlength=block.num_rows) == 0
                    block = block.filter(pa.array(clean))
                elif hit.any():
                    key = np.where(hit, words.row, -1)
                    first = np.flatnonzero(hit & (np.concatenate([[-1], key[:-1]]) != key))
                    last = np.flatnonzero(hit & (np.concatenate([key[1:], [-1]]) != key))
                    row = words.row[first]
                    spans = [np.flatnonzero(row == r) for r in range(block.num_rows)]
                    texts = [
                        cut(v, words.start[first[s]] - offsets[r], words.end[last[s]] - offsets[r])
                        for r, (v, s) in enumerate(zip(column.to_pylist(), spans))
                    ]
                    columns = list(block.columns)
                    columns[at] = pa.array(texts, column.type)
                    block = pa.RecordBatch.from_arrays(columns, names)
                yield pa.RecordBatch.from_arrays(block.columns, schema=batch.schema)

    return documents.mapInArrow(task, documents.schema)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and which items."""
    index = window_index(read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    found = scan(read_columns(spark, data_dir, "documents", "doc_id", "text"), index)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
