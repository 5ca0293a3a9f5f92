"""The language of a text by string kernels.

Two passages are as similar as the share of short byte sequences (one to
three bytes, letters only, case ignored) that both contain, however often.
Similarities to a set of landmark passages, corrected by the similarities
among the landmarks (the Nyström method), stand for the full kernel, and a
ridge regression for each language against the rest is solved on them. The
languages of a block of passages come from two matrix products. A document's
scores are the means over all its passages.

The model learns from about :data:`SAMPLE_PER_LANGUAGE` documents of each
language, of each at most :data:`TRAINING_PASSAGES` passages spread over the
text; every passage is used for prediction.

Defined results: null texts and texts without a letter are ``und`` with score
0. Documents without a language are not learned from. Without any learned
language every text is ``und``. Equal scores go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import is_held_out, passages, read_columns, stratified_sample, text_blocks, utf8

SAMPLE_PER_LANGUAGE = 400
TRAINING_PASSAGES = 4
LANDMARKS = 256
RIDGE = 0.1
PASSAGE_BYTES = 1_500
BUCKETS = 4_096
UNKNOWN = "und"

_letter = regex.compile(r"\p{L}")
# Letters as they are in lower case; all other ASCII characters are one gap.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of unit length per passage, telling which hashed sequences it contains."""
    n, folded = len(starts), _FOLD[data].astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(np.append(starts, len(data))))
    found, code = np.zeros((n, BUCKETS), np.float32), np.zeros(len(data), np.int64)
    for length in (1, 2, 3):
        code = (code[: len(data) - length + 1] * 256 + folded[length - 1 :])[: max(0, len(data) - length + 1)]
        inside = row[: len(code)] == row[length - 1 :]
        found[row[: len(code)][inside], ((code[inside] * 4 + length) * 0x9E3779B1 >> 15) % BUCKETS] = 1
        code = code[: len(data) - length]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class KernelModel:
    """Landmark passages and, for each language, the weights of their similarities."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE, seed: int = 1) -> KernelModel:
        names, label = np.unique(languages, return_inverse=True)
        chosen = np.random.default_rng(seed).permutation(len(rows))[:landmarks]
        among = (rows[chosen] @ rows[chosen].T).astype(np.float64)
        values, vectors = np.linalg.eigh(among)
        kept = values > 1e-6 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        x = (rows @ rows[chosen].T) @ whiten
        target = (label[:, None] == np.arange(len(names))).astype(np.float64)
        balance = (len(rows) / len(names) / target.sum(axis=0))[label][:, None]
        solved = np.linalg.solve(x.T @ (x * balance) + ridge * np.eye(x.shape[1]), x.T @ (target * balance))
        return cls(names.tolist(), rows[chosen].T.copy(), (whiten @ solved).astype(np.float32))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows @ self.landmarks) @ self.weights, 0, 1)


def fit(known: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> KernelModel | None:
    """A model of the languages in ``known``, from a bounded sample of each."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                data, offsets = utf8(block.column("text"))
                starts, first = passages(offsets, PASSAGE_BYTES)
                at = [np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).round().astype(int)) for a, b in zip(first, first[1:])]
                ends = np.append(starts, len(data))
                parts = [[data[ends[i] : ends[i + 1]].tobytes() for i in x] for x in at]
                yield pa.RecordBatch.from_arrays([block.column("doc"), block.column("language"), pa.array(parts, pa.list_(pa.binary()))], ["doc", "language", "passages"])

    rows = known.select(F.col(doc_id).cast("string").alias("doc"), F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = stratified_sample(rows, "doc", "language", SAMPLE_PER_LANGUAGE).select("doc", "language", "text")
    found = sample.mapInArrow(task, "doc string, language string, passages array<binary>").toArrow().sort_by("doc").to_pydict()
    parts = [(p, name) for name, x in zip(found["language"], found["passages"]) for p in x if p]
    if not parts:
        return None
    starts = np.cumsum([0, *(len(p) for p, _ in parts[:-1])])
    return KernelModel.fit(presence(np.frombuffer(b"".join(p for p, _ in parts), np.uint8), starts), [name for _, name in parts])


def predict(documents: DataFrame, model: KernelModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its ``language`` and the ``score`` of that language, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                model = shared.value
                written = np.array([bool(t and _letter.search(t)) for t in block.column("text").to_pylist()])
                best, score = np.zeros(block.num_rows, int), np.zeros(block.num_rows)
                if model is not None:
                    data, offsets = utf8(block.column("text"))
                    starts, first = passages(offsets, PASSAGE_BYTES)
                    mean = np.add.reduceat(model.scores(presence(data, starts)), first[:-1]) / np.diff(first)[:, None]
                    best, score = mean.argmax(axis=1), np.where(written, mean.max(axis=1), 0)
                names = [model.languages[i] if model and w else UNKNOWN for i, w in zip(best, written)]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names), pa.array(score, pa.float64())], ["doc_id", "language", "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(task, f"doc_id {kind}, language string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit(documents.where(~is_held_out(F.col("doc_id"))))
    return predict(documents, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score")
