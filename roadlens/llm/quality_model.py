"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded from how often bytes and byte pairs occur in it; gated
attention (a tanh layer times a sigmoid layer) weighs the passages, and the
weighted mean of their encodings gives the score. Encoder, attention and
classifier are learned together from the document labels.

The model is fitted on a sample of at most about ``2 * SAMPLE_PER_LABEL``
labelled documents, of each at most :data:`TRAINING_PASSAGES` passages spread
over the text. Scoring reads every passage of every text.

Defined results: null and empty texts are one empty passage and get a score
like any other. Documents with a null label are not learned from. Without
labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import is_held_out, passages, read_columns, stratified_sample, text_blocks, utf8

SAMPLE_PER_LABEL = 2_500
TRAINING_PASSAGES = 32
PASSAGE_BYTES = 1_500
SURE_BYTES = 100  # the fewer bytes a passage has beside these, the closer its features move to the mean
PAIR_BUCKETS = 256
FEATURES = 256 + PAIR_BUCKETS + 2
HIDDEN = 24
KEEP_SCORE = 0.7


def passage_features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per passage: root frequencies of bytes and hashed byte pairs, length, and repetition."""
    n, lengths = len(starts), np.diff(np.append(starts, len(data)))
    row = np.repeat(np.arange(n), lengths)
    single = np.bincount(row * 256 + data, minlength=n * 256).reshape(n, 256)
    code = data[:-1].astype(np.int64) * 257 + data[1:]
    inside = row[:-1] == row[1:]  # what crosses into the next passage belongs to neither
    pair = np.bincount((row[1:] * PAIR_BUCKETS + (code * 40503 >> 7) % PAIR_BUCKETS)[inside], minlength=n * PAIR_BUCKETS).reshape(n, PAIR_BUCKETS)
    size = np.maximum(lengths, 1)[:, None]
    # Five bytes as one hash, of which each bucket is counted once: repeated text fills few buckets.
    wide = (code[:-3] * 66049 + code[2:-1]) * 0x9E3779B1 + data[4:] if len(data) > 4 else code[:0]
    filled = np.zeros((n, 1024), bool)
    inside = row[:-4] == row[4:]
    filled[row[4:][inside], (wide[inside] >> 9) % 1024] = True
    spread = filled.sum(axis=1, keepdims=True) / (1024 * -np.expm1(-np.maximum(size - 4, 1) / 1024))
    return np.hstack([np.sqrt(single / size), np.sqrt(pair / size), np.log1p(size) / 8, spread]).astype(np.float32)


def _softmax(x: np.ndarray, first: np.ndarray, bag: np.ndarray) -> np.ndarray:
    e = np.exp(x - np.maximum.reduceat(x, first)[bag])
    return e / np.add.reduceat(e, first)[bag]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages begin at ``first``, with what training needs."""
        w = self.weights
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        size = np.expm1(8 * x[:, -2:-1])
        x = (x - self.mean) * self.scale * (size / (size + SURE_BYTES))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        a = _softmax((t * g) @ w["weigh"], first, bag)
        z = np.add.reduceat(h * a[:, None], first)
        return {"bag": bag, "x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ w["classify"] + w["bias"])}

    def gradients(self, f: dict[str, np.ndarray], first: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, f["bag"]
        dz = error[:, None] * w["classify"]
        da = (f["h"] * dz[bag]).sum(axis=1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, first)[bag])
        dt = ds[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz[bag] + dt @ w["attend"].T + dg @ w["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "classify": f["z"].T @ error, "bias": error.sum(), "weigh": (f["t"] * f["g"]).T @ ds, "attend": f["h"].T @ dt,
            "gate": f["h"].T @ dg, "encode": f["x"].T @ dx, "encode_bias": dx.sum(axis=0),
        }

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, epochs: int = 40, seed: int = 1) -> AttentionModel:
        """Learns from bags of passage features by Adam on the weighted log loss."""
        draw, flat = np.random.default_rng(seed), np.concatenate(bags)
        shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": HIDDEN, "attend": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "weigh": HIDDEN, "classify": HIDDEN}
        weights = {k: draw.normal(0, 1 / np.sqrt(s[0] if isinstance(s, tuple) else HIDDEN), s).astype(np.float32) for k, s in shapes.items()}
        model = cls(flat.mean(axis=0), 1 / (flat.std(axis=0) + 0.02), weights | {"bias": np.float32(0)})
        importance = importance / importance.mean()
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for part in np.array_split(order, max(1, len(bags) // 128)):
                first = np.cumsum([0, *(len(bags[i]) for i in part[:-1])])
                f = model.forward(np.concatenate([bags[i] for i in part]), first)
                step += 1
                for k, slope in model.gradients(f, first, (f["score"] - labels[part]) * importance[part] / len(part)).items():
                    slope = slope + 1e-3 * model.weights[k] * (k != "bias")
                    m, v = (0.9 * moments[k][0] + 0.1 * slope, 0.99 * moments[k][1] + 0.01 * slope**2)
                    moments[k] = m, v
                    model.weights[k] = model.weights[k] - 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return model


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    starts, first = passages(offsets, PASSAGE_BYTES)
    return passage_features(data, starts), first


def fit(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel | None:
    """A model of the ``labels`` (0 or 1 for each document) from a bounded sample of them.

    The sample is drawn before any text is read, so only its own texts move.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                x, first = _features(block.column("text"))
                bags = [x[np.unique(np.linspace(a, b - 1, TRAINING_PASSAGES).round().astype(int))] for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc"), block.column("label"), block.column("weight"), pa.array([b.tobytes() for b in bags], pa.binary())],
                    ["doc", "label", "weight", "passages"],
                )

    known = labels.select(F.col(doc_id).cast("string").alias("doc"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    rows = documents.select(F.col(doc_id).cast("string").alias("doc"), F.col(text).cast("string").alias("text"))
    drawn = stratified_sample(known, "doc", "label", SAMPLE_PER_LABEL).select("doc", "label", "weight")
    sample = rows.join(F.broadcast(drawn), "doc").select("doc", "label", "weight", "text")
    found = sample.mapInArrow(task, "doc string, label int, weight double, passages binary").toArrow().sort_by("doc").to_pydict()
    if not found["doc"]:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["passages"]]
    return AttentionModel.fit(bags, np.array(found["label"], np.float32), np.array(found["weight"], np.float32))


def score(documents: DataFrame, model: AttentionModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with a further column ``name``: how likely the label is 1; ``text`` itself is left out."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in documents.columns if c not in (text, name)]
    rows = documents.select(*[F.col(f"`{c}`") for c in rest], F.col(text).cast("string").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                if shared.value is None:
                    found = np.full(block.num_rows, 0.5)
                else:
                    x, first = _features(block.column("text"))
                    found = shared.value.forward(x, first[:-1])["score"]
                yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(found, pa.float64())], [*rest, name])

    return rows.mapInArrow(task, rows.drop("text").withColumn(name, F.lit(0.0)).schema)


def well_scored(documents: DataFrame, model: AttentionModel | None, text: str = "text", least: float = KEEP_SCORE) -> DataFrame:
    """The ``documents`` whose score is at least ``least``; without a model all of them."""
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = str(documents.columns.index(text))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.RecordBatch.from_arrays(batch.columns, [*map(str, range(batch.num_columns))])
            for block in text_blocks(numbered, at):
                x, first = _features(block.column(at))
                kept = block.filter(pa.array(shared.value.forward(x, first[:-1])["score"] >= least))
                yield pa.RecordBatch.from_arrays(kept.columns, schema=batch.schema)

    return documents.mapInArrow(task, documents.schema)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels, without those of documents held out."""
    return read_columns(spark, data_dir, "labels", "doc_id", "quality").where(~is_held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is high enough to keep the document."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    model = fit(documents, training_labels(spark, data_dir))
    return score(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
