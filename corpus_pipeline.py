"""From raw documents to token ids for language-model training.

Five stages, each on what the one before it kept: documents of low quality go,
lines that many documents share go, of near-duplicates one document stays,
documents with passages of the benchmark go, and the rest becomes token ids.
Every stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import byte_pair, decontaminate, line_dedup, quality_model, simhash
from roadlens.llm.common import read_columns, written
from roadlens.sources.tables import table_path

# Fewer than the encoder keeps by default, since workers still hold what earlier stages have loaded.
CACHED_PIECES = 120_000


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, accepts."""
    model = quality_model.fit(docs, quality_model.training_labels(spark, sf_dir))
    return quality_model.well_scored(docs, model)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    return line_dedup.without_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    index = decontaminate.window_index(read_columns(spark, sf_dir, "benchmark", "item_id", "text"))
    return decontaminate.without_hits(docs, index)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ``token_ids``, with the ``text`` that they decode to."""
    vocabulary = byte_pair.default_vocabulary()
    return byte_pair.decode(byte_pair.encode(docs, vocabulary, cached_pieces=CACHED_PIECES), vocabulary)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
