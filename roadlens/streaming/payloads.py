"""Continuous payload features: window requests read as a stream.

Each micro-batch of newly arrived requests is validated and turned into
feature vectors (or error rows) by the same code as the batch job, inside
``foreachBatch``, because the features use row-ordered windows, which
Spark refuses on a streaming DataFrame. Requests are independent, so no
state is kept between batches.

Delivery is exactly-once at the output: progress is checkpointed in the
shared folder, and batch ``b`` is written to its own ``batch_id=b``
folder with overwrite, so a batch replayed after a crash replaces its own
earlier, possibly partial, output and never duplicates it.

Spark's file source knows a file by its name alone and never reads it again.
:func:`stream_payload_features` therefore keeps a record of the versions (size
and time) of the files that each run has read. A later run reads only files that are new
or were rewritten, and rows of versions that no longer exist leave the result.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import store
from roadlens.operators import payload as pl
from roadlens.schema import WINDOW_REQUESTS_SCHEMA
from roadlens.sources.tables import read_window_requests, table_path

FEATURE_COLUMNS = ["request_id", "example", "features", "width", "label", "error"]

# Raise this when the features of a request change: all requests are then computed anew.
FEATURES_VERSION = 1


def write_batch(output_dir: str):
    """The ``foreachBatch`` handler writing one micro-batch's features, each with its request's file."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A request is known by its file too, since several files may hold the same id.
        named = batch.withColumn("request_id", F.struct("request_id", "source_file"))
        features = pl.payload_features(named).select(*FEATURE_COLUMNS)
        rows = features.withColumn("source_file", F.col("request_id.source_file")).withColumn("request_id", F.col("request_id.request_id"))
        rows.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return handle


def start_payload_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    names: list[str] | None = None,
):
    """Start the stream over the request files under ``source``, or over those with the given ``names``.

    ``available_now`` processes what is there and stops; without it the
    query keeps polling for new files every ten seconds.
    """
    reader = spark.readStream.schema(WINDOW_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not store.is_folder(spark, source):
        # A file source watches folders: watch the file's folder for that one name.
        source, _, name = source.rstrip("/").rpartition("/")
        names = [name]
    if names:
        escaped = [re.sub(r"([\\{}\[\],*?])", r"\\\1", name) for name in names]
        reader = reader.option("pathGlobFilter", "{" + ",".join(escaped) + "}")
    stream = reader.parquet(source).select("*", F.col("_metadata.file_path").alias("source_file"))
    writer = stream.writeStream.foreachBatch(write_batch(output_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(*FEATURE_COLUMNS)


def stream_payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request stream over the table until it is drained; return its output.

    Checkpoints and output live under the shared folder, addressed by the
    input's path. Running again computes only the requests of new and rewritten files; a run
    that was interrupted goes on from its checkpoint if the files are still the same.
    """
    source = table_path(data_dir, "window_requests")
    root = f"{store.shared_folder(spark)}/roadlens-streams/{store.stage_key('payload_stream', [source, FEATURES_VERSION])}"
    requests, record = read_window_requests(spark, data_dir), "path string, version string"
    current, run_of = store.file_versions(requests), {}
    for folder in (f"{root}/{run}" for run in store.list_folder(spark, root)):
        if store.path_exists(spark, f"{folder}/files/_SUCCESS"):
            run_of |= {tuple(row): folder for row in spark.read.schema(record).parquet(f"{folder}/files").collect()}
    pending = [item for item in current.items() if item not in run_of]
    if pending:
        folder = f"{root}/{store.stage_key('run', sorted(pending))}"
        names = sorted({unquote(path.rpartition("/")[2]) for path, _ in pending})
        query = start_payload_stream(spark, source, f"{folder}/output", f"{folder}/checkpoint", names=names)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"payload stream failed: {query.exception()}")
        spark.createDataFrame(pending, record).coalesce(1).write.mode("overwrite").parquet(f"{folder}/files")
        run_of |= dict.fromkeys(pending, folder)
    if not current:
        return pl.payload_features(requests).select(*FEATURE_COLUMNS)
    outputs = []
    for folder in sorted({run_of[item] for item in current.items()}):
        files = [(path,) for path, version in current.items() if run_of[path, version] == folder]
        valid = spark.createDataFrame(files, "source_file string")
        outputs.append(spark.read.parquet(f"{folder}/output").join(valid, "source_file", "left_semi").select(*FEATURE_COLUMNS))
    return reduce(DataFrame.unionByName, outputs)
