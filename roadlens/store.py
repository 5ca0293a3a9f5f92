"""Shared-folder staging: compute a table once, store it, reuse it.

Long jobs cut their lineage by writing intermediate tables to the shared
folder that the cluster names in ``spark.checkpoint.dir``. A lost executor
then costs the recomputation of one stage, not of the whole plan, and later
jobs of the same inputs read the stored table instead of recomputing it.

A stage is addressed by its name and a fingerprint of everything it depends
on (input paths, their sizes and modification times, parameters). A stage
counts as done when one attempt folder under it holds Spark's ``_SUCCESS``
marker. Attempts that died half-way are left alone, never deleted; a new
attempt always writes to a fresh folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. Only a local session without the
    setting gets a fresh private folder, so that tests and one-machine runs
    work; a cluster session without it is refused, since a machine-local
    folder would not survive the loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="roadlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used where a plan reads the same intermediate twice and both reads must
    see identical rows (for instance a range partitioning whose bounds come
    from sampling), and to cut long lineage so that a lost executor does not
    recompute from the sources.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def glob_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Paths and sizes of the files matching a glob ``pattern`` (nothing is opened)."""
    fs, hpath = _fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    return {str(s.getPath()): int(s.getLen()) for s in statuses or () if s.isFile()}


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of ``path``; empty if it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> list:
    """Size and modification time of every file under each input path."""
    out = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            out.append([path, None])
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append([str(st.getPath()), int(st.getLen()), int(st.getModificationTime())])
        out.append([path, sorted(entries)])
    return out


def stage_key(name: str, parts) -> str:
    digest = hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]
    return f"{name}-{digest}"


def completed_attempt(spark: SparkSession, stage_path: str) -> str | None:
    for attempt in list_folder(spark, stage_path):
        candidate = f"{stage_path}/{attempt}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def stored(spark: SparkSession, name: str, depends_on: list, folder: str | None = None) -> DataFrame | None:
    """The stored table of a stage if one is complete, else None (nothing is computed)."""
    root = folder or f"{shared_folder(spark)}/roadlens-stages"
    done = completed_attempt(spark, f"{root}/{stage_key(name, depends_on)}")
    return spark.read.parquet(done) if done else None


def staged(
    spark: SparkSession,
    name: str,
    depends_on: list,
    build: Callable[[], DataFrame],
    folder: str | None = None,
) -> DataFrame:
    """Return the stored table of a stage, computing and storing it first if needed."""
    root = folder or f"{shared_folder(spark)}/roadlens-stages"
    stage_path = f"{root}/{stage_key(name, depends_on)}"
    done = completed_attempt(spark, stage_path)
    if done is None:
        done = f"{stage_path}/{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def file_versions(rows: DataFrame) -> dict[str, str]:
    """The files that hold ``rows`` of a table, and the version of each. No column is read for it."""
    version = F.concat_ws("-", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return dict(map(tuple, rows.select("_metadata.file_path", version).distinct().collect()))


def staged_by_file(name: str, depends_on: list, rows: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(rows)``, computed once for each version of each file that holds ``rows``.

    ``build`` gets rows with their file's path in ``source_file`` and keeps that column, never combining
    rows of different files. A run computes and stores the results of new and rewritten files only;
    results of versions that no longer exist are left out. A run counts once its list of files is complete,
    and of two runs that stored the same file one is used.
    """
    spark = rows.sparkSession
    root = f"{shared_folder(spark)}/roadlens-stages/{stage_key(name, depends_on)}"
    current, run_of, record = file_versions(rows), {}, "path string, version string"
    for run in list_folder(spark, root):
        if path_exists(spark, f"{root}/{run}/files/_SUCCESS"):
            run_of |= {tuple(r): run for r in spark.read.schema(record).parquet(f"{root}/{run}/files").collect()}
    pending = [item for item in current.items() if item not in run_of]
    named = rows.withColumn("source_file", F.col("_metadata.file_path"))
    if pending or not current:
        run = uuid.uuid4().hex
        part = named if len(pending) == len(current) else named.where(F.col("_metadata.file_path").isin([path for path, _ in pending]))
        build(part).withColumn("run", F.lit(run)).write.parquet(f"{root}/{run}/rows")
        if not current:
            return spark.read.parquet(f"{root}/{run}/rows").drop("run")
        spark.createDataFrame(pending, record).coalesce(1).write.parquet(f"{root}/{run}/files")
        run_of |= dict.fromkeys(pending, run)
    wanted = [(run_of[item], item[0]) for item in current.items()]
    results = spark.read.parquet(*[f"{root}/{run}/rows" for run in sorted({run for run, _ in wanted})])
    if len(run_of) > len(current) or len({run for run, _ in wanted}) > 1:
        results = results.join(spark.createDataFrame(wanted, "run string, source_file string"), ["run", "source_file"], "left_semi")
    return results.drop("run")


def fresh_output_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/roadlens-output/{name}/{uuid.uuid4().hex}"
