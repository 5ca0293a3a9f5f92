"""Running totals in a global order without funnelling a group into one task.

A window ordered over a whole table (or over one huge group) runs in a
single task. Instead, rows are range-partitioned on (group, order) into
contiguous chunks; each chunk is totalled, the few chunk totals are
accumulated per group, and each chunk finishes its own running sum from
that offset. Every step is distributed; the only table that is not is the
chunk-total table, whose size is bounded by chunks + groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import store


def default_chunks(df: DataFrame) -> int:
    """The session's shuffle width, used as the number of chunks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hash_chunk(hex_digest, chunks: int) -> Column:
    """Chunk number 0..chunks-1 of a hex digest from its leading 8 hex digits.

    Digests are uniform, so chunks are even, and the number never decreases
    as the digest grows: ordering by the digest keeps chunks contiguous.
    """
    digest = F.col(hex_digest) if isinstance(hex_digest, str) else hex_digest
    lead = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(lead * F.lit(chunks) / F.lit(float(1 << 32))).cast("int")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    value_cols: list[str],
    prefix: str = "before_",
    chunks: int | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``{prefix}{c}``: the sum of ``c`` over the rows of the same group
    strictly before this one in ``order_cols``.

    The order must be total within a group (add a unique tie-breaker).
    ``chunk``, when given, is a column that never decreases along the
    order within a group (such as :func:`hash_chunk` of a hash order key);
    it replaces the sampled range partitioning and its stored copy.
    """
    n = chunks or default_chunks(df)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if chunk is not None:
        ranged = df.withColumn("_chunk", chunk)
    else:
        # Range bounds come from sampling, so the chunk of a row is fixed by
        # storing the chunked rows once; both reads below then agree.
        ranged = store.checkpointed(
            df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_exprs).withColumn(
                "_chunk", F.spark_partition_id()
            )
        )
    totals = ranged.groupBy(*group_cols, "_chunk").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before_chunk = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_chunk",
        *[F.coalesce(F.sum(f"_t_{c}").over(before_chunk), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    within = Window.partitionBy("_chunk", *group_cols).orderBy(*order_exprs).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(offsets, [*group_cols, "_chunk"], "inner")
    out = out.withColumns(
        {f"{prefix}{c}": F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in value_cols}
    )
    return out.drop("_chunk", *[f"_o_{c}" for c in value_cols])


def global_rank(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    name: str = "rank",
    chunks: int | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols``."""
    marked = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(marked, group_cols, order_cols, ["_one"], prefix="_before", chunks=chunks, chunk=chunk)
    return ranked.withColumn(name, F.col("_before_one") + 1).drop("_one", "_before_one")
