"""Posted window requests: validation, decoding and per-example features.

A request body is JSON holding one example (route ``run``) or several
(route ``batch``) as row-major number lists with named axes. Requests are
parsed with ``from_json`` against explicit schemas; an invalid request
becomes one error row and never stops the others. Examples are decoded by
array indexing, so everything up to the feature window stays narrow; the
features then run as window expressions keyed by (request, example).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import epoch_ntz
from roadlens.operators.clean import fill_zero
from roadlens.operators.features import driving_features
from roadlens.schema import FLAT_FEATURES, PAYLOAD_SIGNALS, SEQ_LEN

# Every body is parsed once against this envelope; ``features`` is kept as
# its JSON text and parsed a second time with the route's own shape.
ENVELOPE = (
    "features string, axes array<string>, sampling_freq double, "
    "implementation_version string, params string, draw_graphs string"
)
RUN_FEATURES = "array<double>"
BATCH_FEATURES = "array<array<double>>"
# Epoch milliseconds at the end of year 9999, the last that a timestamp can hold.
MAX_EPOCH_MS = 253_402_300_800_000.0
PAYLOAD_ORIGIN_TEXT = "2025-01-01 00:00:00"
PARSED_COLUMNS = ["request_id", "route", "example", "axes", "values", "sampling_freq", "error"]


def payload_origin() -> Column:
    """The time given to payload rows that carry no usable time of their own."""
    return F.lit(PAYLOAD_ORIGIN_TEXT).cast("timestamp_ntz")


def spread(requests: DataFrame) -> DataFrame:
    """Deal the requests over all cores when the input has fewer partitions.

    Parsing and features cost far more per row than a shuffle of the raw
    text, so a small input (one file, one task) is spread round-robin. A
    large input already has at least as many partitions as cores and is
    left as it is.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    if requests.rdd.getNumPartitions() < cores:
        return requests.repartition(cores)
    return requests


def _computed_once(rows: DataFrame) -> DataFrame:
    """``rows`` with every column computed before any later filter.

    Spark moves a filter below the projection that makes its columns and puts their
    expressions in place of the columns, so that each mention parses the text again.
    It moves no filter below a generator's own columns.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _whole_object(body: str) -> Column:
    """The JSON object that ``body`` consists of; NULL if anything stands beside it.

    A parser stops at the end of an object. As the only item of a list, the
    object must be followed by the list's end.
    """
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<struct<{ENVELOPE}>>")
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def check_requests(requests: DataFrame) -> DataFrame:
    """One row per request: its examples as lists of numbers, axes, sampling
    frequency and ``error``, the first problem found (NULL when valid).

    The body is parsed once; what comes after it, filters included, only
    reads the columns made here, so the JSON text is not scanned again.
    """
    doc = spread(requests).select("request_id", "route", "body", _whole_object("body").alias("_doc"))
    route, body, d = F.col("route"), F.col("body"), F.col("_doc")
    is_run, is_batch = route == "run", route == "batch"
    examples = F.when(is_run, F.array(F.from_json(d["features"], RUN_FEATURES))).when(
        is_batch, F.from_json(d["features"], BATCH_FEATURES)
    )
    parsed = doc.select("request_id", "route", "body", "_doc", examples.alias("_examples"))
    ex, d = F.col("_examples"), F.col("_doc")
    # Both ends on their own: one pattern over the whole body takes many times as long as parsing it.
    looks_like_object = F.regexp_like(body, F.lit(r"^\s*\{")) & F.regexp_like(body, F.lit(r"\}\s*$"))
    all_missing = d["features"].isNull() & d["axes"].isNull() & d["params"].isNull() & d["implementation_version"].isNull()
    malformed = ex.isNull() | F.exists(ex, lambda e: e.isNull())
    error = (
        F.when(~(is_run | is_batch) | route.isNull(), F.lit("unknown route"))
        .when(body.isNull() | ~looks_like_object, F.lit("body is not a JSON object"))
        .when(d.isNull() | all_missing, F.lit("body is not valid JSON"))
        .when(d["features"].isNull(), F.lit("missing features"))
        .when(malformed, F.lit("malformed features"))
        .when((F.size(ex) <= 0) | (is_run & (F.size(ex[0]) <= 0)), F.lit("empty features"))
        .when(d["params"].isNull(), F.lit("missing params"))
        .when(d["sampling_freq"].isNull(), F.lit("missing sampling_freq"))
        .when(d["axes"].isNull(), F.lit("missing axes"))
        .when(d["implementation_version"].isNull(), F.lit("missing implementation_version"))
        .when(is_run & d["draw_graphs"].isNull(), F.lit("missing draw_graphs"))
    )
    checked = parsed.select(
        "request_id",
        "route",
        error.alias("error"),
        ex.alias("examples"),
        d["axes"].alias("axes"),
        d["sampling_freq"].alias("sampling_freq"),
    )
    return _computed_once(checked)


def _error_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("error").isNotNull()).select(
        "request_id",
        F.lit(None).cast("string").alias("route"),
        F.lit(0).alias("example"),
        F.lit(None).cast("array<string>").alias("axes"),
        F.lit(None).cast("array<double>").alias("values"),
        F.lit(None).cast("double").alias("sampling_freq"),
        "error",
    )


def parse_window_requests(requests: DataFrame) -> DataFrame:
    """One row per example of each valid request, one error row per invalid one."""
    checked = check_requests(requests)
    valid = checked.where(F.col("error").isNull()).select(
        "request_id", "route", F.posexplode("examples").alias("example", "values"), "axes", "sampling_freq", "error"
    )
    valid = valid.withColumn("example", F.col("example").cast("int")).select(*PARSED_COLUMNS)
    return valid.unionByName(_error_rows(checked).select(*PARSED_COLUMNS))


def _shape_ok() -> Column:
    n_axes = F.size("axes")
    n_values = F.size("values")
    return F.when(n_axes > 0, (n_values > 0) & (F.pmod(n_values, n_axes) == 0)).otherwise(F.lit(False))


def decode_payload(examples: DataFrame) -> DataFrame:
    """Long form of every well-shaped example: one row per (row, axis) value."""
    ok = examples.where(F.col("error").isNull() & _shape_ok())
    exploded = ok.select("request_id", "example", "axes", F.posexplode("values").alias("k", "value"))
    n = F.size("axes")
    return exploded.select(
        "request_id",
        "example",
        F.floor(F.col("k") / n).cast("int").alias("row"),
        F.element_at("axes", (F.pmod(F.col("k"), n) + 1).cast("int")).alias("axis"),
        "value",
    )


def payload_time(has_axis: Column, ms: Column, row: Column, freq: Column) -> Column:
    """Row time: the ``timestamp`` axis read as epoch milliseconds (the payload
    origin where it is missing or out of range), else the origin plus
    ``row / freq`` seconds, ``freq`` taken as 1 unless positive."""
    valid_ms = ms.isNotNull() & ~F.isnan(ms) & (F.abs(ms) < MAX_EPOCH_MS)
    from_axis = F.when(valid_ms, F.timestamp_add("MICROSECOND", F.round(ms * 1000).try_cast("bigint"), epoch_ntz())).otherwise(
        payload_origin()
    )
    f = F.when(freq > 0, freq).otherwise(F.lit(1.0))
    # A frequency so small that the offset leaves the timestamp range gives NULL.
    from_rate = F.timestamp_add("MICROSECOND", F.round(row.cast("double") * F.lit(1e6) / f).try_cast("bigint"), payload_origin())
    return F.when(has_axis, from_axis).otherwise(from_rate)


def example_rows(examples: DataFrame) -> DataFrame:
    """Well-shaped examples as rows: the payload signals (0.0 when the axis
    is absent), ``label`` (0.0 when absent) and the row time ``ts``.

    Each axis is looked up once per example. Rows are built as one array of
    structs per example and then inlined, so each output row carries only its
    own values, not its example's list.
    """
    n, has_ts = F.col("_n"), F.col("_at_timestamp") > 0
    places = {f"_at_{name}": F.array_position("axes", name).cast("int") for name in (*PAYLOAD_SIGNALS, "label", "timestamp")}
    ok = examples.where(F.col("error").isNull() & _shape_ok()).withColumns({"_n": F.size("axes"), **places})

    def at(i: Column, name: str, default: Column) -> Column:
        idx = F.col(f"_at_{name}")
        return F.when(idx > 0, F.element_at("values", i * n + idx)).otherwise(default)

    def row(i: Column) -> Column:
        return F.struct(
            i.cast("int").alias("row"),
            *[at(i, s, F.lit(0.0)).alias(s) for s in PAYLOAD_SIGNALS],
            at(i, "label", F.lit(0.0)).alias("label"),
            payload_time(has_ts, at(i, "timestamp", F.lit(None).cast("double")), i, F.col("sampling_freq")).alias("ts"),
        )

    positions = F.sequence(F.lit(0), (F.size("values") / n).cast("int") - 1)
    return ok.select("request_id", "example", F.inline(F.transform(positions, row)))


def missing_signals(examples: DataFrame) -> list[str]:
    """Names of the payload signals that some well-shaped example lacks as an
    axis (at most the twelve names, gathered in one aggregate)."""
    ok = examples.where(F.col("error").isNull() & _shape_ok())
    gaps = ok.select(F.explode(F.array_except(F.array(*[F.lit(s) for s in PAYLOAD_SIGNALS]), F.col("axes"))).alias("axis"))
    return sorted(r["axis"] for r in gaps.distinct().collect())


def conformed_rows(examples: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (request_id, example, row) with the twelve payload signals.

    Lenient (default): an absent axis gives 0.0. Strict: fails, naming every
    signal some example lacks.
    """
    if strict:
        missing = missing_signals(examples)
        if missing:
            raise ValueError(f"posted examples lack required signals: {', '.join(missing)}")
    return example_rows(examples).select("request_id", "example", "row", *PAYLOAD_SIGNALS)


def payload_timestamps(examples: DataFrame) -> DataFrame:
    return example_rows(examples).select("request_id", "example", "row", "ts")


RAGGED = "example values do not fill whole rows of the axes"


def checked_examples(requests: DataFrame) -> DataFrame:
    """``check_requests`` with one more rule: every example of a request must
    hold a positive whole number of rows of its axes."""
    checked = check_requests(requests)
    n_axes = F.size("axes")
    ragged = F.exists(
        "examples",
        lambda e: F.when(n_axes > 0, (F.size(e) <= 0) | (F.pmod(F.size(e), n_axes) != 0)).otherwise(F.lit(True)),
    )
    return checked.withColumn("error", F.coalesce(F.col("error"), F.when(ragged, F.lit(RAGGED))))


def payload_features(requests: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """The 14-value flat feature vector per example, or one error row per bad request.

    Each example is its own series: features over its rows in time order,
    then nulls as 0, the turn signal truncated to an integer, and the mean
    of the last ``seq_len`` rows. ``label`` is the largest label value of
    the example. The window partition of an example is bounded by its
    posted size, and the final aggregate reuses that partitioning.
    """
    keys = ["request_id", "example"]
    checked = checked_examples(requests)
    examples = checked.where(F.col("error").isNull()).select(
        "request_id", F.posexplode("examples").alias("example", "values"), "axes", "sampling_freq", "error"
    )
    rows = example_rows(examples.withColumn("example", F.col("example").cast("int")))
    featured = driving_features(rows, keys=keys, time="ts", order=["ts", "row"])
    filled = fill_zero(featured).withColumn("TNS", F.col("TNS").try_cast("int"))
    latest = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("row").desc())
    recent = filled.withColumns(
        {"_label": F.max("label").over(Window.partitionBy(*keys)), "_from_end": F.row_number().over(latest)}
    ).where(F.col("_from_end") <= seq_len)
    flat = recent.groupBy(*keys).agg(
        *[F.avg(F.col(f).cast("double")).alias(f) for f in FLAT_FEATURES], F.max("_label").alias("_label")
    )
    ok = flat.select(
        "request_id",
        F.col("example").cast("int").alias("example"),
        F.array(*[F.col(f) for f in FLAT_FEATURES]).alias("features"),
        F.lit(len(FLAT_FEATURES)).alias("width"),
        F.col("_label").try_cast("bigint").cast("string").alias("label"),
        F.lit(None).cast("string").alias("error"),
    )
    errors = checked.where(F.col("error").isNotNull()).select(
        "request_id",
        F.lit(0).alias("example"),
        F.lit(None).cast("array<double>").alias("features"),
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("string").alias("label"),
        "error",
    )
    return ok.unionByName(errors)
