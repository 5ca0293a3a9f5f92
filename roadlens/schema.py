"""Column names, orders and table schemas shared by every job.

Orders here are part of the output contract of the training sets: a trainer
reads flat samples and sequence steps by position, so the tuples below are
the single place where those positions are defined.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 raw vehicle signals, in logger column order.
SIGNALS = (
    "VSC_GX0",
    "HV_ACCP",
    "VSC_YAW0",
    "PMC",
    "OTHLDIS",
    "SP1",
    "PWC",
    "SSA",
    "SSAV",
    "VSC_GY0",
    "TNS",
    "B_P",
    "WSTP",
    "PKB_BDB",
    "LC",
)

# Alarm columns present only in the alarm-capture log.
ALARM_COLUMNS = ("PCSALM", "PCSBrakeAssistState")

# Columns added by the driving-feature step, in the order they are added.
DERIVED_FEATURES = (
    "times",
    "avg_sudden_acceleration_count",
    "avg_harsh_break_count",
    "avg_speed",
    "lc_count",
    "max_speed_continuous_above_130",
    "relative_speed",
    "TTC",
    "TTC_filled",
    "flag_TTC_null",
    "lateral_displacement",
    "angle_change",
    "lane_change_behavior_flag",
    "angle_change_unsteady",
    "unsteady_driving_flag",
)

INT_FEATURES = ("flag_TTC_null", "lane_change_behavior_flag", "unsteady_driving_flag")

# The nine derived columns that enter flat and sequence samples.
SAMPLE_DERIVED = (
    "times",
    "avg_sudden_acceleration_count",
    "avg_harsh_break_count",
    "avg_speed",
    "lc_count",
    "max_speed_continuous_above_130",
    "TTC_filled",
    "lane_change_behavior_flag",
    "unsteady_driving_flag",
)

# The 14 flat sample features, in trainer order.
FLAT_FEATURES = ("B_P", "OTHLDIS", "PKB_BDB", "SP1", "SSA") + SAMPLE_DERIVED

# One-hot turn-signal columns.
TURN_SIGNAL_COLUMNS = ("TNS_0", "TNS_1", "TNS_2", "TNS_3")

# The 26 per-step sequence features, in trainer order.
SEQUENCE_FEATURES = (
    ("B_P", "HV_ACCP", "OTHLDIS", "PKB_BDB", "PMC", "SP1", "SSA", "SSAV", "VSC_GX0", "VSC_GY0", "VSC_YAW0", "WSTP", "PWC")
    + SAMPLE_DERIVED
    + TURN_SIGNAL_COLUMNS
)

# Signals a posted payload must carry for the features; missing ones become 0.0.
PAYLOAD_SIGNALS = ("B_P", "OTHLDIS", "PKB_BDB", "SP1", "SSA", "TNS", "VSC_GX0", "VSC_GY0", "VSC_YAW0", "WSTP", "PWC", "LC")

# Window geometry, counted in rows of the 1 Hz series.
WINDOW_SIZE = 30
SKIP_WINDOW_SIZE = 10
TRAIN_SKIP_TIMES = 10
MODEL_INPUT_SKIP_TIMES = 3
SEQ_LEN = 30
NUM_NEGATIVE_SAMPLES = 8
TEST_SHARE = 0.2
SEED = 42


def _doubles(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


VDP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Hased_VIN", T.StringType(), True),
        T.StructField("TRIP_COUNT", T.DoubleType(), True),
        T.StructField("GPS_TimeStamp", T.StringType(), True),
    ]
    + _doubles(SIGNALS)
    + [T.StructField("source_file", T.StringType(), True)]
)

PCS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Hased_VIN", T.StringType(), True),
        T.StructField("TRIP_COUNT", T.DoubleType(), True),
        T.StructField("GPS_TimeStamp", T.StringType(), True),
    ]
    + _doubles(SIGNALS)
    + _doubles(ALARM_COLUMNS)
    + [T.StructField("source_file", T.StringType(), True)]
)

WINDOW_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("sample_id", T.StringType(), True),
        T.StructField("y_true", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

TREE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType(), True),
        T.StructField("node", T.IntegerType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("left", T.IntegerType(), True),
        T.StructField("right", T.IntegerType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("cover", T.DoubleType(), True),
    ]
)

LINEAR_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), True),
        T.StructField("feature", T.StringType(), True),
        T.StructField("coef", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "vdp_log": VDP_LOG_SCHEMA,
    "pcs_log": PCS_LOG_SCHEMA,
    "window_requests": WINDOW_REQUESTS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
    "linear_weights": LINEAR_WEIGHTS_SCHEMA,
}
