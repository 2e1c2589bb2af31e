"""Table schemas and the fixed vocabulary of a trip record."""

from pyspark.sql import types as T

# Keys every trip object carries besides its stops.
FIXED_KEYS = [
    "job_id",
    "driver_id",
    "start_time",
    "start_state",
    "start_coordinate",
    "end_time",
    "end_state",
    "end_coordinate",
]
# Keys that must be present: the fixed keys plus the first stop.
REQUIRED_KEYS = FIXED_KEYS + ["leg_1"]
# Fields of one stop object, all required, no others allowed.
STOP_FIELDS = ["arrive_time", "type", "leave_time", "coordinate"]
# Truck states and stop types, compared case-sensitively.
STATES = ["LOADED", "UNLOADED"]
STOP_TYPES = ["LOAD", "UNLOAD"]
MAX_STOPS = 20
MAX_ID_LENGTH = 255

# Verdicts in the order the checks run; the first failure is the reason.
REASONS = ["syntax", "schema", "legs", "timings", "loading"]

JOBS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("start_state", T.StringType()),
        T.StructField("start_xcoord", T.DoubleType()),
        T.StructField("start_ycoord", T.DoubleType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("end_state", T.StringType()),
        T.StructField("end_xcoord", T.DoubleType()),
        T.StructField("end_ycoord", T.DoubleType()),
    ]
)

LEGS_SCHEMA = T.StructType(
    [
        T.StructField("leg_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("leg", T.IntegerType()),
        T.StructField("arrive_time", T.TimestampNTZType()),
        T.StructField("leave_time", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("xcoord", T.DoubleType()),
        T.StructField("ycoord", T.DoubleType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

JOBS_COLUMNS = JOBS_SCHEMA.fieldNames()
LEGS_COLUMNS = LEGS_SCHEMA.fieldNames()
