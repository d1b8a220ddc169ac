"""Record layouts: the 19-field sensor reading and the 6-field name record."""

from __future__ import annotations

from pyspark.sql import types as T

# The sensor reading's fields in line order, with their types.
READING_FIELDS: list[tuple[str, str]] = [
    ("station_id", "bigint"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("hour", "int"),
    ("minute", "int"),
    ("second", "int"),
    ("time_since_epoch", "bigint"),
    ("sequence_number", "bigint"),
    ("config_sampling_time", "double"),
    ("data_sampling_time", "double"),
    ("radio_duty_cycle", "double"),
    ("radio_transmission_power", "double"),
    ("radio_transmission_frequency", "double"),
    ("primary_buffer_voltage", "double"),
    ("secondary_buffer_voltage", "double"),
    ("solar_panel_current", "double"),
    ("global_current", "double"),
    ("energy_source", "double"),
]
READING_COLUMNS: list[str] = [name for name, _ in READING_FIELDS]

# The name record's fields in line order. The file calls the last one
# ``count``; it is ``births`` here because ``count`` is a DataFrame method.
NAME_FIELDS: list[tuple[str, str]] = [
    ("id", "int"),
    ("name", "string"),
    ("year", "int"),
    ("gender", "string"),
    ("state", "string"),
    ("births", "int"),
]
NAME_COLUMNS: list[str] = [name for name, _ in NAME_FIELDS]

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "string": T.StringType()}


def struct_of(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


READING_SCHEMA = struct_of(READING_FIELDS)
NAME_SCHEMA = struct_of(NAME_FIELDS)

# Raw tables as they are stored.
LOG_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("line", T.StringType()),
])
NAME_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
