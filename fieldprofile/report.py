"""The report's columns, types and key."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ("table_schema", "table_name", "field")

REPORT_TYPES: dict[str, str] = {
    "ver": "string",
    "table_schema": "string",
    "table_name": "string",
    "field": "string",
    "rec_count": "bigint",
    "fill_count": "bigint",
    "fill_rate": "double",
    "cardinality": "bigint",
    "modes": "string",
    "min_length": "bigint",
    "max_length": "bigint",
    "ave_length": "double",
    "is_numeric": "int",
    "is_timestamp": "int",
    "numeric_min": "double",
    "numeric_max": "double",
    "numeric_mean": "double",
    "numeric_std_dev": "double",
    "numeric_lower_quartile": "double",
    "numeric_median": "double",
    "numeric_upper_quartile": "double",
    "timestamp_min": "timestamp_ntz",
    "timestamp_max": "timestamp_ntz",
    "popular_patterns": "string",
    "rare_patterns": "string",
}

# The 25 report columns in stored order.
REPORT_COLUMNS = tuple(REPORT_TYPES)

# The report without ver: what profiling one table returns.
PROFILE_COLUMNS = REPORT_COLUMNS[1:]

# The first-stage table: no ver, extremes, moments or timestamp range.
BASE_COLUMNS = tuple(
    c
    for c in PROFILE_COLUMNS
    if c
    not in {
        "numeric_min",
        "numeric_max",
        "numeric_mean",
        "numeric_std_dev",
        "timestamp_min",
        "timestamp_max",
    }
)

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

REPORT_SCHEMA = T.StructType([T.StructField(c, _TYPES[t], True) for c, t in REPORT_TYPES.items()])
