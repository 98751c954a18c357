"""Column profiles of tables on Spark.

Given tables (a Parquet directory with a column catalog, the session catalog, a JDBC database
or plain DataFrames), fieldprofile returns one report row per column: record and fill counts,
cardinality, most frequent values, text lengths, inferred numeric and timestamp types, numeric
statistics and quartiles, timestamp ranges and the most and least common character patterns.
"""

from fieldprofile.options import ProfileOptions
from fieldprofile.plans.profile import Profiler, profile_source
from fieldprofile.report import KEY, REPORT_COLUMNS, REPORT_SCHEMA
from fieldprofile.sources.tables import ProfileSource, TableInput

__all__ = [
    "KEY",
    "REPORT_COLUMNS",
    "REPORT_SCHEMA",
    "ProfileOptions",
    "ProfileSource",
    "Profiler",
    "TableInput",
    "profile_source",
]
