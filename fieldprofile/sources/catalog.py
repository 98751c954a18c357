"""Column catalogs: which columns of which tables a run profiles.

A catalog is a DataFrame shaped like information_schema.columns: table_schema, table_name,
column_name, ordinal_position, data_type, column_type, is_nullable. Selection by schema, table
and column names is expressed as DataFrame filters; names are always data, never SQL text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = (
    "table_schema",
    "table_name",
    "column_name",
    "ordinal_position",
    "data_type",
    "column_type",
    "is_nullable",
)


class EmptySelectionError(ValueError):
    """Raised when a column selection matches no catalog column."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet column catalog."""
    return spark.read.parquet(path)


def spark_catalog_columns(spark: SparkSession, database: str) -> DataFrame:
    """A catalog built from the session catalog: every column of every table or view."""
    rows = []
    for table in spark.catalog.listTables(database):
        columns = spark.catalog.listColumns(table.name, database)
        for position, column in enumerate(columns, start=1):
            rows.append(
                (
                    database,
                    table.name,
                    column.name,
                    position,
                    column.dataType,
                    column.dataType,
                    "YES" if column.nullable else "NO",
                )
            )
    schema = (
        "table_schema string, table_name string, column_name string, ordinal_position int, "
        "data_type string, column_type string, is_nullable string"
    )
    return spark.createDataFrame(rows, schema)


def parse_column_list(table_columns: str | Iterable[str] | None) -> list[str]:
    """Column names from a comma-separated text or a list; names are trimmed, empty ones dropped."""
    if table_columns is None:
        return []
    items = table_columns.split(",") if isinstance(table_columns, str) else list(table_columns)
    return [name.strip() for name in items if name and name.strip()]


def _schemas(table_schema: str | Iterable[str]) -> list[str]:
    return [table_schema] if isinstance(table_schema, str) else list(table_schema)


def select_table(catalog: DataFrame, table_schema: str | Iterable[str], table_name: str = "") -> DataFrame:
    """Catalog rows of the schema(s), restricted to one table unless table_name is empty.

    Names match exactly: case and spaces matter.
    """
    selected = catalog.where(F.col("table_schema").isin(_schemas(table_schema)))
    if table_name:
        selected = selected.where(F.col("table_name") == F.lit(table_name))
    return selected


def select_columns(
    catalog: DataFrame,
    table_schema: str | Iterable[str],
    table_columns: str | Iterable[str] | None = None,
    table_name: str = "",
) -> DataFrame:
    """Catalog rows whose column_name is listed, in whichever selected tables have it.

    An empty list keeps every column. A selection that matches nothing raises EmptySelectionError, so
    a mistyped name never turns into an empty report.
    """
    selected = select_table(catalog, table_schema, table_name)
    names = parse_column_list(table_columns)
    if names:
        selected = selected.where(F.col("column_name").isin(names))
    if selected.isEmpty():
        raise EmptySelectionError(
            f"the catalog has no column for schemas {sorted(_schemas(table_schema))}, "
            f"table {table_name or 'any'}, columns {names or 'any'}"
        )
    return selected
