"""Profile tables that live in a relational database, read over JDBC in parallel partitions.

The column list comes from the database's own information_schema.columns (or any catalog
DataFrame). Each table is read in num_partitions ranges of a numeric split column (by default
its first column), so executors read in parallel; the bounds come from one small MIN/MAX query
per table and only balance the ranges, rows outside them still land in the first or last one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldprofile.sources.tables import ProfileSource, TableLoader

SplitColumn = Callable[[str, str], str | None]


def quoter(spark: SparkSession, url: str) -> Callable[[str], str]:
    """Quotes names the way the URL's database does: MySQL, for one, reads double quotes as text."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier


def split_options(column: str, low: object, high: object, partitions: int) -> dict[str, str]:
    """Reader options for ranges of a column; as text, bounds can be numbers, dates or timestamps."""
    return {
        "partitionColumn": column,
        "lowerBound": str(low),
        "upperBound": str(high),
        "numPartitions": str(partitions),
    }


def jdbc_catalog(spark: SparkSession, url: str, properties: Mapping[str, str]) -> DataFrame:
    """The database's information_schema.columns, in the catalog shape used by sources."""
    query = (
        "(SELECT table_schema, table_name, column_name, ordinal_position, data_type, "
        "data_type AS column_type, is_nullable FROM information_schema.columns) AS catalog_columns"
    )
    return spark.read.jdbc(url, query, properties=dict(properties))


def jdbc_table_loader(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    num_partitions: int = 8,
    split_column: SplitColumn | None = None,
) -> TableLoader:
    """Loader reading `<schema>.<table>` over JDBC, split on a numeric or date column when one is given.

    split_column(schema, table) names the column to split on; by default the table's first
    column is used when it is a number, date or timestamp, and the table is read as one partition otherwise.
    """

    def load(table_schema: str, table_name: str) -> DataFrame:
        quote = quoter(spark, url)
        dbtable = f"{quote(table_schema)}.{quote(table_name)}"
        whole = spark.read.jdbc(url, dbtable, properties=dict(properties))
        column = split_column(table_schema, table_name) if split_column else whole.schema.fields[0].name
        if column is None or whole.schema[column].dataType.typeName() not in (
            "integer", "long", "short", "byte", "decimal", "double", "float", "date", "timestamp"
        ):
            return whole
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({quote(column)}) AS lo, MAX({quote(column)}) AS hi FROM {dbtable}) AS b",
            properties=dict(properties),
        ).first()
        if bounds is None or bounds.lo is None:
            return whole
        ranges = split_options(quote(column), bounds.lo, bounds.hi, num_partitions)
        return spark.read.options(**ranges).jdbc(url, dbtable, properties=dict(properties))

    return load


def jdbc_source(
    spark: SparkSession,
    url: str,
    table_schema: str,
    properties: Mapping[str, str],
    table_name: str = "",
    table_columns=None,
    catalog: DataFrame | None = None,
    num_partitions: int = 8,
) -> ProfileSource:
    """Catalog-selected tables of a database schema, each read in parallel partitions."""
    return ProfileSource.from_catalog(
        spark,
        catalog if catalog is not None else jdbc_catalog(spark, url, properties),
        jdbc_table_loader(spark, url, properties, num_partitions),
        table_schema,
        table_name,
        table_columns,
    )
