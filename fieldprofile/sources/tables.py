"""Profile sources: the tables and columns of one run, as Spark DataFrames.

A ProfileSource holds, for every selected table, the DataFrame that reads it and the exact
names of the columns to profile. It gives each column an integer id and builds the long
"cell" frame (cid, v) in which column names have become data, so one plan serves any number
of columns and tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldprofile.functions.text import qcol, text_form
from fieldprofile.sources.catalog import select_columns

TableLoader = Callable[[str, str], DataFrame]

COLUMNS_SCHEMA = (
    "cid int, tid int, table_schema string, table_name string, field string, "
    "ordinal_position int"
)


class MissingColumnError(ValueError):
    """Raised when the catalog lists a column that the table's data does not have."""


def parquet_table_loader(spark: SparkSession, base_dir: str, suffix: str = ".parquet") -> TableLoader:
    """Loader for tables stored as `<base_dir>/<table_name><suffix>`, whatever their schema."""

    def load(table_schema: str, table_name: str) -> DataFrame:
        return spark.read.parquet(f"{base_dir.rstrip('/')}/{table_name}{suffix}")

    return load


def spark_table_loader(spark: SparkSession) -> TableLoader:
    """Loader for tables and views of the session catalog, `<schema>.<table>`."""

    def load(table_schema: str, table_name: str) -> DataFrame:
        return spark.table(f"`{table_schema}`.`{table_name}`")

    return load


@dataclass
class TableInput:
    """One table of a run: its DataFrame and the columns to profile, in ordinal order."""

    table_schema: str
    table_name: str
    frame: DataFrame
    fields: list[str]
    ordinals: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        if not self.ordinals:
            self.ordinals = list(range(1, len(self.fields) + 1))

    def stored_types(self) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in self.frame.schema.fields}


@dataclass
class ColumnInfo:
    cid: int
    tid: int
    table_schema: str
    table_name: str
    field: str
    ordinal_position: int


class ProfileSource:
    """The tables and columns of one profiling run."""

    def __init__(self, spark: SparkSession, tables: Iterable[TableInput]):
        self.spark = spark
        self.tables = list(tables)
        self.columns: list[ColumnInfo] = []
        for tid, table in enumerate(self.tables):
            names = {f.name: f for f in table.frame.schema.fields}
            missing = [name for name in table.fields if name not in names]
            if missing:
                raise MissingColumnError(
                    f"{table.table_schema}.{table.table_name} has no column {missing}"
                )
            for name, ordinal in zip(table.fields, table.ordinals):
                self.columns.append(
                    ColumnInfo(len(self.columns), tid, table.table_schema, table.table_name, name, ordinal)
                )

    # ------------------------------------------------------------------ constructors
    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        catalog: DataFrame,
        loader: TableLoader,
        table_schema: str | Iterable[str],
        table_name: str = "",
        table_columns: str | Iterable[str] | None = None,
    ) -> ProfileSource:
        """Columns discovered from a catalog; only the selected tables are ever read.

        The selected catalog rows are metadata (one per column) and are brought to the driver
        to plan the run; table data stays on the executors.
        """
        selected = select_columns(catalog, table_schema, table_columns, table_name)
        rows = (
            selected.select("table_schema", "table_name", "column_name", "ordinal_position")
            .dropDuplicates(["table_schema", "table_name", "column_name"])
            .collect()
        )
        by_table: dict[tuple[str, str], list[tuple[int, str]]] = {}
        for row in rows:
            by_table.setdefault((row.table_schema, row.table_name), []).append(
                (row.ordinal_position, row.column_name)
            )
        tables = []
        for (schema, name), cols in sorted(by_table.items()):
            cols.sort(key=lambda c: (c[0] is None, c[0], c[1]))
            tables.append(
                TableInput(
                    schema,
                    name,
                    loader(schema, name),
                    [c[1] for c in cols],
                    [c[0] if c[0] is not None else i + 1 for i, c in enumerate(cols)],
                )
            )
        return cls(spark, tables)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: Mapping[tuple[str, str], DataFrame],
        columns: Iterable[str] | None = None,
    ) -> ProfileSource:
        """Every column (or the listed ones) of DataFrames keyed by (schema, table)."""
        wanted = list(columns) if columns is not None else None
        tables = []
        for (schema, name), frame in frames.items():
            fields = [f.name for f in frame.schema.fields]
            ordinals = list(range(1, len(fields) + 1))
            if wanted is not None:
                pairs = [(f, o) for f, o in zip(fields, ordinals) if f in wanted]
                fields, ordinals = [p[0] for p in pairs], [p[1] for p in pairs]
            if fields:
                tables.append(TableInput(schema, name, frame, fields, ordinals))
        return cls(spark, tables)

    # ------------------------------------------------------------------ views
    def columns_frame(self) -> DataFrame:
        """One row per profiled column: cid, tid, table_schema, table_name, field, ordinal."""
        rows = [
            (c.cid, c.tid, c.table_schema, c.table_name, c.field, c.ordinal_position)
            for c in self.columns
        ]
        return self.spark.createDataFrame(rows, COLUMNS_SCHEMA)

    def table_columns(self, tid: int) -> list[ColumnInfo]:
        return [c for c in self.columns if c.tid == tid]

    def typed_cells(self, table: TableInput) -> DataFrame:
        """The profiled columns of one table, each renamed to its cid and turned to text."""
        tid = self.tables.index(table)
        types = {f.name: f.dataType for f in table.frame.schema.fields}
        return table.frame.select(
            *[
                text_form(qcol(c.field), types[c.field]).alias(str(c.cid))
                for c in self.table_columns(tid)
            ]
        )

    def cells(self) -> DataFrame:
        """Every cell of every profiled column as (cid int, v string); NULL cells are kept.

        Columns are renamed to their ids before the unpivot, so names with dots, backticks
        or reserved words are harmless. Each table is scanned once for all its columns, and
        the per-table unpivots are unioned so all tables scan in the same stage.
        """
        parts = []
        for table in self.tables:
            wide = self.typed_cells(table)
            if not wide.columns:
                continue
            parts.append(
                wide.unpivot([], wide.columns, "cid", "v").select(
                    F.col("cid").cast("int").alias("cid"), F.col("v")
                )
            )
        if not parts:
            return self.spark.createDataFrame([], "cid int, v string")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def spread(self) -> ProfileSource:
        """The same tables with their rows dealt out anew, in parts of even size.

        Spark never splits a row group of a file, and the different values of a large one fill a task's memory.
        """
        return ProfileSource(
            self.spark,
            [replace(t, frame=t.frame.select(*map(qcol, t.fields)).hint("rebalance")) for t in self.tables],
        )

    def only(self, keys: Iterable[tuple[str, str, str]]) -> ProfileSource:
        """The same tables with only the columns named by (schema, table, field)."""
        wanted = set(keys)
        tables = []
        for tid, table in enumerate(self.tables):
            kept = [c for c in self.table_columns(tid) if (c.table_schema, c.table_name, c.field) in wanted]
            if kept:
                fields, ordinals = [c.field for c in kept], [c.ordinal_position for c in kept]
                tables.append(TableInput(table.table_schema, table.table_name, table.frame, fields, ordinals))
        return ProfileSource(self.spark, tables)

    def with_keys(self, frame: DataFrame, cols: Iterable[str] = ("table_schema", "table_name", "field")) -> DataFrame:
        """Attach the column key to a frame keyed by cid, whose rows stay where they are.

        Spark doesn't know how small the list of columns is, so it is told to broadcast it. Otherwise all
        rows of a column would be sent to one task.
        """
        keys = self.columns_frame().select("cid", *cols)
        return F.broadcast(keys).join(frame, "cid", "inner")
