"""Find columns of a table that rise whenever another of its columns rises.

For each leading column the rows are dealt over range partitions and sorted there. A row breaks the order
when a row with a smaller leading value has a greater value in the other column, so all that a partition
has to know of those before it is their greatest values. These few numbers are found in a first pass and
handed on; a second pass counts the rows that break the order, for all other columns at once. Most pairs of a
large table are ruled out by some of its rows, so that only the others need all rows in order.

Rows of one leading value may lie in several partitions, so a value that many rows share holds up no task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldprofile.functions.text import qcol
from fieldprofile.session import materialize
from fieldprofile.sources.tables import ProfileSource, TableInput

SCHEMA = "table_schema string, table_name string, field_a string, field_b string, compared_rows long, breaking_rows long"
#: A pair is left out when more than one row in this many breaks its order.
ROWS_FOR_ONE_BREAK = 20
#: With more rows than this, some are sorted first: a row that breaks the order among them does so among all.
MANY_ROWS = 500_000
#: One row in this many. They must be able to hold more breaking rows than a pair may have.
FIRST_ROWS = 8


@dataclass(frozen=True)
class Edge:
    """What the rows so far say about the next ones: greatest values of every other column.

    last is the greatest leading value; below looks at rows with a smaller one only, top at all rows.
    None stands for no value yet.
    """

    last: object
    below: list
    top: list

    def then(self, after: Edge) -> Edge:
        """The edge after rows that follow these and have the edge `after` on their own."""
        if after.last is None:
            return self
        top = list(map(_greater, self.top, after.top))
        below = self.below if after.last == self.last else list(map(_greater, self.top, after.below))
        return replace(after, below=below, top=top)


def order_dependencies(source: ProfileSource) -> DataFrame:
    """Pairs of columns stored as numbers, dates or timestamps of which the second follows the first.

    Returns table_schema, table_name, field_a, field_b, compared_rows and breaking_rows, for pairs with at
    most 5% of breaking rows and two different values on each side. Rows that hold NULL or NaN in one of
    the two are not compared.
    """
    rows = []
    for table in source.tables:
        # One row at most for each pair of columns, whatever the data.
        for a, b, compared, breaking in table_orders(table):
            rows.append((table.table_schema, table.table_name, a, b, compared, breaking))
    return source.spark.createDataFrame(rows, SCHEMA)


def table_orders(table: TableInput) -> list[tuple[str, str, int, int]]:
    types = {f.name: f.dataType for f in table.frame.schema.fields}
    ranked = {name: value for name in table.fields if (value := _comparable(qcol(name), types[name])) is not None}
    fields = list(ranked)
    names = [f"c{i}" for i in range(len(fields))]
    rows = table.frame.select(*(value.alias(name) for value, name in zip(ranked.values(), names, strict=True)))
    found = []
    for i, lead in enumerate(names):
        compared = _compared_rows(rows, lead, [name for name in names if name != lead])
        if compared and max(compared.values()) > MANY_ROWS:
            broken = _breaking_rows(rows.sample(1 / FIRST_ROWS, seed=0), lead, list(compared))
            compared = {name: n for name, n in compared.items() if broken[name] * ROWS_FOR_ONE_BREAK <= n}
        if compared:
            for name, breaking in _breaking_rows(rows, lead, list(compared)).items():
                if breaking * ROWS_FOR_ONE_BREAK <= compared[name]:
                    found.append((fields[i], fields[int(name[1:])], compared[name], breaking))
    return found


def _comparable(c: Column, data_type: T.DataType) -> Column | None:
    """A value that sorts as the cell does, cheap to compare; None for types without an order of this kind."""
    if isinstance(data_type, T.IntegralType):
        return c.cast("long")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c.cast("double"))
    if isinstance(data_type, T.DecimalType):
        short = data_type.precision <= 18
        return (c * F.lit(10**data_type.scale).cast("decimal(19,0)")).cast("long") if short else c
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(data_type, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), c)
    return None


def _compared_rows(rows: DataFrame, lead: str, others: list[str]) -> dict[str, int]:
    """Rows with both values, for the columns that vary among such rows along with lead."""
    if not others:
        return {}
    stats = []
    for name in others:
        both = F.col(lead).isNotNull() & F.col(name).isNotNull()
        vary = [F.min(F.when(both, F.col(c))) != F.max(F.when(both, F.col(c))) for c in (lead, name)]
        stats.append(F.when(vary[0] & vary[1], F.count_if(both)).alias(name))
    return {name: n for name, n in rows.agg(*stats).first().asDict().items() if n}


def _breaking_rows(rows: DataFrame, lead: str, others: list[str]) -> dict[str, int]:
    ordered = materialize(
        rows.where(F.col(lead).isNotNull())
        .select(lead, *others, F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(lead, "row")
        .sortWithinPartitions(lead)
        .select(F.spark_partition_id().alias("part"), lead, *others)
    )
    start = Edge(None, [None] * len(others), [None] * len(others))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, edge = None, start
        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
                edge, _ = _walk(batch, edge)
        if part is not None:
            yield pa.record_batch([pa.array([part], pa.int32()), [pickle.dumps(edge)]], names=["part", "edge"])

    # A few numbers for each partition.
    ahead, before = start, {}
    for part, edge in sorted(ordered.mapInArrow(edges, "part int, edge binary").collect()):
        before[part] = ahead
        ahead = ahead.then(pickle.loads(edge))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, total = None, np.zeros(len(others), np.int64)
        for batch in batches:
            if batch.num_rows:
                edge, breaking = _walk(batch, edge or before[batch.column(0)[0].as_py()])
                total += breaking
        yield pa.record_batch([pa.array([n]) for n in total], names=others)

    counted = ordered.mapInArrow(count, ", ".join(f"{name} long" for name in others))
    return counted.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in others)).first().asDict()


def _walk(batch: pa.RecordBatch, edge: Edge) -> tuple[Edge, list[int]]:
    """The edge after some sorted rows, and how many of them break the order of each other column."""
    lead = batch.column(1).to_numpy(zero_copy_only=False)
    group = np.searchsorted(lead, lead, "left")
    later = group > 0
    below, top, breaking = [], [], []
    for column, old_below, old_top in zip(batch.columns[2:], edge.below, edge.top, strict=True):
        first = old_below if edge.last is not None and lead[0] == edge.last else old_top
        here = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        value = column.drop_null().to_numpy(zero_copy_only=False)
        greatest = np.maximum.accumulate(value)
        # How many values belong to rows with a smaller leading value.
        smaller = np.searchsorted(here, group[here])
        wrong = np.zeros(len(value), bool)
        inner = smaller > 0
        wrong[inner] = value[inner] < greatest[smaller[inner] - 1]
        for rows, limit in ((~later[here], first), (later[here], old_top)):
            if limit is not None:
                wrong |= rows & (value < limit).astype(bool)
        breaking.append(int(wrong.sum()))
        ahead = int(np.searchsorted(here, group[-1]))
        below.append(_greater(old_top if group[-1] else first, greatest[ahead - 1] if ahead else None))
        top.append(_greater(old_top, greatest[-1] if len(value) else None))
    return Edge(lead[-1], below, top), breaking


def _greater(a: object, b: object) -> object:
    return a if b is None else b if a is None else max(a, b)
