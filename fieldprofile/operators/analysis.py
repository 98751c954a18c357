"""Analyses read from profile metrics: roles, type mismatches, completeness, breakdowns,
correlations, exceptions to a type, and stored reports against the catalog or a fresh report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import (
    NUMERIC_REGEX,
    TIMESTAMP_PATTERN,
    qcol,
    ratio_half_up,
    text_form,
    truncated_pattern,
)
from fieldprofile.report import KEY, REPORT_COLUMNS, REPORT_TYPES

TEXT_TYPES = ("char", "varchar", "text")
NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", "double")
TIME_TYPES = ("datetime", "timestamp")


def column_roles(metrics: DataFrame) -> DataFrame:
    """Classify columns from rec_count, fill_count and cardinality.

    empty: nothing filled; key: every cell filled and distinct; constant: one distinct value;
    other: the rest. The first rule that holds wins.
    """
    role = (
        F.when(F.col("fill_count") == 0, "empty")
        .when(
            (F.col("fill_count") == F.col("rec_count")) & (F.col("cardinality") == F.col("rec_count")),
            "key",
        )
        .when(F.col("cardinality") == 1, "constant")
        .otherwise("other")
    )
    return metrics.select("*", role.alias("role"))


def declared_type_mismatch(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columns whose declared catalog type disagrees with the type their values show.

    Text types flagged numeric or timestamp; number types not numeric; time types not
    timestamp.
    """
    declared = catalog.select(
        "table_schema", "table_name", F.col("column_name").alias("field"), "data_type"
    )
    joined = metrics.join(declared, ["table_schema", "table_name", "field"], "inner")
    dt = F.lower(F.col("data_type"))
    mismatch = (
        (dt.isin(*TEXT_TYPES) & ((F.col("is_numeric") == 1) | (F.col("is_timestamp") == 1)))
        | (dt.isin(*NUMBER_TYPES) & (F.col("is_numeric") == 0))
        | (dt.isin(*TIME_TYPES) & (F.col("is_timestamp") == 0))
    )
    return joined.where(mismatch).select(
        "table_schema", "table_name", "field", "data_type", "is_numeric", "is_timestamp"
    )


def completeness_by_table(metrics: DataFrame, precision: int = 4) -> DataFrame:
    """Per table: rows, columns, fully filled and empty columns, and the overall fill share."""
    per_table = metrics.groupBy("table_schema", "table_name").agg(
        F.max("rec_count").alias("rec_count"),
        F.count(F.lit(1)).alias("column_count"),
        F.sum(F.when(F.col("fill_count") == F.col("rec_count"), 1).otherwise(0)).alias("full_columns"),
        F.sum(F.when(F.col("fill_count") == 0, 1).otherwise(0)).alias("empty_columns"),
        F.sum("fill_count").alias("_filled"),
    )
    return per_table.select(
        "table_schema",
        "table_name",
        F.col("rec_count").cast("long"),
        F.col("column_count").cast("long"),
        F.col("full_columns").cast("long"),
        F.col("empty_columns").cast("long"),
        ratio_half_up(F.col("_filled"), F.col("rec_count") * F.col("column_count"), precision).alias(
            "fill_share"
        ),
    )


def cardinality_breakdown(
    values: DataFrame, metrics: DataFrame, max_cardinality: int = 20, precision: int = 4
) -> DataFrame:
    """Full value distribution of low-cardinality columns: (cid, value, n, share).

    values: (cid, value, n) truncated-value groups; metrics: (cid, rec_count, cardinality).
    """
    low = metrics.where(F.col("cardinality") <= max_cardinality).select("cid", "rec_count")
    return values.join(F.broadcast(low), "cid").select(
        "cid",
        "value",
        F.col("n").cast("long").alias("n"),
        ratio_half_up(F.col("n"), F.col("rec_count"), precision).alias("share"),
    )


def numeric_correlations(table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of the given numeric fields, in one pass.

    Values are the fields' text forms read as numbers. Returns (field_a, field_b, corr) with
    field_a before field_b in the given order; NULL when either field has no variance or there
    are fewer than two rows. Results are clamped to [-1, 1] against rounding.
    """
    if len(fields) < 2:
        return table.sparkSession.createDataFrame([], "field_a string, field_b string, corr double")
    types = {f.name: f.dataType for f in table.schema.fields}
    x = table.select(
        *[text_form(qcol(f), types[f]).try_cast("double").alias(f"x{i}") for i, f in enumerate(fields)]
    )
    pairs = [(i, j) for i in range(len(fields)) for j in range(i + 1, len(fields))]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.var_pop(f"x{i}").alias(f"v{i}") for i in range(len(fields))]
    aggs += [F.corr(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs]
    stats = x.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(fields[i]).alias("field_a"),
                    F.lit(fields[j]).alias("field_b"),
                    F.when(
                        (F.col("_n") >= 2) & (F.col(f"v{i}") > 0) & (F.col(f"v{j}") > 0),
                        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"c{i}_{j}"))),
                    ).alias("corr"),
                )
                for i, j in pairs
            ]
        )
    )
    return stats.select(rows.alias("p")).select("p.field_a", "p.field_b", "p.corr")


def stale_report_rows(report: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows whose (schema, table, field) matches no catalog column."""
    listed = catalog.select(
        "table_schema", "table_name", F.col("column_name").alias("field")
    ).distinct()
    return report.join(listed, ["table_schema", "table_name", "field"], "left_anti").select(
        "table_schema", "table_name", "field", "ver", "rec_count"
    )


def type_exceptions(cells: DataFrame, max_char_length: int) -> DataFrame:
    """Cells that keep a column from being numeric or a timestamp, by pattern.

    A column shows a type when more than half of its cells, but not all, have it. The other cells are
    counted by pattern, each with its smallest whole text: cid, shown_type, pattern, n, example. NULL
    cells form a group of their own.
    """
    pattern = truncated_pattern(F.col("v"), max_char_length)
    kind = F.when(F.col("v").rlike(NUMERIC_REGEX), "numeric").when(pattern == TIMESTAMP_PATTERN, "timestamp")
    kinds = cells.select("cid", "v", pattern.alias("pattern"), kind.alias("kind"))
    of_type = kinds.groupBy("cid").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("numeric", "timestamp")],
    )
    mostly = {k: (2 * F.col(k) > F.col("rows")) & (F.col(k) < F.col("rows")) for k in ("numeric", "timestamp")}
    shown = of_type.select(
        "cid", F.when(mostly["numeric"], "numeric").when(mostly["timestamp"], "timestamp").alias("shown_type")
    ).where(F.col("shown_type").isNotNull())
    return (
        kinds.join(F.broadcast(shown), "cid")
        .where(~F.col("kind").eqNullSafe(F.col("shown_type")))
        .groupBy("cid", "shown_type", "pattern")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("example"))
    )


def _differs(fresh: Column, stored: Column, data_type: str) -> Column:
    same = fresh.eqNullSafe(stored)
    if data_type == "double":
        largest = F.greatest(F.abs(fresh), F.abs(stored))
        near = (largest < float("inf")) & (F.abs(fresh - stored) <= 1e-6 * largest)
        same = same | F.coalesce(near, F.lit(False))
    return ~same


def report_drift(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a fresh report with a stored one: a row per stored row, and per fresh row without one.

    status is new, dropped, changed or same; changed_metrics names the report columns that differ
    (doubles by more than a millionth), in report order.
    """
    metrics = [name for name in REPORT_COLUMNS if name not in ("ver", *KEY)]

    def packed(report: DataFrame, name: str) -> DataFrame:
        return report.select(*KEY, F.struct(*[F.col(m).cast(REPORT_TYPES[m]).alias(m) for m in metrics]).alias(name))

    both = packed(fresh, "fresh").join(packed(stored, "stored"), list(KEY), "full")
    new, old = F.col("fresh"), F.col("stored")
    changed = F.array_compact(
        F.array(*[F.when(_differs(new[m], old[m], REPORT_TYPES[m]), F.lit(m)) for m in metrics])
    )
    matched = new.isNotNull() & old.isNotNull()
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "dropped")
        .when(F.size("changed_metrics") > 0, "changed")
        .otherwise("same")
    )
    return both.withColumn("changed_metrics", F.when(matched, changed)).select(
        *KEY,
        status.alias("status"),
        "changed_metrics",
        *[(new[m] - old[m]).alias(f"{m}_change") for m in ("rec_count", "fill_rate", "cardinality")],
    )
