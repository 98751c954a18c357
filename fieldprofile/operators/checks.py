"""Data checks: each returns a DataFrame of violations (empty means passed) or a summary.

The checks scan and shuffle as little as they can: null counts are one partial aggregation;
whole rows are counted by digest; column sets are first judged on 64-bit hashes, and only rows that
share a hash are compared on their full values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldprofile.functions.text import qcol, text_form


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of a column held by more than one row: (value, n), value in text form."""
    dtype = df.schema[column].dataType
    return (
        df.select(text_form(qcol(column), dtype).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL (the empty string is not NULL)."""
    return df.where(qcol(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL cells per column, in one pass: (column_name, null_rows)."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    sums = df.agg(
        *[F.sum(F.when(qcol(c).isNull(), 1).otherwise(0)).alias(str(i)) for i, c in enumerate(columns)]
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias("null_rows"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return sums.select(pairs.alias("p")).select("p.column_name", "p.null_rows")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of the columns held by more than one row, with n; NULLs compare equal."""
    return (
        df.groupBy(*[qcol(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal for rows equal in every column, NULL to NULL and NaN to NaN.

    Each cell enters as its text form behind its length, so cells cannot run into one another.
    """
    parts = []
    for f in df.schema.fields:
        text = text_form(qcol(f.name), f.dataType)
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Whole-row repeats of a table: one row with rec_count, distinct_rows, repeated_groups.

    The table is read once and its rows are counted by digest, first within each task, so only
    32 bytes of each different row are shuffled and many copies of one row burden no task.
    """
    per_row = df.select(row_digest(df).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rec_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )


def minimal_unique_sets(
    df: DataFrame,
    columns: Sequence[str],
    max_size: int = 3,
    distinct_counts: Sequence[int] | None = None,
    row_count: int | None = None,
) -> list[tuple[str, ...]]:
    """Every minimal set of up to max_size columns whose values identify each row.

    Level by level, a set is tested only when none of its subsets is unique. Per level, each
    candidate contributes a 64-bit hash of its cells' text forms, and all candidates are
    grouped in one shuffle by (candidate, hash); a candidate whose hashes are all distinct is
    unique. For the others, the rows of their rarest repeated hash are compared in full: two equal
    ones settle it, and only a collision calls for comparing all rows. With distinct_counts (per column, NULL counted as a
    value) and row_count, a set whose counts multiply to fewer than row_count cannot be unique
    and is dropped without a shuffle. Returns sets in the given column order.
    """
    if repeated_rows(df).first()["repeated_groups"] > 0:
        return []  # two equal rows agree on every column set
    types = {f.name: f.dataType for f in df.schema.fields}
    text = df.select(
        *[text_form(qcol(c), types[c]).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    unique: list[tuple[int, ...]] = []
    for size in range(1, max_size + 1):
        candidates = [
            combo
            for combo in combinations(range(len(columns)), size)
            if not any(set(u) <= set(combo) for u in unique)
            and _may_be_unique(combo, distinct_counts, row_count)
        ]
        if not candidates:
            continue
        found = _unique_candidates(text, candidates)
        unique.extend(found)
    return [tuple(columns[i] for i in combo) for combo in unique]


def _may_be_unique(combo, distinct_counts, row_count) -> bool:
    if distinct_counts is None or row_count is None:
        return True
    product = 1
    for i in combo:
        product *= distinct_counts[i]
        if product >= row_count:
            return True
    return False


def _cell_key(i: int):
    # The NULL flag keeps (NULL, 'x') apart from ('x', NULL) in the hash.
    return [F.col(f"c{i}").isNull(), F.coalesce(F.col(f"c{i}"), F.lit(""))]


def _unique_candidates(text: DataFrame, candidates: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    hashed = [F.xxhash64(*[part for i in combo for part in _cell_key(i)]) for combo in candidates]
    hashes = text.select(*[h.alias(str(k)) for k, h in enumerate(hashed)])
    long = hashes.unpivot([], hashes.columns, "k", "h")
    repeated = (
        long.groupBy("k", "h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    )
    # One row per candidate with a repeated hash: bounded by the number of candidates.
    rarest = {int(r.k): r.h for r in repeated.groupBy("k").agg(F.min_by("h", "n").alias("h")).collect()}
    settled = _with_equal_rows(text, candidates, {k: hashed[k] == h for k, h in rarest.items()})
    # What is left had rows that share a hash but differ.
    collided = {k: F.lit(True) for k in rarest if k not in settled}
    settled |= _with_equal_rows(text, candidates, collided)
    return [combo for k, combo in enumerate(candidates) if k not in settled]


def _with_equal_rows(text: DataFrame, candidates: list[tuple[int, ...]], conditions: dict[int, Column]) -> set[int]:
    """Candidates for which two of the rows that meet their condition have equal cells."""
    if not conditions:
        return set()
    tuples = [
        F.when(condition, F.struct(F.lit(k).alias("k"), F.array(*[F.col(f"c{i}") for i in candidates[k]]).alias("t")))
        for k, condition in conditions.items()
    ]
    cells = text.select(F.explode(F.array(*tuples)).alias("p")).where(F.col("p").isNotNull())
    equal = cells.groupBy("p.k", "p.t").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return {int(r.k) for r in equal.select("k").distinct().collect()}


class AssertionResult:
    PASS = "pass"
    FAIL = "fail"
    ERROR = "error"


def run_report_assertions(spark: SparkSession, report: DataFrame, key: Sequence[str]) -> DataFrame:
    """The stored report's declared assertions: (test_name, status, failures).

    unique_id and not_null_id test a column named id; unique_combination tests the key. A
    check on a column the report lacks is reported as error with NULL failures.
    """
    present = set(report.columns)
    results = []
    if "id" in present:
        results.append(("unique_id", check_unique_combination(report, ["id"]).where(F.col("id").isNotNull()).count()))
        results.append(("not_null_id", check_not_null(report, "id").count()))
    else:
        results.append(("unique_id", None))
        results.append(("not_null_id", None))
    name = "unique_combination_" + "_".join(key)
    if all(k in present for k in key):
        results.append((name, check_unique_combination(report, key).count()))
    else:
        results.append((name, None))
    rows = [
        (
            test,
            AssertionResult.ERROR if n is None else (AssertionResult.PASS if n == 0 else AssertionResult.FAIL),
            n,
        )
        for test, n in results
    ]
    return spark.createDataFrame(rows, "test_name string, status string, failures bigint")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
