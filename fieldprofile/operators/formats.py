"""Formats of text columns: expressions that describe them, and rows that do not follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import qcol, text_form, truncated_pattern

#: Runs of digits and of letters; any other character stands alone.
PIECES = r"(?s)[0-9]+|[A-Z]+|[a-z]+|."
PUNCTUATION = r"[!-/:-@\[-`{-~]"


def column_formats(cells: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Expressions for the common formats of each column: (cid, expression, matched_rows, share).

    A cell is cut into runs of digits, capitals and small letters, and single other characters. Cells
    whose pieces agree in number and kind have the same format; those of at least least_share of the
    column's filled cells are described. A run that never changes stands as it is, others as a class with
    their least and greatest length, so that the expression matches just the cells of its format.

    Formats are first counted by hash. Only cells of the common ones, at most 1 / least_share a column,
    are then looked at piece by piece.
    """
    pieces = F.expr(f"regexp_extract_all(v, r'{PIECES}', 0)")
    kinds = F.transform("pieces", _kind)
    filled = cells.where("v IS NOT NULL AND v != ''").select("cid", pieces.alias("pieces"))
    filled = filled.select("cid", "pieces", F.xxhash64(kinds).alias("h1"), F.xxhash64(F.lit(1), kinds).alias("h2"))
    counted = filled.groupBy("cid", "h1", "h2").agg(F.count("*").alias("matched_rows"))
    totals = counted.groupBy("cid").agg(F.sum("matched_rows").alias("filled_rows"))
    common = (
        counted.join(F.broadcast(totals), "cid")
        .withColumn("share", F.col("matched_rows") / F.col("filled_rows"))
        .where(F.col("share") >= least_share)
        .drop("filled_rows")
    )
    # At most 1 / least_share rows for each column.
    described = (
        filled.join(F.broadcast(common), ["cid", "h1", "h2"])
        .select("cid", "h1", "h2", "matched_rows", "share", F.posexplode("pieces").alias("place", "piece"))
        .groupBy("cid", "h1", "h2", "matched_rows", "share", "place")
        .agg(
            F.min("piece").alias("least"),
            F.max("piece").alias("greatest"),
            F.min(F.length("piece")).alias("shortest"),
            F.max(F.length("piece")).alias("longest"),
        )
        .select("cid", "h1", "h2", "matched_rows", "share", F.struct("place", _expression().alias("part")).alias("p"))
    )
    ordered = F.array_sort(F.collect_list("p"))
    return described.groupBy("cid", "h1", "h2", "matched_rows", "share").agg(
        F.array_join(ordered["part"], "").alias("expression")
    ).select("cid", "expression", "matched_rows", "share")


def _kind(piece: Column) -> Column:
    return F.when(piece.rlike("^[0-9]"), "9").when(piece.rlike("^[A-Z]"), "AA").when(
        piece.rlike("^[a-z]"), "aa"
    ).otherwise(F.concat(F.lit("="), piece))


def _expression() -> Column:
    piece = F.col("least")
    size = F.format_string("{%d,%d}", "shortest", "longest")
    changing = F.when(piece.rlike("^[0-9]"), "[0-9]").when(piece.rlike("^[A-Z]"), "[A-Z]").otherwise("[a-z]")
    return (
        F.when(piece.rlike(f"^{PUNCTUATION}$"), F.concat(F.lit("\\"), piece))
        .when(piece == F.col("greatest"), piece)
        .otherwise(F.concat(changing, size))
    )


def unusual_fields(rows: DataFrame, history: DataFrame, least_share: float = 0.01, max_char_length: int = 100) -> DataFrame:
    """rows with unusual_fields: the columns whose pattern less than least_share of the history shares.

    NULL is a pattern of its own. Without a history nothing is unusual. A column has at most
    1 / least_share usual patterns, so they become part of the plan instead of a join.
    """

    def pattern(name: str) -> Column:
        text = truncated_pattern(text_form(qcol(name), types[name]), max_char_length)
        # The mark keeps NULL apart from every text.
        return F.coalesce(F.concat(F.lit("="), text), F.lit("NULL"))

    types = {f.name: f.dataType for f in rows.schema.fields}
    places = {str(i): name for i, name in enumerate(rows.columns)}
    patterns = history.select(*(pattern(name).alias(i) for i, name in places.items()))
    counted = patterns.unpivot([], list(places), "place", "pattern").groupBy("place", "pattern").agg(
        F.count("*").alias("n")
    )
    total = counted.groupBy("place").agg(F.sum("n").alias("total"))
    usual = counted.join(F.broadcast(total), "place").where(F.col("n") / F.col("total") >= least_share).collect()
    if not usual:
        return rows.withColumn("unusual_fields", F.array().cast("array<string>"))
    found = [
        F.when(~pattern(name).isin([r.pattern for r in usual if r.place == i]), F.lit(name)) for i, name in places.items()
    ]
    return rows.withColumn("unusual_fields", F.array_compact(F.array(*found)))
