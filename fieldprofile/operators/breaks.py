"""Find the days on which the share of filled cells of a column changed for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.functions.text import qcol, text_form

#: What a cut costs, in the units of the log likelihood. Chance alone rarely gains as much.
CUT_COST = 20.0
SCHEMA = "cid int, break_day date, rate_before double, rate_after double"


def fill_breaks(days: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """Cut each column's days into periods of steady fill: (cid, break_day, rate_before, rate_after).

    days has cid, day, n (cells) and filled, one row for each column and day. A period costs what its
    cells cost to encode at its own share of filled ones, a cut costs cut_cost, and the cheapest division
    counts; on a tie the one with fewer cuts, then with earlier ones. Rows without a day are left out.

    A column's days go to one task: a calendar bounds them, however many rows they stand for.
    """

    def cut(part: pa.Table) -> pa.Table:
        order = np.argsort(part.column("day").to_numpy())
        day = part.column("day").take(pa.array(order))
        n, filled = (part.column(name).to_numpy()[order].astype(float) for name in ("n", "filled"))
        cuts = best_cuts(n, filled, cut_cost)
        edges = [0, *cuts, len(n)]
        rates = [float(filled[a:b].sum() / n[a:b].sum()) for a, b in zip(edges, edges[1:], strict=False)]
        columns = [
            pa.array([part.column("cid")[0].as_py()] * len(cuts), pa.int32()),
            day.take(pa.array(cuts, pa.int64())),
            pa.array(rates[:-1][: len(cuts)], pa.float64()),
            pa.array(rates[1:], pa.float64()),
        ]
        return pa.table(columns, names=["cid", "break_day", "rate_before", "rate_after"])

    return days.where("day IS NOT NULL").groupBy("cid").applyInArrow(cut, SCHEMA)


def best_cuts(n: np.ndarray, filled: np.ndarray, cut_cost: float) -> tuple[int, ...]:
    """Where the periods after the first begin in the cheapest division."""
    total, full = (np.append(0, np.cumsum(x)) for x in (n, filled))
    costs, cuts = np.zeros(len(total)), [()] * len(total)
    for end in range(1, len(total)):
        cells, hits = total[end] - total[:end], full[end] - full[:end]
        whole = costs[:end] + _encoded(hits, cells) + _encoded(cells - hits, cells)
        whole[1:] += cut_cost
        # Sums that differ only by rounding are ties.
        ties = np.flatnonzero(whole <= whole.min() + 1e-9)
        ways = [cuts[begin] + ((int(begin),) if begin else ()) for begin in ties]
        pick = min(range(len(ties)), key=lambda i: (len(ways[i]), ways[i]))
        costs[end], cuts[end] = whole[ties[pick]], ways[pick]
    return cuts[-1]


def _encoded(some: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return -some * np.log(np.where(some > 0, some, 1) / np.where(some > 0, cells, 1))


def table_fill_breaks(rows: DataFrame, time_col: str, cut_cost: float = CUT_COST) -> DataFrame:
    """The lasting changes of fill of every column of a table: (field, break_day, rate_before, rate_after).

    Rows count on the day of time_col. Only one row of counts for each day leaves the tasks.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    texts = {str(i): text_form(qcol(name), types[name]) for i, name in enumerate(rows.columns)}
    daily = rows.groupBy(F.to_date(qcol(time_col)).alias("day")).agg(
        F.count("*").alias("n"), *(F.count_if(text.isNotNull() & (text != "")).alias(i) for i, text in texts.items())
    )
    days = daily.unpivot(["day", "n"], list(texts), "cid", "filled").withColumn("cid", F.col("cid").cast("int"))
    names = F.array(*map(F.lit, rows.columns))
    return fill_breaks(days, cut_cost).select(
        F.get(names, "cid").alias("field"), "break_day", "rate_before", "rate_after"
    )
