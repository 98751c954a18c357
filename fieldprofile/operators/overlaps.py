"""Find pairs of columns that share most of their values, without joining the values.

Every column is summed up twice in passes that combine rows before the shuffle. A theta sketch estimates how
many values two columns share; it is exact for up to some ten thousand of them. A signature, the least hash
in each of a fixed number of ranges, tells which columns are worth comparing: two columns that share half of
their values agree in about half of the ranges. So the shuffles grow with the number of columns, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.operators.approx import THETA_LG_ENTRIES
from fieldprofile.session import materialize

#: Ranges of a signature. That columns with an overlap of one half agree in none of them is out of the question.
SIGNATURE_RANGES = 256
LEAST_OVERLAP = 0.5


def overlapping_columns(cells: DataFrame, least: float = LEAST_OVERLAP) -> DataFrame:
    """Pairs of columns of (cid, v) by shared values over all values of the two: cid_a, cid_b, overlap; cid_a < cid_b.

    NULL and the empty text are no values. An estimate is exact up to 2 ** THETA_LG_ENTRIES values, and has a
    standard error of about 0.004 beyond.
    """
    values = cells.where("v IS NOT NULL AND v != ''")
    digest = F.xxhash64("v")
    signatures = materialize(
        values.groupBy("cid", F.pmod(digest, F.lit(SIGNATURE_RANGES)).alias("range")).agg(F.min(digest).alias("least"))
    )
    sketches = materialize(values.groupBy("cid").agg(F.theta_sketch_agg("v", THETA_LG_ENTRIES).alias("sketch")))
    a, b = (signatures.select(F.col("cid").alias(f"cid_{side}"), "range", "least") for side in "ab")
    agreeing = a.join(b, ["range", "least"]).where("cid_a < cid_b").select("cid_a", "cid_b").distinct()
    for side in "ab":
        agreeing = agreeing.join(sketches.toDF(f"cid_{side}", f"sketch_{side}"), f"cid_{side}")
    shared, either = (
        F.theta_sketch_estimate(combine("sketch_a", "sketch_b")) for combine in (F.theta_intersection, F.theta_union)
    )
    return agreeing.select("cid_a", "cid_b", (shared / either).alias("overlap")).where(F.col("overlap") >= least)
