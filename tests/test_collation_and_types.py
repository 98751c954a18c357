"""Profiles blind to case and accents, declared types, and limits other than the usual ones."""

from pyspark.sql import functions as F

from fieldprofile.operators.collation import COLLATION, collated_groups, collated_profile
from fieldprofile.options import ProfileOptions
from fieldprofile.plans import jobs
from fieldprofile.plans.profile import Profiler
from fieldprofile.sources.tables import ProfileSource


def test_case_and_accents_do_not_count(spark):
    cells = ["Card", "card", "CARD", "Card ", "é1", "E2", "É1", "e1", None, None, "", "b" * 101, "B" * 100 + "c"]
    got = collated_profile(spark.createDataFrame([(1, c) for c in cells] + [(2, None)], "cid int, v string")).collect()
    rows = {r.cid: r for r in got}
    # Groups: card (3), 'Card ', e1 (3), e2, '', and the two long texts, which differ in their end.
    assert rows[1].cardinality == 7
    # The long texts are equal once cut. Groups of one size come by their least member, NULL first and unseen.
    assert rows[1].modes == f"CARD, e1, {'B' * 100}..., "
    # aaaa (3), then NULL, a9, the long ones and those with an accented e (2 each), then '' and 'aaaa '.
    assert rows[1].popular_patterns == f"aaaa, a9, {'a' * 100}..., É9"
    assert rows[1].rare_patterns == f", aaaa , a9, {'a' * 100}..."
    assert (rows[2].cardinality, rows[2].modes, rows[2].rare_patterns) == (0, None, None)


def test_groups_are_those_of_the_collation(spark):
    plain = [chr(i) for i in range(32, 127)]
    plain += [a + b for a in "aZ-. 1" for b in "Az_' 2"]
    rows = [(1, t, 1) for t in plain] + [(2, t, 1) for t in [*plain, "\uff11", "\u00c4", "a\n", "\x01", "stra\u00dfe", "STRASSE"]]
    texts = spark.createDataFrame([*rows, (1, None, 3)], "cid int, text string, n int")
    got = {tuple(r) for r in collated_groups(texts).select("cid", "n", "shown").collect()}
    compared = texts.groupBy("cid", F.collate("text", COLLATION).alias("g")).agg(F.sum("n"), F.min("text"))
    assert got == {tuple(r)[0:1] + tuple(r)[2:] for r in compared.collect()}
    assert (1, 3, None) in got


def test_declared_types_against_flags(spark, sf001):
    got = {(r.table_name, r.field): (r.data_type, r.is_numeric, r.is_timestamp)
           for r in jobs.declared_type_mismatch(spark, sf001).collect()}
    declared = {(r.table_name, r.column_name): r.data_type.lower()
                for r in spark.read.parquet(f"{sf001}/catalog_columns.parquet").collect()}
    flags = Profiler(jobs.source(spark, sf001)).metrics().collect()
    want = {}
    for r in flags:
        kind = declared[r.table_name, r.field]
        text, number = kind in ("char", "varchar", "text"), kind not in ("char", "varchar", "text", "date", "datetime", "timestamp")
        time = kind in ("datetime", "timestamp")
        if text and (r.is_numeric or r.is_timestamp) or number and not r.is_numeric or time and not r.is_timestamp:
            want[r.table_name, r.field] = (kind, r.is_numeric, r.is_timestamp)
    assert got == want and got


def test_limits_of_a_profile(spark):
    rows = [(t, x) for t, x in zip(["a" * 25, "a" * 24 + "b", "é" * 11, "x", "x", "y1", "z-2", ""], [1, 2, 2, 2, 1, 1, 1, 4],
                                   strict=True)]
    source = ProfileSource.from_frames(spark, {("s", "t"): spark.createDataFrame(rows, "v string, x int")})
    options = ProfileOptions(max_char_length=20, max_modes=3, max_patterns=8, precision=2)
    v, x = sorted(Profiler(source, options).profile().collect(), key=lambda r: r.field)
    # 'é' takes two bytes, so eleven are over the limit of 20 bytes and keep all their characters.
    assert v.modes == f"{'a' * 20}..., x, "
    assert (v.cardinality, v.max_length, v.fill_rate, v.ave_length) == (7, 25, 0.88, 9.88)
    assert v.popular_patterns == f"a, {'a' * 20}..., , a-9, a9, {'é' * 11}..."
    assert (x.numeric_mean, x.numeric_std_dev) == (1.75, 0.97)
