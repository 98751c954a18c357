"""Column formats and unusual rows against counts made cell by cell."""

import re
from collections import Counter, defaultdict

from fieldprofile.operators.formats import column_formats
from fieldprofile.plans import jobs


def expected_formats(cells):
    formats = defaultdict(list)
    for cell in filter(None, cells):
        pieces = re.findall(r"(?s)[0-9]+|[A-Z]+|[a-z]+|.", cell)
        formats[tuple(re.sub("^[0-9]+$", "9", re.sub("^[A-Z]+$", "AA", re.sub("^[a-z]+$", "aa", p))) for p in pieces)].append(pieces)
    filled = sum(map(len, formats.values()))
    found = []
    for rows in formats.values():
        parts = []
        for column in zip(*rows, strict=True):
            sizes, piece = [len(p) for p in column], column[0]
            if len(set(column)) == 1:
                parts.append("\\" + piece if re.match(r"[!-/:-@\[-`{-~]", piece) else piece)
            else:
                kind = "[0-9]" if piece[0].isdigit() else "[A-Z]" if piece[0].isupper() else "[a-z]"
                parts.append(f"{kind}{{{min(sizes)},{max(sizes)}}}")
        if len(rows) / filled >= 0.05:
            found.append(("".join(parts), len(rows), len(rows) / filled))
    return sorted(found)


def test_formats_of_odd_cells(spark):
    cells = ["PAY-001", "PAY-0002", "PAY-3", "a.b", "c.d", "é 1", "é 1", "中9", "X_y", "", None, "a\nb", "{1}", "A1" * 500, "👍"]
    got = column_formats(spark.createDataFrame([(1, c) for c in cells], "cid int, v string")).collect()
    assert sorted((r.expression, r.matched_rows, r.share) for r in got) == expected_formats(cells)
    for r in got:
        assert sum(bool(c and re.fullmatch(r.expression, c)) for c in cells) == r.matched_rows
    assert column_formats(spark.createDataFrame([], "cid int, v string")).count() == 0


def test_column_grammar_of_the_tables(spark, sf001):
    got = defaultdict(list)
    for r in jobs.column_grammar(spark, sf001).collect():
        got[r.table_name, r.field].append((r.expression, r.matched_rows, r.share))
    for table, field in (("payments", "payment_ref"), ("staff_members", "phone"), ("pay_records", "dept_no")):
        cells = [r[0] for r in spark.read.parquet(f"{sf001}/{table}.parquet").select(field).collect()]
        assert sorted(got[table, field]) == expected_formats(cells)


def test_rows_unlike_the_history_are_set_aside(spark):
    schema = "code string, n int, `a.b` string"
    history = [("A1", i % 10, None) for i in range(198)] + [("b2", 5, "x"), ("c3", 5, None)]
    load = [("Z9", 7, None), ("z9", 7, None), ("ZZ", 7, None), (None, 77, "q"), ("ZZ", 7, None), ("A1", None, "NULL")]

    def pattern(cell):
        return cell and re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", str(cell))))

    usual = [Counter(map(pattern, column)) for column in zip(*history, strict=True)]
    names = ["code", "n", "a.b"]
    want = [[n for n, c, u in zip(names, row, usual, strict=True) if u[pattern(c)] / 200 < 0.01] for row in load]
    frames = spark.createDataFrame(load, schema), spark.createDataFrame(history, schema)
    accepted, aside = jobs.screen_load(*frames)
    assert sorted(map(str, (tuple(r) for r in aside.collect()))) == sorted(
        str((*row, fields)) for row, fields in zip(load, want, strict=True) if fields
    )
    assert accepted.count() + aside.count() == len(load) and accepted.columns == names
    accepted, aside = jobs.screen_load(frames[0], frames[1].limit(0))
    assert (accepted.count(), aside.count()) == (len(load), 0)


def test_latest_load_is_split_without_loss(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pay_records.parquet")
    aside = jobs.screen_latest_load(spark, sf001)
    assert aside.columns == [*rows.columns, "unusual_fields"]
    years = {r[0] for r in aside.selectExpr("year(loaded_at)").distinct().collect()}
    assert years <= {rows.selectExpr("max(year(loaded_at))").first()[0]}
