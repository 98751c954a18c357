"""The stored report read by name."""

from fieldprofile.plans import jobs


def test_name_follows_every_run(spark, data_root):
    got = jobs.report_read_by_name(spark, f"{data_root}/sf0.001", name="report_of_the_test").drop("ver").collect()
    by_run = {n: {(r.table_schema, r.table_name, r.field): tuple(r)[1:] for r in got if r.run == n} for n in (1, 2, 3)}
    assert len(got) == sum(map(len, by_run.values()))
    assert {key[0] for key in by_run[1]} == {"staff"} and {key[0] for key in by_run[2]} == {"staff", "store"}
    assert len(by_run[2]) == 41 and by_run[1].items() <= by_run[2].items()
    assert {key[1] for key in by_run[3]} == {"departments"} and by_run[3].items() <= by_run[1].items()
    assert spark.table("report_of_the_test").count() == len(by_run[3])
