"""Companion products, month close and exit survival: SQL comparison, and small tables worked by hand."""

import datetime as dt
import math

import pytest

from bizlens import jobs
from bizlens.plans import baskets, month_close, workforce
from tests.conftest import assert_same, data_dir

CASES = [
    (jobs.cross_sell_companions, baskets.CROSS_SELL_COMPANIONS_SQL),
    (jobs.month_close_restatement, month_close.MONTH_CLOSE_RESTATEMENT_SQL),
    (jobs.voluntary_exit_survival, workforce.VOLUNTARY_EXIT_SURVIVAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base)


def test_month_close_is_written_once(spark, tmp_path):
    first = jobs.month_close_restatement(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    files = sorted(tmp_path.rglob("*.parquet"))
    again = jobs.month_close_restatement(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    assert sorted(first) == sorted(again) and files == sorted(tmp_path.rglob("*.parquet"))
    for r in first:
        assert r.revenue_now == r.revenue_at_close + r.late_lines + r.late_status - r.removed


def test_survival_by_hand(spark):
    """Four people of one grade: exits after 1 and 2 months, a retirement after 1, one still there after 3."""
    day = dt.date
    hired = day(2024, 9, 30)
    people = spark.createDataFrame([(k, 1, hired) for k in range(4)], "emp_id long, grade_id short, hire_date date")
    gone = [(1, 0, day(2024, 10, 30), "voluntary"), (2, 1, day(2024, 11, 29), "retirement"), (3, 2, day(2024, 11, 30), "voluntary")]
    seps = spark.createDataFrame(gone, "sep_id long, emp_id long, sep_date date, sep_type string")
    grades = spark.createDataFrame([(1, "G1")], "grade_id short, grade_label string")
    h = workforce.WorkforceTables(None, grades, people, None, seps)
    got = workforce.voluntary_exit_survival(h).orderBy("tenure_months").collect()
    assert [(r.tenure_months, r.at_risk, r.exits) for r in got] == [(0, 4, 0), (1, 4, 1), (2, 2, 1), (3, 1, 0)]
    assert all(math.isclose(r.survival, x) for r, x in zip(got, (1, 0.75, 0.375, 0.375)))
