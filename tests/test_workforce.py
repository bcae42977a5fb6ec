"""Workforce reports against independent DuckDB statements, on clean and dirty tables."""

import pytest

from bizlens import jobs
from bizlens.plans import workforce
from tests.conftest import assert_same, data_dir

CASES = [
    ("headcount_vs_cap", jobs.headcount_vs_cap, workforce.HEADCOUNT_VS_CAP_SQL),
    ("salary_benchmark", jobs.salary_benchmark, workforce.SALARY_BENCHMARK_SQL),
    ("department_attrition", jobs.department_attrition, workforce.DEPARTMENT_ATTRITION_SQL),
    ("tenure_band_attrition", jobs.tenure_band_attrition, workforce.TENURE_BAND_ATTRITION_SQL),
    ("performance_trend", jobs.performance_trend, workforce.PERFORMANCE_TREND_SQL),
    ("salary_quartiles", jobs.salary_quartiles, workforce.SALARY_QUARTILES_SQL),
    ("hire_cohort_retention", jobs.hire_cohort_retention, workforce.HIRE_COHORT_RETENTION_SQL),
    ("gender_pay_gap", jobs.gender_pay_gap, workforce.GENDER_PAY_GAP_SQL),
    ("exit_reasons", jobs.exit_reasons, workforce.EXIT_REASONS_SQL),
    ("rolling_attrition", jobs.rolling_attrition, workforce.ROLLING_ATTRITION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base, ordered=True)


def test_distributed_positions_at_larger_scale(spark):
    """Quartiles and running shares stay exact when groups span several ranges."""
    from bizlens.plans import sales

    base = data_dir("sf0.1")
    assert_same(jobs.salary_quartiles(spark, base), workforce.SALARY_QUARTILES_SQL, base, ordered=True)
    assert_same(jobs.sku_abc_tiers(spark, base), sales.SKU_ABC_TIERS_SQL, base)


def test_exit_reasons_collation(spark):
    # Made-up separations whose reasons differ only in case and accents.
    emps = spark.createDataFrame([(1, "Zoë"), (2, "zoe"), (3, "Adam")], "emp_id bigint, full_name string")
    seps = spark.createDataFrame(
        [(1, 1, "Café closed", "voluntary"), (2, 2, "cafe CLOSED", "voluntary"), (3, 3, None, "voluntary")],
        "sep_id bigint, emp_id bigint, reason string, sep_type string",
    )
    h = workforce.WorkforceTables(None, None, emps, None, seps)
    exact = workforce.exit_reasons(h).collect()
    assert len(exact) == 3
    folded = workforce.exit_reasons(h, collation="UNICODE_CI_AI").collect()
    assert [r.frequency for r in folded] == [2, 1] and folded[0].pct_of_all_exits == 66.7
