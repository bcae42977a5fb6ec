"""Dashboard datasets and further sales views against DuckDB statements and exact counts."""

import pytest

from bizlens import jobs
from bizlens.plans import dashboard, sales
from bizlens.plans.sales import SalesTables
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("region_month_rollup", jobs.region_month_rollup, dashboard.REGION_MONTH_ROLLUP_SQL, False),
    ("region_kpis", jobs.region_kpis, dashboard.REGION_KPIS_SQL, True),
    ("region_mom_growth", jobs.region_mom_growth, dashboard.REGION_MOM_GROWTH_SQL, True),
    ("category_mix", jobs.category_mix, dashboard.CATEGORY_MIX_SQL, True),
    ("sku_relative_revenue", jobs.sku_relative_revenue, dashboard.SKU_RELATIVE_REVENUE_SQL, True),
    ("inventory_status_board", jobs.inventory_status_board, dashboard.INVENTORY_STATUS_BOARD_SQL, True),
    ("category_scorecard", jobs.category_scorecard, dashboard.CATEGORY_SCORECARD_SQL, True),
    ("kpi_period_comparison", jobs.kpi_period_comparison, dashboard.KPI_PERIOD_COMPARISON_SQL, False),
    ("purchase_cohort_retention", jobs.purchase_cohort_retention, dashboard.PURCHASE_COHORT_RETENTION_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, ordered):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base, ordered=ordered, tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_fallback_and_all_equals_regions(spark, scale):
    s = SalesTables.read(spark, data_dir(scale))
    unknown = dashboard.region_kpis(s, "Atlantis").collect()[0]
    everything = dashboard.region_kpis(s).collect()[0]
    assert unknown.region == "all" and unknown.total_revenue == everything.total_revenue
    roll = dashboard.region_month_rollup(s).toPandas()
    regions = roll[roll.region != "all"].groupby("month").revenue.sum()
    alls = roll[roll.region == "all"].set_index("month").revenue
    assert (regions.sort_index() == alls.sort_index()).all()
    some = roll[roll.region != "all"].region.iloc[0]
    one = dashboard.region_kpis(s, some).collect()[0]
    assert one.region == some
    growth = dashboard.region_mom_growth(s, some).toPandas()
    assert (growth.region == some).all() and growth.growth_pct.iloc[0] != growth.growth_pct.iloc[0] or growth.growth_pct.isna().iloc[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_buyers_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(base).sql(
            f"""WITH {sales.CURRENT_ORDERS_CTE},
            x AS (SELECT c.region_name, cl.month, cl.customer_id FROM cl JOIN customers c USING (customer_id)
                  WHERE c.region_id IS NOT NULL)
            SELECT region_name, month, count(DISTINCT customer_id) FROM x GROUP BY ALL
            UNION ALL SELECT 'all', month, count(DISTINCT customer_id) FROM x GROUP BY month"""
        ).fetchall()
    }
    got = {(r.region, r.month): r.buyers_estimate for r in jobs.approx_monthly_buyers(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation(spark, scale):
    base = data_dir(scale)
    rows = {r.view_name: r for r in jobs.sales_revenue_reconciliation(spark, base).collect()}
    assert rows["monthly_revenue"].diff_vs_monthly == 0
    monthly = sum(r.gross_revenue or 0 for r in jobs.monthly_revenue(spark, base).collect())
    assert rows["monthly_revenue"].total_revenue == monthly
    rollup_all = rows["region_month_rollup_all"].total_revenue
    assert rollup_all == sum(r.total_revenue for r in jobs.region_revenue(spark, base).collect())
