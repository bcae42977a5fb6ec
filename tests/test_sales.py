"""Sales reports against independent DuckDB statements, on clean and dirty tables."""

import pytest

from bizlens import jobs
from bizlens.plans import sales
from tests.conftest import assert_same, data_dir

CASES = [
    ("current_orders", jobs.current_orders, sales.CURRENT_ORDERS_SQL, False),
    ("monthly_revenue", jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL, True),
    ("category_revenue", jobs.category_revenue, sales.CATEGORY_REVENUE_SQL, True),
    ("top_skus", jobs.top_skus, sales.TOP_SKUS_SQL, True),
    ("region_revenue", jobs.region_revenue, sales.REGION_REVENUE_SQL, True),
    ("repeat_purchase_rate", jobs.repeat_purchase_rate, sales.REPEAT_PURCHASE_RATE_SQL, True),
    ("customer_lifetime_value", jobs.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL, True),
    ("reorder_alerts", jobs.reorder_alerts, sales.REORDER_ALERTS_SQL, True),
    ("mom_revenue_growth", jobs.mom_revenue_growth, sales.MOM_REVENUE_GROWTH_SQL, True),
    ("category_refund_rate", jobs.category_refund_rate, sales.CATEGORY_REFUND_RATE_SQL, True),
    ("slow_movers", jobs.slow_movers, sales.SLOW_MOVERS_SQL, True),
    ("sku_abc_tiers", jobs.sku_abc_tiers, sales.SKU_ABC_TIERS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, ordered):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base, ordered=ordered)
