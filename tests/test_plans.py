"""Plan checks: built-in expressions only in the core reports, pruned scans, distributed running totals."""

import contextlib
import io

import pytest

from bizlens import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


CORE = [
    "monthly_revenue", "category_revenue", "top_skus", "region_revenue", "customer_lifetime_value",
    "reorder_alerts", "category_refund_rate", "headcount_vs_cap", "salary_quartiles", "exit_reasons",
    "monthly_support_kpis", "retail_features", "margin_distribution", "region_month_rollup",
]


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_reports(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.monthly_revenue(spark, data_dir("sf0.01")))
    lines_schema = [l for l in text.splitlines() if "ReadSchema" in l and "line_id" in l]
    assert lines_schema and "loaded_at" not in lines_schema[0] and "product_id" not in lines_schema[0]


def test_global_running_share_is_computed_per_range(spark):
    text = plan(jobs.sku_abc_tiers(spark, data_dir("sf0.01"))).lower()
    assert "windowspecdefinition(_range" in text


def test_latest_version_combines_map_side(spark):
    text = plan(jobs.current_orders(spark, data_dir("sf0.01")))
    assert "partial_max" in text
