"""Audits, ingest, upsert and whole-run jobs: counts against DuckDB and the single reports, reruns and restarts."""

import datetime as dt
import os
import tempfile

import pytest

from bizlens import jobs
from bizlens.operators.cleaning import coerce_number
from bizlens.plans import audits, sales
from bizlens.plans.refresh import DASHBOARD_DATASETS, SALES_REPORTS, WORKFORCE_REPORTS
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audits(spark, scale):
    base = data_dir(scale)
    assert_same(jobs.sales_constraint_audit(spark, base), audits.SALES_CONSTRAINT_AUDIT_SQL, base)
    assert_same(jobs.workforce_constraint_audit(spark, base), audits.WORKFORCE_CONSTRAINT_AUDIT_SQL, base)


def _fresh(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"bizlens-{tag}-")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_status_merge_equals_current_orders(spark, scale):
    base = data_dir(scale)
    out = _fresh("merge")
    merged = jobs.order_status_merge(spark, base, out)
    assert_same(merged, sales.CURRENT_ORDERS_SQL, base)
    # A rerun into the same folder resumes from the committed versions and gives the same table.
    again = jobs.order_status_merge(spark, base, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_ingest_counts(spark, scale):
    base = data_dir(scale)
    got = {r.target: r for r in jobs.sales_ingest(spark, base, _fresh("ingest")).collect()}
    con = duck(base)
    q = lambda sql: con.sql(f"WITH {sales.CURRENT_ORDERS_CTE} {sql}").fetchall()[0][0]
    assert got["orders"].rows_read == q("SELECT count(*) FROM shop_orders")
    assert got["orders"].rows_written == q("SELECT count(*) FROM cur")
    assert got["orders"].rows_flagged == q("SELECT count(*) FROM cur WHERE customer_id NOT IN (SELECT customer_id FROM customers)")
    assert got["lines"].rows_read == q("SELECT count(*) FROM order_lines")
    good = q(
        "SELECT count(*) FROM ln WHERE order_id IN (SELECT order_id FROM cur) "
        "AND product_id IN (SELECT product_id FROM products) AND unit_price IS NOT NULL"
    )
    assert got["lines"].rows_written == good
    assert got["lines"].rows_quarantined == q("SELECT count(*) FROM ln") - good


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_sales_refresh_manifest_and_rerun(spark):
    base = data_dir("sf0.01")
    out = _fresh("sales-refresh")
    manifest = _counts(jobs.sales_report_refresh(spark, base, out))
    expected = {name: getattr(jobs, name)(spark, base).count() for name, _ in SALES_REPORTS}
    assert manifest == expected
    first = sorted(os.listdir(os.path.join(out, "monthly_revenue")))
    assert _counts(jobs.sales_report_refresh(spark, base, out)) == manifest
    assert sorted(os.listdir(os.path.join(out, "monthly_revenue"))) == first


def test_workforce_and_dashboard_refresh(spark):
    base = data_dir("sf0.01")
    wf = _counts(jobs.workforce_report_refresh(spark, base, _fresh("hr")))
    assert wf == {name: getattr(jobs, name)(spark, base).count() for name, _ in WORKFORCE_REPORTS}
    dash = _counts(jobs.dashboard_refresh(spark, base, _fresh("dash")))
    assert dash == {name: getattr(jobs, name)(spark, base).count() for name, _ in DASHBOARD_DATASETS}


def test_support_and_retail_runs(spark):
    base = data_dir("sf0.01")
    sup = _counts(jobs.support_kpi_report(spark, base, _fresh("support")))
    assert sup["handle_time_distribution"] == 5 and sup["support_overview"] == 1
    assert sup == {name: getattr(jobs, name)(spark, base).count() for name in sup}
    ret = _counts(jobs.retail_pricing_report(spark, base, _fresh("retail")))
    assert len(ret) == 16 and ret["units_distribution"] == 30 and ret["discount_margin_fitted_line"] == 100
    assert ret == {name: getattr(jobs, name)(spark, base).count() for name in ret}


def test_numbers_are_read_strictly(spark):
    # Made-up texts: suffixes and hexadecimal forms are no numbers.
    texts = ["12d", "12f", "0x1p3", "12", " 7", "12.0", "NaN", "", "n/a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(coerce_number("t")).collect()]
    assert got == [None, None, None, 12.0, 7.0, 12.0, None, None, None]
