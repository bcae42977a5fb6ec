"""Whole reporting runs: read the tables once, write every report, return a manifest.

Shared intermediates (current orders and distinct lines, cleaned tickets,
retail features) are written once to the run's folder and read back, which
cuts the lineage every report would otherwise recompute and gives a restart
a committed starting point. Each report is written through
:func:`bizlens.sources.write_report`, so rerunning into the same folder
reuses what is already committed. The manifest counts rows of the written
files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.joins import deal_out
from bizlens.plans import dashboard, retail, sales, support, workforce
from bizlens.plans.sales import SalesTables
from bizlens.plans.workforce import WorkforceTables
from bizlens.sources import input_version, write_report


def _manifest(spark: SparkSession, written: list[tuple[str, str]], name_col: str) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_all(out_dir: str, version: str, outputs: list[tuple[str, Callable[[], DataFrame]]]) -> list[tuple[str, str]]:
    return [(name, write_report(build(), os.path.join(out_dir, name, version))) for name, build in outputs]


def curated_sales(spark: SparkSession, s: SalesTables, out_dir: str, version: str) -> SalesTables:
    """Write current orders and distinct lines once; return the tables reading those copies."""
    cur = write_report(s.current_orders(), os.path.join(out_dir, "_current_orders", version))
    lines = write_report(s.lines(), os.path.join(out_dir, "_lines", version))
    # Files keep no partitioning: the reports' joins by order need the lines dealt out again.
    return s.with_curated(spark.read.parquet(cur), deal_out(spark.read.parquet(lines), "order_id"))


SALES_REPORTS: list[tuple[str, Callable[[SalesTables], DataFrame]]] = [
    ("monthly_revenue", sales.monthly_revenue),
    ("category_revenue", sales.category_revenue_report),
    ("top_skus", sales.top_skus_report),
    ("region_revenue", sales.region_revenue_report),
    ("repeat_purchase_rate", sales.repeat_purchase_rate),
    ("customer_lifetime_value", sales.customer_lifetime_value_report),
    ("reorder_alerts", sales.reorder_alerts_report),
    ("mom_revenue_growth", sales.mom_revenue_growth),
    ("category_refund_rate", sales.category_refund_rate_report),
]


def sales_report_refresh(spark: SparkSession, s: SalesTables, out_dir: str) -> DataFrame:
    """All nine sales reports from one derivation of current orders; manifest ``report_name, row_count``."""
    version = input_version(s.categories, s.customers, s.products, s.shop_orders, s.order_lines)
    cs = curated_sales(spark, s, out_dir, version)
    written = _write_all(out_dir, version, [(name, (lambda f=f: f(cs))) for name, f in SALES_REPORTS])
    return _manifest(spark, written, "report_name")


WORKFORCE_REPORTS: list[tuple[str, Callable[[WorkforceTables], DataFrame]]] = [
    ("headcount_vs_cap", workforce.headcount_vs_cap),
    ("salary_benchmark", workforce.salary_benchmark),
    ("department_attrition", workforce.department_attrition),
    ("tenure_band_attrition", workforce.tenure_band_attrition),
    ("performance_trend", workforce.performance_trend),
    ("salary_quartiles", workforce.salary_quartiles),
    ("hire_cohort_retention", workforce.hire_cohort_retention),
    ("gender_pay_gap", workforce.gender_pay_gap),
    ("exit_reasons", workforce.exit_reasons),
]


def workforce_report_refresh(spark: SparkSession, h: WorkforceTables, out_dir: str) -> DataFrame:
    """All nine workforce reports; manifest ``report_name, row_count``."""
    version = input_version(h.departments, h.job_grades, h.employees, h.performance_reviews, h.separations)
    written = _write_all(out_dir, version, [(name, (lambda f=f: f(h))) for name, f in WORKFORCE_REPORTS])
    return _manifest(spark, written, "report_name")


DASHBOARD_DATASETS: list[tuple[str, Callable[[SalesTables], DataFrame]]] = [
    ("region_month_rollup", dashboard.region_month_rollup),
    ("region_kpis", dashboard.region_kpis),
    ("region_mom_growth", dashboard.region_mom_growth),
    ("category_mix", dashboard.category_mix),
    ("sku_relative_revenue", dashboard.sku_relative_revenue),
    ("inventory_status_board", dashboard.inventory_status_board),
    ("category_scorecard", dashboard.category_scorecard),
    ("kpi_period_comparison", dashboard.kpi_period_comparison),
]


def dashboard_refresh(spark: SparkSession, s: SalesTables, out_dir: str) -> DataFrame:
    """Every dashboard dataset from one derivation of current orders; manifest ``dataset_name, row_count``."""
    version = input_version(s.categories, s.customers, s.products, s.shop_orders, s.order_lines)
    cs = curated_sales(spark, s, out_dir, version)
    written = _write_all(out_dir, version, [(name, (lambda f=f: f(cs))) for name, f in DASHBOARD_DATASETS])
    return _manifest(spark, written, "dataset_name")


def support_kpi_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Null report, cleaned tickets, features and the KPI tables; manifest ``output_name, row_count``."""
    version = input_version(raw)
    nulls = write_report(support.ticket_null_report(raw), os.path.join(out_dir, "ticket_null_report", version))
    clean = write_report(support.clean_tickets(raw), os.path.join(out_dir, "clean_tickets", version))
    feats_path = write_report(support.ticket_features(spark.read.parquet(clean)), os.path.join(out_dir, "ticket_features", version))
    feats = spark.read.parquet(feats_path)
    written = [("ticket_null_report", nulls), ("clean_tickets", clean), ("ticket_features", feats_path)]
    written += _write_all(
        out_dir,
        version,
        [
            ("monthly_support_kpis", lambda: support.monthly_support_kpis(feats)),
            ("csat_by_issue", lambda: support.csat_by_issue(feats)),
            ("handle_time_distribution", lambda: support.handle_time_distribution(feats)),
            ("agent_sla_breach", lambda: support.agent_sla_breach(feats)),
            ("support_overview", lambda: support.support_overview(feats)),
        ],
    )
    return _manifest(spark, written, "output_name")


def retail_pricing_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Profile, clean, derive features and write every retail summary; manifest ``output_name, row_count``."""
    version = input_version(raw)
    written = _write_all(
        out_dir,
        version,
        [
            ("retail_profile", lambda: retail.profile(raw)),
            ("retail_null_report", lambda: support.null_report(raw)),
            ("retail_duplicate_count", lambda: retail.duplicate_count(raw)),
            ("retail_cleaning_audit", lambda: retail.cleaning_audit(raw)),
        ],
    )
    feats_path = write_report(retail.retail_features(retail.clean_retail(raw)), os.path.join(out_dir, "retail_features", version))
    feats = spark.read.parquet(feats_path)
    written.append(("retail_features", feats_path))
    written += _write_all(
        out_dir,
        version,
        [
            ("retail_category_summary", lambda: retail.category_summary(feats)),
            ("retail_category_revenue", lambda: retail.category_revenue(feats)),
            ("abc_tier_split", lambda: retail.abc_tier_split(feats)),
            ("discount_margin_relation", lambda: retail.discount_margin_relation(feats)),
            ("discount_margin_pvalue", lambda: retail.discount_margin_pvalue(feats)),
            ("margin_distribution", lambda: retail.margin_distribution(feats)),
            ("units_distribution", lambda: retail.units_distribution(feats)),
            ("supplier_discount", lambda: retail.supplier_discount(feats)),
            ("margin_by_discount_band", lambda: retail.margin_by_discount_band(feats)),
            ("discount_margin_fitted_line", lambda: retail.discount_margin_fitted_line(feats)),
            ("retail_key_findings", lambda: retail.key_findings(feats)),
        ],
    )
    return _manifest(spark, written, "output_name")
