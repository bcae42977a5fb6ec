"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every function here reads the tables it needs with their declared schemas
and returns the report as a lazy DataFrame; nothing is collected to the
driver. Folder layout: ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.plans import (
    audits,
    baskets,
    buyers,
    clearance,
    dashboard,
    demand,
    elasticity,
    forecast,
    headcount,
    ingest,
    month_close,
    order_values,
    purchases,
    refresh,
    retail,
    sales,
    support,
    workforce,
)
from bizlens.session import work_dir
from bizlens.sources.tables import table_path
from bizlens.streaming import common as stream_common
from bizlens.streaming import orders as order_stream
from bizlens.streaming import tickets as ticket_stream
from bizlens.sources.tables import SALES_TABLES, WORKFORCE_TABLES, read_tables


def _sales(spark: SparkSession, base_dir: str) -> sales.SalesTables:
    return sales.SalesTables.read(spark, base_dir)


# Sales reports -------------------------------------------------------------


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every order with its status normalised."""
    return _sales(spark, base_dir).current_orders()


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders, gross revenue and average order value per month."""
    return sales.monthly_revenue(_sales(spark, base_dir))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, orders and revenue share per category."""
    return sales.category_revenue_report(_sales(spark, base_dir))


def top_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best-selling products by completed revenue."""
    return sales.top_skus_report(_sales(spark, base_dir))


def region_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers, revenue and order value per customer region."""
    return sales.region_revenue_report(_sales(spark, base_dir))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buying customers with two or more completed orders."""
    return sales.repeat_purchase_rate(_sales(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, orders and activity span per buying customer."""
    return sales.customer_lifetime_value_report(_sales(spark, base_dir))


def reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock status from stock, reorder point and trailing 90-day demand (as of 2024-12-31)."""
    return sales.reorder_alerts_report(_sales(spark, base_dir))


def mom_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue against the previous present month."""
    return sales.mom_revenue_growth(_sales(spark, base_dir))


def category_refund_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, refunded lines, refund rate and refunded revenue per category."""
    return sales.category_refund_rate_report(_sales(spark, base_dir))


def slow_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products with the fewest completed units, unsold ones included."""
    return sales.slow_movers(_sales(spark, base_dir))


def customer_churn_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of last year's buyers who did not come back, per region."""
    return sales.customer_churn_by_region(_sales(spark, base_dir))


def cross_sell_companions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products per product that share its orders most clearly beyond chance."""
    return baskets.cross_sell_companions(_sales(spark, base_dir))


def month_close_restatement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each month's revenue as known at its close; returns it with what changed since."""
    target = out_dir or work_dir(spark, "month_close_restatement")
    return month_close.month_close_restatement(spark, _sales(spark, base_dir), target)


def sku_abc_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC tier of every product by running share of completed revenue."""
    return sales.sku_abc_tiers(_sales(spark, base_dir))


# Workforce reports ---------------------------------------------------------



def _hr(spark: SparkSession, base_dir: str) -> workforce.WorkforceTables:
    return workforce.WorkforceTables.read(spark, base_dir)


def category_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per category forecast for the second half of 2024, beside what was sold."""
    return forecast.category_demand_forecast(_sales(spark, base_dir))


def voluntary_exit_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of employees per grade who have not left voluntarily after each month of tenure."""
    return workforce.voluntary_exit_survival(_hr(spark, base_dir))


def headcount_vs_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active headcount per department against its cap."""
    return workforce.headcount_vs_cap(_hr(spark, base_dir))


def salary_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active salaries against their grade midpoint."""
    return workforce.salary_benchmark(_hr(spark, base_dir))


def department_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voluntary attrition per department, ranked."""
    return workforce.department_attrition(_hr(spark, base_dir))


def tenure_band_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and separations per tenure band (as of 2024-12-31)."""
    return workforce.tenure_band_attrition(_hr(spark, base_dir))


def performance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review with the previous score, change and flag."""
    return workforce.performance_trend(_hr(spark, base_dir))


def salary_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay quartile within the department and pay against the department mean."""
    return workforce.salary_quartiles(_hr(spark, base_dir))


def hire_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hired, active, separated and retention per hire year."""
    return workforce.hire_cohort_retention(_hr(spark, base_dir))


def gender_pay_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender headcount, mean salaries and raw pay gap per department."""
    return workforce.gender_pay_gap(_hr(spark, base_dir))


def exit_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Separation reasons with frequency, share and sorted names."""
    return workforce.exit_reasons(_hr(spark, base_dir))


def rolling_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 12-month attrition for each month of 2024."""
    return workforce.rolling_attrition(_hr(spark, base_dir))


# Support desk --------------------------------------------------------------


def _ticket_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return support.ticket_features(support.clean_tickets(support.read_tickets(spark, base_dir)))


def agent_workload_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly load of every support agent against the team's median."""
    return support.agent_workload_balance(support.clean_tickets(support.read_tickets(spark, base_dir)))


def clean_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """First valid row of each ticket id after coercion and the range guard."""
    return support.clean_tickets(support.read_tickets(spark, base_dir))


def ticket_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned tickets with resolution, breach, month and band features."""
    return _ticket_features(spark, base_dir)


def monthly_support_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly support KPIs."""
    return support.monthly_support_kpis(_ticket_features(spark, base_dir))


def csat_by_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean CSAT per issue type against the target."""
    return support.csat_by_issue(_ticket_features(spark, base_dir))


def handle_time_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per handle-time band, empty bands included."""
    return support.handle_time_distribution(_ticket_features(spark, base_dir))


def agent_sla_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA breach percentage per agent with alert flags."""
    return support.agent_sla_breach(_ticket_features(spark, base_dir))


def support_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row support headline."""
    return support.support_overview(_ticket_features(spark, base_dir))


def ticket_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per ticket column after coercion."""
    return support.ticket_null_report(support.read_tickets(spark, base_dir))


def approx_agent_handle_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and p90 handle time per agent."""
    return support.approx_agent_handle_quantiles(_ticket_features(spark, base_dir))


# Retail demand and pricing -------------------------------------------------


def _retail_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_measures(retail.clean_retail(retail.read_retail(spark, base_dir)))


def _retail_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.retail_features(retail.clean_retail(retail.read_retail(spark, base_dir)))


def clean_retail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned weekly retail observations."""
    return retail.clean_retail(retail.read_retail(spark, base_dir))


def retail_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows with margin, revenue, discount band and ABC tier."""
    return _retail_features(spark, base_dir)


def retail_category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category products, revenue and mean margin, discount and units."""
    return retail.category_summary(_retail_measures(spark, base_dir))


def retail_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category, smallest first."""
    return retail.category_revenue(_retail_measures(spark, base_dir))


def abc_tier_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, share and products per ABC tier."""
    return retail.abc_tier_split(_retail_features(spark, base_dir))


def discount_margin_relation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation and least-squares line of margin on discount."""
    return retail.discount_margin_relation(_retail_measures(spark, base_dir))


def discount_margin_pvalue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided significance of the discount-margin correlation."""
    return retail.discount_margin_pvalue(_retail_measures(spark, base_dir))


def discount_margin_fitted_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted margin-on-discount line at 100 points from 0 to 0.40."""
    return retail.discount_margin_fitted_line(_retail_measures(spark, base_dir))


def margin_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of margin percentage per category."""
    return retail.margin_distribution(_retail_measures(spark, base_dir))


def units_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-bin histogram of units sold with mean and median."""
    return retail.units_distribution(_retail_measures(spark, base_dir))


def supplier_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean discount percentage per supplier."""
    return retail.supplier_discount(_retail_measures(spark, base_dir))


def supplier_margin_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, margin and discount per retail supplier, ranked by revenue."""
    return retail.supplier_margin_scorecard(_retail_measures(spark, base_dir))


def margin_by_discount_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean margin percentage per discount band."""
    return retail.margin_by_discount_band(_retail_measures(spark, base_dir))


def retail_key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row retail headline."""
    return retail.key_findings(_retail_features(spark, base_dir))


def price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-log elasticity of units on sell price per category."""
    return retail.price_elasticity(_retail_measures(spark, base_dir))


def retail_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and column types of the raw retail table."""
    return retail.profile(retail.read_retail(spark, base_dir))


def retail_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw retail rows repeating an earlier identical row."""
    return retail.duplicate_count(retail.read_retail(spark, base_dir))


def retail_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw retail column."""
    return support.null_report(retail.read_retail(spark, base_dir))


def retail_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit of the retail cleaning."""
    return retail.cleaning_audit(retail.read_retail(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate unit-price quantiles, including the outlier cap."""
    return retail.approx_price_quantiles(retail.read_retail(spark, base_dir))


def elasticity_within_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price elasticity per category from price changes of the same product."""
    return elasticity.elasticity_within_products(retail.read_retail(spark, base_dir))


# Dashboard datasets and further sales views -------------------------------


def region_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue and orders per region and month, plus an 'all' series."""
    return dashboard.region_month_rollup(_sales(spark, base_dir))


def region_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline revenue, orders and order value for all regions."""
    return dashboard.region_kpis(_sales(spark, base_dir))


def region_mom_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth of the all-regions series."""
    return dashboard.region_mom_growth(_sales(spark, base_dir))


def category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per category and its share."""
    return dashboard.category_mix(_sales(spark, base_dir))


def sku_relative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top six products with revenue relative to the leader."""
    return dashboard.sku_relative_revenue(_sales(spark, base_dir))


def inventory_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock status board, most urgent first."""
    return dashboard.inventory_status_board(_sales(spark, base_dir))


def category_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, margin and refund rate per category."""
    return dashboard.category_scorecard(_sales(spark, base_dir))


def kpi_period_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """H2 2024 against the equal-length period before."""
    return dashboard.kpi_period_comparison(_sales(spark, base_dir))


def purchase_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of first-purchase-month cohorts."""
    return dashboard.purchase_cohort_retention(_sales(spark, base_dir))


def approx_monthly_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per region and month."""
    return dashboard.approx_monthly_buyers(_sales(spark, base_dir))


def sales_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue totals across the sales views."""
    return dashboard.sales_revenue_reconciliation(_sales(spark, base_dir))


def category_buyers_by_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact distinct buyers and orders per category for every span of months, from stored monthly summaries."""
    return buyers.category_buyers_by_period(spark, _sales(spark, base_dir), out_dir or work_dir(spark, "category_buyers"))


def approx_returning_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated share of a month's buyers who bought again in each later month, per region."""
    return buyers.approx_returning_buyers(_sales(spark, base_dir))


def customer_purchase_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected orders of every customer in the second half of 2024."""
    return purchases.customer_purchase_forecast(_sales(spark, base_dir))


def clearance_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low-revenue products that hold stock, by the money tied up in them."""
    return clearance.clearance_candidates(_sales(spark, base_dir))


def headcount_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening headcount, hires, exits and closing headcount per department and month."""
    return headcount.headcount_movement(_hr(spark, base_dir))


def agent_sla_case_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each agent's SLA breaches against those expected from the mix of their tickets."""
    return support.agent_sla_case_mix(support.clean_tickets(support.read_tickets(spark, base_dir)))


def order_value_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentiles of order value per region and year."""
    return order_values.order_value_percentiles(_sales(spark, base_dir))


def demand_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """90-day moving average of demand for every product and day."""
    return demand.demand_moving_average(_sales(spark, base_dir))


# Audits ---------------------------------------------------------------------


def sales_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the shop tables' declared keys, references, domains and sign rules."""
    return audits.sales_constraint_audit(read_tables(spark, base_dir, SALES_TABLES))


def workforce_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the HR tables' declared references, domains, uniqueness and ranges."""
    return audits.workforce_constraint_audit(read_tables(spark, base_dir, WORKFORCE_TABLES))


# Ingest and whole runs -------------------------------------------------------
# Each writes into ``out_dir``; by default a fresh folder under the session's
# shared checkpoint folder. Passing the same ``out_dir`` again resumes or
# reuses committed outputs.


def sales_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated current orders and lines with quarantined lines; per-target counts."""
    return ingest.sales_ingest(spark, _sales(spark, base_dir), out_dir or work_dir(spark, "sales_ingest"))


def ticket_export_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ticket table with quarantined rows; read, invalid, duplicate and written counts."""
    raw = support.read_tickets(spark, base_dir)
    return ingest.ticket_export_ingest(spark, raw, out_dir or work_dir(spark, "ticket_export_ingest"))


def order_status_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current orders built by upserting order versions batch by batch."""
    orders = read_tables(spark, base_dir, ["shop_orders"])["shop_orders"]
    return ingest.order_status_merge(spark, orders, out_dir or work_dir(spark, "order_status_merge"))


def sales_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the nine sales reports; returns the manifest."""
    return refresh.sales_report_refresh(spark, _sales(spark, base_dir), out_dir or work_dir(spark, "sales_report_refresh"))


def workforce_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the nine workforce reports; returns the manifest."""
    return refresh.workforce_report_refresh(spark, _hr(spark, base_dir), out_dir or work_dir(spark, "workforce_report_refresh"))


def dashboard_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the eight dashboard datasets; returns the manifest."""
    return refresh.dashboard_refresh(spark, _sales(spark, base_dir), out_dir or work_dir(spark, "dashboard_refresh"))


def support_kpi_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the support KPI tables; returns the manifest."""
    raw = support.read_tickets(spark, base_dir)
    return refresh.support_kpi_report(spark, raw, out_dir or work_dir(spark, "support_kpi_report"))


def retail_pricing_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the retail profile, features, summaries and statistics; returns the manifest."""
    raw = retail.read_retail(spark, base_dir)
    return refresh.retail_pricing_report(spark, raw, out_dir or work_dir(spark, "retail_pricing_report"))


# Streaming ------------------------------------------------------------------


def order_revenue_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the monthly revenue stream over the order and line tables until caught up; return the result."""
    out = out_dir or work_dir(spark, "order_revenue_stream")
    orders = stream_common.read_stream(spark, table_path(base_dir, "shop_orders"), "shop_orders", max_files_per_trigger)
    lines = stream_common.read_stream(spark, table_path(base_dir, "order_lines"), "order_lines", max_files_per_trigger)
    order_stream.start(orders, lines, out).awaitTermination()
    return order_stream.current_monthly_revenue(spark, out)


def ticket_kpi_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the monthly support KPI stream over the ticket export until caught up; return the result."""
    out = out_dir or work_dir(spark, "ticket_kpi_stream")
    raw = stream_common.read_stream(spark, table_path(base_dir, "tickets"), "tickets", max_files_per_trigger)
    ticket_stream.start(raw, out).awaitTermination()
    return ticket_stream.current_monthly_kpis(spark, out)
