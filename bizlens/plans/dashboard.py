"""Datasets behind the sales dashboard, and other sales views built from current orders.

Every dataset is derived from the shop tables rather than typed in, so the
cards, charts and lists always agree with the reports. Region series come
from one grouping-sets aggregate (per region and an ``all`` series per
month) over sales already summed per customer and month, so a very large
customer is a handful of rows by the time it meets the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import month_key, pct_half_up, ratio_half_up
from bizlens.plans import sales
from bizlens.plans.sales import (
    LOW_MONITOR,
    MONEY,
    REORDER_NOW,
    SalesTables,
    completed_order_revenue,
    completed_orders,
    status_priority,
)
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE, pct_half_up_sql, ratio_half_up_sql

ALL = "all"


# ---------------------------------------------------------------- region series


def region_month_rollup(s: SalesTables) -> DataFrame:
    """Completed revenue and orders per (region, month), plus an ``all`` series per month."""
    per_cm = (
        completed_order_revenue(s)
        .groupBy("customer_id", month_key("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    customers = s.customers.where(F.col("region_id").isNotNull()).select("customer_id", "region_name")
    joined = per_cm.join(customers, "customer_id")
    rolled = joined.groupingSets([["region_name", "month"], ["month"]], "region_name", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.grouping("region_name").alias("_g")
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("region_name")).alias("region"),
        "month",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
    )


REGION_MONTH_ROLLUP_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
x AS (SELECT c.region_name, cl.month, cl.order_id, cl.quantity * cl.unit_price AS rev
      FROM cl JOIN customers c USING (customer_id) WHERE c.region_id IS NOT NULL)
SELECT region_name AS region, month, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM x GROUP BY region_name, month
UNION ALL
SELECT 'all' AS region, month, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM x GROUP BY month
"""


def _chosen_series(rollup: DataFrame, region: str) -> DataFrame:
    """Rows of ``region``, or of ``all`` when no such region exists (one row per month)."""
    candidates = rollup.where(F.col("region").isin(region, ALL))
    # At most two rows per month: a window over this small table picks the series.
    has = F.max((F.col("region") == F.lit(region)).cast("int")).over(Window.partitionBy())
    return candidates.withColumn("_has", has).where(
        F.col("region") == F.when(F.col("_has") == 1, F.lit(region)).otherwise(F.lit(ALL))
    ).drop("_has")


def region_kpis(s: SalesTables, region: str = ALL) -> DataFrame:
    """Total revenue, orders and their ratio for one region, or for all."""
    rollup = region_month_rollup(s)
    exists = F.max((F.col("region") == F.lit(region)).cast("int"))
    g = rollup.agg(
        exists.alias("_has"),
        F.sum(F.when(F.col("region") == F.lit(region), F.col("revenue"))).alias("_rr"),
        F.sum(F.when(F.col("region") == F.lit(region), F.col("orders"))).alias("_ro"),
        F.sum(F.when(F.col("region") == ALL, F.col("revenue"))).alias("_ar"),
        F.sum(F.when(F.col("region") == ALL, F.col("orders"))).alias("_ao"),
    )
    use = F.coalesce(F.col("_has"), F.lit(0)) == 1
    rev = F.coalesce(F.when(use, F.col("_rr")).otherwise(F.col("_ar")), F.lit(0))
    orders = F.coalesce(F.when(use, F.col("_ro")).otherwise(F.col("_ao")), F.lit(0))
    return g.select(
        F.when(use, F.lit(region)).otherwise(F.lit(ALL)).alias("region"),
        rev.cast(MONEY).alias("total_revenue"),
        orders.cast("bigint").alias("total_orders"),
        ratio_half_up(rev, orders, 2, scale=2).cast(MONEY).alias("avg_order_value"),
    )


REGION_KPIS_SQL = f"""
WITH r AS ({REGION_MONTH_ROLLUP_SQL})
SELECT 'all' AS region, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS total_orders,
       CAST({ratio_half_up_sql('sum(revenue)', 'sum(orders)', 2, 2)} AS DECIMAL(38,2)) AS avg_order_value
FROM r WHERE region = 'all'
"""


def region_mom_growth(s: SalesTables, region: str = ALL) -> DataFrame:
    """Month-over-month growth of one region's revenue series, with a growth flag."""
    series = _chosen_series(region_month_rollup(s), region)
    # One row per month of a single series.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_prev = series.withColumn("_prev", prev)
    growth = F.when(F.col("_prev") != 0, pct_half_up(F.col("revenue") - F.col("_prev"), "_prev", 1, scale=2))
    return (
        with_prev.select("region", "month", "revenue", growth.alias("growth_pct"))
        .withColumn("is_growth", F.when(F.col("growth_pct").isNotNull(), F.col("growth_pct") >= 0))
        .orderBy("month")
    )


REGION_MOM_GROWTH_SQL = f"""
WITH r AS ({REGION_MONTH_ROLLUP_SQL}),
a AS (SELECT region, month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM r WHERE region = 'all'),
g AS (SELECT region, month, revenue,
             CASE WHEN prev <> 0 THEN {pct_half_up_sql('revenue - prev', 'prev', 1, 2)} END AS growth_pct FROM a)
SELECT region, month, revenue, growth_pct, CASE WHEN growth_pct IS NOT NULL THEN growth_pct >= 0 END AS is_growth
FROM g ORDER BY month
"""


# ---------------------------------------------------------------- category and product panels


def category_mix(s: SalesTables) -> DataFrame:
    """Completed revenue per category and its share of the total."""
    return (
        sales.category_revenue(s)
        .select("category_id", "category_name", F.col("category_revenue").alias("revenue"), F.col("revenue_pct").alias("share_pct"))
        .orderBy(F.desc_nulls_last("revenue"), "category_id")
        .drop("category_id")
    )


CATEGORY_MIX_SQL = f"""
WITH c AS ({sales.CATEGORY_REVENUE_SQL})
SELECT category_name, category_revenue AS revenue, revenue_pct AS share_pct FROM c ORDER BY revenue DESC
"""


def sku_relative_revenue(s: SalesTables, k: int = 6) -> DataFrame:
    """Top ``k`` products with margin and revenue relative to the leader."""
    top = sales.top_skus(s, k)
    # At most k rows.
    ordered = Window.orderBy(F.desc_nulls_last("total_revenue"), "product_id")
    leader = F.max("total_revenue").over(Window.partitionBy())
    return (
        top.select(
            F.row_number().over(ordered).cast("int").alias("rank"),
            "sku",
            "product_name",
            "total_revenue",
            "margin_pct",
            pct_half_up("total_revenue", leader, 0, scale=2).alias("pct_of_leader"),
        )
        .orderBy("rank")
    )


SKU_RELATIVE_REVENUE_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST) AS rk
           FROM ({sales.TOP_SKUS_SQL}) LIMIT 6)
SELECT CAST(rk AS INTEGER) AS rank, sku, product_name, total_revenue, margin_pct,
       {pct_half_up_sql('total_revenue', '(SELECT max(total_revenue) FROM t)', 0, 2)} AS pct_of_leader
FROM t ORDER BY rank
"""


STATUS_CODES = {REORDER_NOW: "alert", LOW_MONITOR: "warn", sales.STOCK_OK: "ok"}


def inventory_status_board(s: SalesTables, as_of: str = sales.AS_OF) -> DataFrame:
    """Every product's stock against its reorder point, with a short status code, most urgent first."""
    alerts = sales.reorder_alerts(s, as_of)
    code = F.when(F.col("stock_status") == REORDER_NOW, "alert").when(F.col("stock_status") == LOW_MONITOR, "warn").otherwise("ok")
    return alerts.select(
        "sku",
        F.col("product_name").alias("name"),
        F.col("stock_on_hand").alias("stock"),
        F.col("reorder_point").alias("rp"),
        code.alias("status"),
        F.col("stock_status").alias("status_label"),
        status_priority().alias("_p"),
    ).orderBy("_p", "stock", "sku").drop("_p")


INVENTORY_STATUS_BOARD_SQL = f"""
WITH r AS ({sales.REORDER_ALERTS_SQL})
SELECT sku, product_name AS name, stock_on_hand AS stock, reorder_point AS rp,
       CASE stock_status WHEN '{REORDER_NOW}' THEN 'alert' WHEN '{LOW_MONITOR}' THEN 'warn' ELSE 'ok' END AS status,
       stock_status AS status_label
FROM r ORDER BY CASE status WHEN 'alert' THEN 1 WHEN 'warn' THEN 2 ELSE 3 END, stock, sku
"""


def category_scorecard(s: SalesTables) -> DataFrame:
    """Per category: completed revenue, margin percentage and refund rate side by side."""
    rev = sales.category_revenue(s)
    refunds = sales.category_refund_rate(s).select("category_id", "refund_rate_pct")
    # Both sides have one row per category (a fixed dimension).
    return (
        rev.join(F.broadcast(refunds), "category_id", "left")
        .select(
            "category_id",
            "category_name",
            F.col("category_revenue").alias("revenue"),
            F.when(F.col("category_revenue") != 0, pct_half_up("gross_profit", "category_revenue", 1, scale=2)).alias("margin_pct"),
            "refund_rate_pct",
        )
        .orderBy(F.desc_nulls_last("revenue"), "category_id")
        .drop("category_id")
    )


CATEGORY_SCORECARD_SQL = f"""
WITH c AS ({sales.CATEGORY_REVENUE_SQL}), r AS ({sales.CATEGORY_REFUND_RATE_SQL})
SELECT c.category_name, c.category_revenue AS revenue,
       CASE WHEN c.category_revenue <> 0 THEN {pct_half_up_sql('c.gross_profit', 'c.category_revenue', 1, 2)} END AS margin_pct,
       r.refund_rate_pct
FROM c LEFT JOIN r USING (category_name) ORDER BY revenue DESC
"""


# ---------------------------------------------------------------- period comparison


def kpi_period_comparison(s: SalesTables, start: str = "2024-07-01", end: str = "2024-12-31") -> DataFrame:
    """Revenue, orders, order value and repeat rate of a period against the equal-length period before.

    Orders are tagged with their period in one pass; customers' order counts
    per period come from one grouped aggregate.
    """
    start_d, end_d = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = F.datediff(end_d, start_d) + 1
    prior_start = F.date_sub(start_d, days)
    per_order = completed_order_revenue(s).where((F.col("order_date") >= prior_start) & (F.col("order_date") <= end_d))
    tagged = per_order.withColumn("_cur", F.col("order_date") >= start_d)
    per_customer = tagged.groupBy("_cur", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_rev")
    )
    g = per_customer.agg(
        *[
            agg
            for flag, tag in ((True, "c"), (False, "p"))
            for agg in (
                F.sum(F.when(F.col("_cur") == flag, F.col("_rev"))).alias(f"rev_{tag}"),
                F.sum(F.when(F.col("_cur") == flag, F.col("_n"))).alias(f"ord_{tag}"),
                F.count_if((F.col("_cur") == flag) & (F.col("_n") >= 2)).alias(f"rep_{tag}"),
                F.count_if(F.col("_cur") == flag).alias(f"cus_{tag}"),
            )
        ]
    )

    def val(metric: str, tag: str) -> F.Column:
        rev, orders = F.col(f"rev_{tag}").cast("double"), F.col(f"ord_{tag}").cast("double")
        if metric == "revenue":
            return F.coalesce(rev, F.lit(0.0))
        if metric == "orders":
            return F.coalesce(orders, F.lit(0.0))
        if metric == "avg_order_value":
            return F.try_divide(rev, orders)
        return F.try_divide(F.col(f"rep_{tag}") * 100.0, F.col(f"cus_{tag}").cast("double"))

    rows = []
    for metric in ("revenue", "orders", "avg_order_value", "repeat_rate_pct"):
        cur, pri = val(metric, "c"), val(metric, "p")
        change = cur - pri if metric == "repeat_rate_pct" else F.when(pri != 0, (cur - pri) * 100.0 / pri)
        rows.append(F.struct(F.lit(metric).alias("metric"), cur.alias("current_value"), pri.alias("prior_value"), change.alias("change")))
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- cohorts


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_text(mi: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(mi / 12).cast("int"), (mi % 12 + 1).cast("int"))


def orders_with_lines(s: SalesTables) -> DataFrame:
    """Completed orders that have a line; neither copies nor amounts of lines matter."""
    return completed_orders(s).join(s.order_lines.select("order_id"), "order_id", "left_semi")


def purchase_cohort_retention(s: SalesTables) -> DataFrame:
    """Share of each first-purchase month's customers who buy again n months later.

    Activity is reduced to distinct (customer, month) pairs first, so a
    customer with many orders is at most one row per month.
    """
    active = (
        orders_with_lines(s)
        .select("customer_id", _month_index(F.col("order_date")).alias("mi"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("mi").alias("cohort"))
    offsets = active.join(cohorts, "customer_id").select("cohort", (F.col("mi") - F.col("cohort")).alias("months_after"))
    retained = offsets.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("retained"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("mi").alias("_last"))
    # One row per cohort month; the grid is cohorts times the months since.
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("cohort"))).alias("months_after")
    )
    out = grid.join(retained, ["cohort", "months_after"], "left").select(
        _month_text(F.col("cohort")).alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
    )
    return out.withColumn("retention_pct", pct_half_up("retained", "cohort_size", 1)).orderBy("cohort_month", "months_after")


PURCHASE_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM cl),
c AS (SELECT customer_id, min(mi) AS cohort FROM a GROUP BY customer_id),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
rt AS (SELECT c.cohort, a.mi - c.cohort AS k, count(*) AS r FROM a JOIN c USING (customer_id) GROUP BY ALL),
g AS (SELECT sz.cohort, sz.n, k.k FROM sz, LATERAL (SELECT unnest(range(0, (SELECT max(mi) FROM a) - sz.cohort + 1)) AS k) k)
SELECT printf('%04d-%02d', CAST(g.cohort // 12 AS INTEGER), CAST(g.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(g.k AS INTEGER) AS months_after, CAST(g.n AS BIGINT) AS cohort_size, CAST(coalesce(rt.r, 0) AS BIGINT) AS retained,
       {pct_half_up_sql('coalesce(rt.r, 0)', 'g.n', 1)} AS retention_pct
FROM g LEFT JOIN rt ON rt.cohort = g.cohort AND rt.k = g.k
ORDER BY cohort_month, months_after
"""


# ---------------------------------------------------------------- approximate buyers and reconciliation


def approx_monthly_buyers(s: SalesTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per (region, month) plus an ``all`` series.

    HyperLogLog++ sketches merge across partitions, so counting distinct
    buyers never gathers a customer list in one place; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    active = orders_with_lines(s).select("customer_id", month_key("order_date").alias("month")).distinct()
    customers = s.customers.where(F.col("region_id").isNotNull()).select("customer_id", "region_name")
    joined = active.join(customers, "customer_id")
    rolled = joined.groupingSets([["region_name", "month"], ["month"]], "region_name", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers_estimate"), F.grouping("region_name").alias("_g")
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("region_name")).alias("region"),
        "month",
        F.col("buyers_estimate").cast("bigint").alias("buyers_estimate"),
    )


def sales_revenue_reconciliation(s: SalesTables) -> DataFrame:
    """Completed revenue totals of the monthly, category, region, customer and dashboard views."""
    totals = [
        ("monthly_revenue", sales.monthly_revenue(s), "gross_revenue"),
        ("category_revenue", sales.category_revenue(s), "category_revenue"),
        ("region_revenue", sales.region_revenue(s), "total_revenue"),
        ("customer_lifetime_value", sales.customer_lifetime_value(s), "lifetime_revenue"),
        ("region_month_rollup_all", region_month_rollup(s).where(F.col("region") == ALL), "revenue"),
    ]
    parts = [
        df.agg(F.sum(col).cast(MONEY).alias("total_revenue")).select(F.lit(name).alias("view_name"), "total_revenue")
        for name, df, col in totals
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    base = F.max(F.when(F.col("view_name") == "monthly_revenue", F.col("total_revenue"))).over(Window.partitionBy())
    # Five rows.
    return union.select(
        "view_name", "total_revenue", (F.col("total_revenue") - base).cast(MONEY).alias("diff_vs_monthly")
    )


KPI_PERIOD_COMPARISON_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
po AS (SELECT order_id, customer_id, order_date, sum(quantity * unit_price) AS rev FROM cl GROUP BY ALL),
t AS (SELECT *, order_date >= DATE '2024-07-01' AS cur FROM po
      WHERE order_date >= DATE '2024-07-01' - INTERVAL 184 DAY AND order_date <= DATE '2024-12-31'),
pc AS (SELECT cur, customer_id, count(*) AS n FROM t GROUP BY ALL),
m AS (
  SELECT cur, CAST(coalesce(sum(rev), 0) AS DOUBLE) AS revenue, CAST(count(*) AS DOUBLE) AS orders,
         CAST(sum(rev) AS DOUBLE) / count(*) AS aov,
         (SELECT 100.0 * count(*) FILTER (WHERE n >= 2) / count(*) FROM pc WHERE pc.cur = t.cur) AS rr
  FROM t GROUP BY cur
),
c AS (SELECT * FROM m WHERE cur), p AS (SELECT * FROM m WHERE NOT cur)
SELECT 'revenue' AS metric, c.revenue AS current_value, p.revenue AS prior_value,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) * 100.0 / p.revenue END AS change FROM c, p
UNION ALL SELECT 'orders', c.orders, p.orders, CASE WHEN p.orders <> 0 THEN (c.orders - p.orders) * 100.0 / p.orders END FROM c, p
UNION ALL SELECT 'avg_order_value', c.aov, p.aov, CASE WHEN p.aov <> 0 THEN (c.aov - p.aov) * 100.0 / p.aov END FROM c, p
UNION ALL SELECT 'repeat_rate_pct', c.rr, p.rr, c.rr - p.rr FROM c, p
"""
