"""Sales reports over the shop tables.

Orders arrive as versions: the current state of an order is its version with
the greatest ``updated_at``, with the status trimmed and lower-cased. Order
lines can be delivered twice; each ``line_id`` counts once. Every report
below builds on those two rules.

Scale notes. The latest version is picked with a ``max(struct(...))``
aggregate, which combines map-side, so an order with many versions or copies
never lands whole in one task. Reports that end at order, customer or product
grain aggregate the lines to that grain *before* joining a dimension, so a
hot customer or product is already one row when it meets the join. The fixed
``categories`` table is broadcast; customers and products grow with the data
and are left to Spark's size-checked broadcast and AQE's skew-join split.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_key, normalized_status, pct_half_up, ratio_half_up
from bizlens.operators.joins import deal_out, join_spread
from bizlens.operators.windows import cumulative_share
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE, pct_half_up_sql, ratio_half_up_sql
from bizlens.sources.tables import SALES_TABLES, read_tables

AS_OF = "2024-12-31"
MONEY = "decimal(38,2)"


@dataclass
class SalesTables:
    """The five shop tables, with the derived current orders and distinct lines."""

    categories: DataFrame
    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    _current: DataFrame | None = field(default=None, repr=False)
    _lines: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "SalesTables":
        return cls(**read_tables(spark, base_dir, SALES_TABLES))

    def current_orders(self) -> DataFrame:
        if self._current is None:
            self._current = current_orders(self.shop_orders)
        return self._current

    def lines(self) -> DataFrame:
        if self._lines is None:
            self._lines = distinct_lines(self.order_lines)
        return self._lines

    def with_curated(self, current: DataFrame, lines: DataFrame) -> "SalesTables":
        """The same tables with current orders and lines taken from written copies."""
        return SalesTables(
            self.categories, self.customers, self.products, self.shop_orders, self.order_lines, current, lines
        )


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Latest version of every order, status trimmed and lower-cased.

    Versions of one order never share ``updated_at`` and repeated rows are
    identical, so the maximum of ``(updated_at, ...)`` is a unique choice.
    """
    latest = shop_orders.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "customer_id", "order_date", "status")).alias("v")
    )
    return latest.select(
        "order_id",
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.order_date").alias("order_date"),
        normalized_status(F.col("v.status")).alias("status"),
        F.col("v.updated_at").alias("updated_at"),
    )


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once; repeated deliveries of a line are identical copies.

    Copies share their order, so dealing rows out by ``order_id`` brings them
    together and also serves the sums and joins per order that follow.
    """
    lines = order_lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")
    return deal_out(lines, "order_id").dropDuplicates(["order_id", "line_id"])


def line_revenue() -> F.Column:
    return F.col("quantity") * F.col("unit_price")


def completed_orders(s: SalesTables) -> DataFrame:
    return s.current_orders().where(F.col("status") == "completed").select("order_id", "customer_id", "order_date")


def completed_lines(s: SalesTables) -> DataFrame:
    """Lines of current completed orders, with the order's customer and date."""
    return s.lines().join(completed_orders(s), "order_id")


def completed_order_revenue(s: SalesTables) -> DataFrame:
    """One row per completed order that has lines: revenue, customer and date.

    Lines are summed per order before the join, so both join sides are
    unique per ``order_id`` and co-partitioned by it.
    """
    per_order = s.lines().groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    return per_order.join(completed_orders(s), "order_id")


def _categories(s: SalesTables) -> DataFrame:
    return F.broadcast(s.categories.select("category_id", "category_name"))


# ---------------------------------------------------------------- monthly_revenue


def monthly_revenue(s: SalesTables) -> DataFrame:
    """Completed orders, gross revenue and average order value per calendar month."""
    per_order = completed_order_revenue(s)
    monthly = per_order.groupBy(month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("gross_revenue")
    )
    return monthly.select(
        "month",
        "total_orders",
        F.col("gross_revenue").cast(MONEY).alias("gross_revenue"),
        ratio_half_up("gross_revenue", "total_orders", 2, scale=2).cast(MONEY).alias("avg_order_value"),
    ).orderBy("month")


MONTHLY_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
po AS (SELECT order_id, month, sum(quantity * unit_price) AS revenue FROM cl GROUP BY order_id, month)
SELECT month, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_revenue,
       CAST({ratio_half_up_sql('sum(revenue)', 'count(*)', 2, 2)} AS DECIMAL(38,2)) AS avg_order_value
FROM po GROUP BY month ORDER BY month
"""


# ---------------------------------------------------------------- category_revenue


def _category_sales(s: SalesTables) -> DataFrame:
    products = s.products.select("product_id", "category_id", "cost_price")
    return join_spread(completed_lines(s), products, "product_id", by="order_id").join(_categories(s), "category_id")


def category_revenue(s: SalesTables) -> DataFrame:
    """Revenue, gross profit, order count and revenue share per product category."""
    sales = _category_sales(s)
    per_cat = sales.groupBy("category_id", "category_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(line_revenue()).alias("category_revenue"),
        F.sum(F.col("quantity") * (F.col("unit_price") - F.col("cost_price"))).alias("gross_profit"),
    )
    total = F.sum("category_revenue").over(Window.partitionBy())
    return per_cat.select(
        "category_id",
        "category_name",
        "orders",
        F.col("category_revenue").cast(MONEY).alias("category_revenue"),
        F.col("gross_profit").cast(MONEY).alias("gross_profit"),
        pct_half_up("category_revenue", total, 1, scale=2).alias("revenue_pct"),
    )


def category_revenue_report(s: SalesTables) -> DataFrame:
    return (
        category_revenue(s)
        .orderBy(F.desc_nulls_last("category_revenue"), "category_id")
        .drop("category_id")
    )


CATEGORY_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
x AS (
  SELECT c.category_id, c.category_name, cl.order_id, cl.quantity * cl.unit_price AS rev,
         cl.quantity * (cl.unit_price - p.cost_price) AS profit
  FROM cl JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
),
g AS (
  SELECT category_id, category_name, count(DISTINCT order_id) AS orders, sum(rev) AS category_revenue,
         sum(profit) AS gross_profit FROM x GROUP BY category_id, category_name
)
SELECT category_name, CAST(orders AS BIGINT) AS orders,
       CAST(category_revenue AS DECIMAL(38,2)) AS category_revenue,
       CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       {pct_half_up_sql('category_revenue', '(SELECT sum(category_revenue) FROM g)', 1, 2)} AS revenue_pct
FROM g ORDER BY category_revenue DESC
"""


# ---------------------------------------------------------------- top_skus


def product_sales(s: SalesTables) -> DataFrame:
    """Completed units, revenue and profit per product with a known category.

    Lines are summed per product first, so the best seller is a single row by
    the time it meets the product join.
    """
    per_product = completed_lines(s).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(line_revenue()).alias("total_revenue"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias("_priced_units"),
    )
    products = s.products.select("product_id", "sku", "product_name", "category_id", "cost_price")
    joined = per_product.join(products, "product_id").join(_categories(s), "category_id")
    # The product's cost is one value, so profit over priced lines is revenue minus cost times their units.
    profit = F.col("total_revenue") - F.col("_priced_units") * F.col("cost_price")
    return joined.select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        profit.cast(MONEY).alias("gross_profit"),
    )


def top_skus(s: SalesTables, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest completed revenue (ties by product id)."""
    ranked = product_sales(s).orderBy(F.desc_nulls_last("total_revenue"), "product_id").limit(k)
    return ranked.select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "units_sold",
        "total_revenue",
        "gross_profit",
        F.when(F.col("total_revenue") == 0, F.lit(None))
        .otherwise(pct_half_up("gross_profit", "total_revenue", 1, scale=2))
        .alias("margin_pct"),
    )


def top_skus_report(s: SalesTables, k: int = 10) -> DataFrame:
    return top_skus(s, k).orderBy(F.desc_nulls_last("total_revenue"), "product_id").drop("product_id")


TOP_SKUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (
  SELECT p.product_id, p.sku, p.product_name, c.category_name,
         sum(cl.quantity) AS units_sold, sum(cl.quantity * cl.unit_price) AS total_revenue,
         sum(cl.quantity * (cl.unit_price - p.cost_price)) AS gross_profit
  FROM cl JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
  GROUP BY ALL
)
SELECT sku, product_name, category_name, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       {pct_half_up_sql('gross_profit', 'total_revenue', 1, 2)} AS margin_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
"""


# ---------------------------------------------------------------- region_revenue


def customer_sales(s: SalesTables) -> DataFrame:
    """Completed orders with lines, summed per customer: orders, revenue, first and last date."""
    return completed_order_revenue(s).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def region_revenue(s: SalesTables) -> DataFrame:
    """Completed orders, distinct customers, revenue and order value per customer region."""
    customers = s.customers.where(F.col("region_id").isNotNull()).select("customer_id", "region_id", "region_name")
    per_region = (
        customer_sales(s)
        .join(customers, "customer_id")
        .groupBy("region_id", "region_name")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count(F.lit(1)).alias("unique_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return per_region.select(
        "region_id",
        "region_name",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        ratio_half_up("total_revenue", "total_orders", 2, scale=2).cast(MONEY).alias("avg_order_value"),
    )


def region_revenue_report(s: SalesTables) -> DataFrame:
    return region_revenue(s).orderBy(F.desc_nulls_last("total_revenue"), "region_id").drop("region_id")


REGION_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (
  SELECT c.region_id, c.region_name, count(DISTINCT cl.order_id) AS total_orders,
         count(DISTINCT cl.customer_id) AS unique_customers, sum(cl.quantity * cl.unit_price) AS total_revenue
  FROM cl JOIN customers c USING (customer_id) WHERE c.region_id IS NOT NULL GROUP BY ALL
)
SELECT region_name, CAST(total_orders AS BIGINT) AS total_orders, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST({ratio_half_up_sql('total_revenue', 'total_orders', 2, 2)} AS DECIMAL(38,2)) AS avg_order_value
FROM g ORDER BY total_revenue DESC
"""


# ---------------------------------------------------------------- repeat_purchase_rate


def repeat_purchase_rate(s: SalesTables, min_orders: int = 2) -> DataFrame:
    """Share of customers with ``min_orders`` or more completed orders; reads orders only."""
    per_customer = completed_orders(s).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n") >= min_orders).alias("repeat_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"),
    )
    return totals.select(
        F.col("total_customers").cast("bigint").alias("total_customers"),
        F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
        pct_half_up("repeat_customers", "total_customers", 1).alias("repeat_rate_pct"),
        ratio_half_up("orders", "total_customers", 2).cast("double").alias("avg_orders_per_customer"),
    )


REPEAT_PURCHASE_RATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pc AS (SELECT customer_id, count(*) AS n FROM done GROUP BY customer_id),
t AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
             coalesce(sum(n), 0) AS orders FROM pc)
SELECT CAST(total_customers AS BIGINT) AS total_customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
       {pct_half_up_sql('repeat_customers', 'total_customers', 1)} AS repeat_rate_pct,
       {ratio_half_up_sql('orders', 'total_customers', 2)} AS avg_orders_per_customer
FROM t
"""


# ---------------------------------------------------------------- customer_lifetime_value


def customer_lifetime_value(s: SalesTables) -> DataFrame:
    """Historical completed revenue, order count and activity span per buying customer."""
    customers = s.customers.where(F.col("region_id").isNotNull()).select(
        "customer_id", "full_name", "region_name", "registered_at"
    )
    joined = customer_sales(s).join(customers, "customer_id")
    return joined.select(
        "customer_id",
        "full_name",
        "region_name",
        F.col("registered_at").alias("first_registered"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("revenue").cast(MONEY).alias("lifetime_revenue"),
        "first_order",
        "last_order",
        F.datediff("last_order", "first_order").alias("days_active"),
    )


def customer_lifetime_value_report(s: SalesTables) -> DataFrame:
    return customer_lifetime_value(s).orderBy(F.desc_nulls_last("lifetime_revenue"), "customer_id")


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.customer_id, c.full_name, c.region_name, c.registered_at AS first_registered,
       CAST(count(DISTINCT cl.order_id) AS BIGINT) AS total_orders,
       CAST(sum(cl.quantity * cl.unit_price) AS DECIMAL(38,2)) AS lifetime_revenue,
       min(cl.order_date) AS first_order, max(cl.order_date) AS last_order,
       CAST(datediff('day', min(cl.order_date), max(cl.order_date)) AS INTEGER) AS days_active
FROM cl JOIN customers c USING (customer_id)
WHERE c.region_id IS NOT NULL
GROUP BY c.customer_id, c.full_name, c.region_name, c.registered_at
ORDER BY lifetime_revenue DESC, customer_id
"""


# ---------------------------------------------------------------- reorder_alerts

REORDER_NOW = "⚠ REORDER NOW"
LOW_MONITOR = "⚡ LOW — MONITOR"
STOCK_OK = "OK"


def reorder_alerts(s: SalesTables, as_of: str = AS_OF, window_days: int = 90, low_days: int = 14) -> DataFrame:
    """Stock status of every product from stock, reorder point and trailing completed demand.

    Demand is the completed units ordered on or after ``as_of - window_days``
    (no upper bound), averaged over ``window_days``. The status compares
    unrounded values with integer arithmetic.
    """
    since = F.date_sub(F.to_date(F.lit(as_of)), window_days)
    demand = (
        completed_lines(s)
        .where(F.col("order_date") >= since)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    products = s.products.select("product_id", "sku", "product_name", "category_id", "stock_on_hand", "reorder_point")
    board = products.join(_categories(s), "category_id").join(demand, "product_id", "left")
    demand_c = F.col("demand")
    has_demand = demand_c.isNotNull() & (demand_c > 0)
    cover_days_x_demand = F.col("stock_on_hand").cast("bigint") * window_days
    status = (
        F.when(F.col("stock_on_hand") <= F.col("reorder_point"), F.lit(REORDER_NOW))
        .when(has_demand & (cover_days_x_demand <= demand_c * low_days), F.lit(LOW_MONITOR))
        .otherwise(F.lit(STOCK_OK))
    )
    return board.select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        "stock_on_hand",
        "reorder_point",
        F.when(has_demand, ratio_half_up(demand_c, F.lit(window_days), 2))
        .otherwise(F.lit(0))
        .cast(MONEY)
        .alias("avg_daily_units"),
        F.when(has_demand, ratio_half_up(cover_days_x_demand, demand_c, 0)).cast("decimal(38,0)").alias("days_of_stock"),
        status.alias("stock_status"),
    )


def status_priority(c: str = "stock_status") -> F.Column:
    return F.when(F.col(c) == REORDER_NOW, 1).when(F.col(c) == LOW_MONITOR, 2).otherwise(3)


def reorder_alerts_report(s: SalesTables, as_of: str = AS_OF) -> DataFrame:
    return reorder_alerts(s, as_of).orderBy(status_priority(), "stock_on_hand", "sku").drop("product_id")


REORDER_ALERTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
dm AS (SELECT product_id, sum(quantity) AS demand FROM cl WHERE order_date >= DATE '2024-12-31' - INTERVAL 90 DAY
       GROUP BY product_id),
b AS (
  SELECT p.sku, p.product_name, c.category_name, p.stock_on_hand, p.reorder_point, dm.demand
  FROM products p JOIN categories c ON c.category_id = p.category_id LEFT JOIN dm USING (product_id)
),
r AS (
  SELECT *, CASE WHEN stock_on_hand <= reorder_point THEN '{REORDER_NOW}'
                 WHEN demand > 0 AND stock_on_hand * 90 <= demand * 14 THEN '{LOW_MONITOR}'
                 ELSE 'OK' END AS stock_status FROM b
)
SELECT sku, product_name, category_name, stock_on_hand, reorder_point,
       CAST(CASE WHEN demand > 0 THEN {ratio_half_up_sql('demand', '90', 2)} ELSE 0 END AS DECIMAL(38,2)) AS avg_daily_units,
       CAST(CASE WHEN demand > 0 THEN {ratio_half_up_sql('stock_on_hand * 90', 'demand', 0)} END AS DECIMAL(38,0)) AS days_of_stock,
       stock_status
FROM r
ORDER BY CASE stock_status WHEN '{REORDER_NOW}' THEN 1 WHEN '{LOW_MONITOR}' THEN 2 ELSE 3 END, stock_on_hand, sku
"""


# ---------------------------------------------------------------- mom_revenue_growth


def mom_revenue_growth(s: SalesTables) -> DataFrame:
    """Monthly completed revenue, the previous present month's revenue and the change."""
    monthly = monthly_revenue(s).select("month", F.col("gross_revenue").alias("revenue"))
    # One row per month: a single ordered window over a few dozen rows.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_prev = monthly.withColumn("prev_month_revenue", prev)
    growth = F.when(
        F.col("prev_month_revenue") != 0,
        pct_half_up(F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue", 1, scale=2),
    )
    return with_prev.select(
        "month", "revenue", F.col("prev_month_revenue").cast(MONEY).alias("prev_month_revenue"), growth.alias("mom_growth_pct")
    ).orderBy("month")


MOM_REVENUE_GROWTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT month, sum(quantity * unit_price) AS revenue FROM cl GROUP BY month),
w AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       CASE WHEN prev <> 0 THEN {pct_half_up_sql('revenue - prev', 'prev', 1, 2)} END AS mom_growth_pct
FROM w ORDER BY month
"""


# ---------------------------------------------------------------- category_refund_rate


def category_refund_rate(s: SalesTables, distinct_orders: bool = False) -> DataFrame:
    """Per category: orders of any status, refunded lines, refund rate and refunded revenue.

    The refunded count is of *lines* of refunded orders, over distinct orders
    of any status, so the rate can exceed 100. ``distinct_orders=True``
    counts refunded orders instead.
    """
    orders = s.current_orders().select("order_id", "status")
    products = s.products.select("product_id", "category_id")
    lines = join_spread(s.lines().join(orders, "order_id"), products, "product_id", by="order_id").join(_categories(s), "category_id")
    refunded = F.col("status") == "refunded"
    refunded_count = (
        F.count_distinct(F.when(refunded, F.col("order_id"))) if distinct_orders else F.count_if(refunded)
    )
    per_cat = lines.groupBy("category_id", "category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        refunded_count.alias("refunded_orders"),
        F.sum(F.when(refunded, line_revenue())).alias("refunded_revenue"),
    )
    return per_cat.select(
        "category_id",
        "category_name",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("refunded_orders").cast("bigint").alias("refunded_orders"),
        pct_half_up("refunded_orders", "total_orders", 1).alias("refund_rate_pct"),
        F.coalesce(F.col("refunded_revenue"), F.lit(0)).cast(MONEY).alias("refunded_revenue"),
    )


def category_refund_rate_report(s: SalesTables) -> DataFrame:
    return (
        category_refund_rate(s)
        .orderBy(F.desc_nulls_last("refund_rate_pct"), "category_name", "category_id")
        .drop("category_id")
    )


CATEGORY_REFUND_RATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
x AS (
  SELECT c.category_id, c.category_name, ln.order_id, cur.status, ln.quantity * ln.unit_price AS rev
  FROM ln JOIN cur USING (order_id) JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
),
g AS (
  SELECT category_id, category_name, count(DISTINCT order_id) AS total_orders,
         count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
         coalesce(sum(rev) FILTER (WHERE status = 'refunded'), 0) AS refunded_revenue
  FROM x GROUP BY ALL
)
SELECT category_name, CAST(total_orders AS BIGINT) AS total_orders, CAST(refunded_orders AS BIGINT) AS refunded_orders,
       {pct_half_up_sql('refunded_orders', 'total_orders', 1)} AS refund_rate_pct,
       CAST(refunded_revenue AS DECIMAL(38,2)) AS refunded_revenue
FROM g ORDER BY refund_rate_pct DESC, category_name
"""


# ---------------------------------------------------------------- current_orders, slow_movers, sku_abc_tiers

CURRENT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, customer_id, order_date, status, updated_at FROM cur
"""


def slow_movers(s: SalesTables, k: int = 10) -> DataFrame:
    """The ``k`` products with the fewest completed units, unsold products included."""
    per_product = completed_lines(s).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("rev")
    )
    products = s.products.select("product_id", "sku", "product_name")
    joined = products.join(per_product, "product_id", "left").select(
        "product_id",
        "sku",
        "product_name",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return joined.orderBy("units_sold", "product_id").limit(k)


SLOW_MOVERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pp AS (SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) AS rev FROM cl GROUP BY product_id)
SELECT p.product_id, p.sku, p.product_name, CAST(coalesce(pp.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(pp.rev, 0) AS DECIMAL(38,2)) AS revenue
FROM products p LEFT JOIN pp USING (product_id)
ORDER BY units_sold, product_id LIMIT 10
"""


def sku_abc_tiers(s: SalesTables, a: float = 0.70, b: float = 0.90) -> DataFrame:
    """ABC tier of every product by its running share of completed revenue."""
    per_product = completed_lines(s).groupBy("product_id").agg(F.sum(line_revenue()).alias("rev"))
    products = s.products.select("product_id")
    revenue = products.join(per_product, "product_id", "left").select(
        "product_id", F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    shares = cumulative_share(revenue, "product_id", "revenue")
    return shares.select(
        "product_id",
        "revenue",
        "cum_share",
        abc_tier_expr("cum_value", "total_value", a, b).alias("abc_tier"),
    )


def abc_tier_expr(cum: str, total: str, a: float = 0.70, b: float = 0.90) -> F.Column:
    """'A' while the running share is at most ``a``, 'B' up to ``b``, else 'C' (exact decimal test); 'C' without revenue."""
    ca = F.lit(str(a)).cast("decimal(10,4)")
    cb = F.lit(str(b)).cast("decimal(10,4)")
    cum_c, tot_c = F.col(cum), F.col(total)
    return (
        F.when(tot_c == 0, F.lit("C")).when(cum_c <= tot_c * ca, F.lit("A")).when(cum_c <= tot_c * cb, F.lit("B")).otherwise(F.lit("C"))
    )


SKU_ABC_TIERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pp AS (SELECT product_id, sum(quantity * unit_price) AS rev FROM cl GROUP BY product_id),
r AS (SELECT p.product_id, CAST(coalesce(pp.rev, 0) AS DECIMAL(38,2)) AS revenue FROM products p LEFT JOIN pp USING (product_id)),
c AS (SELECT product_id, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER () AS total FROM r)
SELECT product_id, revenue, CASE WHEN total = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total = 0 THEN 'C' WHEN cum <= total * 0.70 THEN 'A' WHEN cum <= total * 0.90 THEN 'B' ELSE 'C' END AS abc_tier
FROM c
"""


# ---------------------------------------------------------------- customer_churn_by_region


def customer_churn_by_region(s: SalesTables, year: int = 2024) -> DataFrame:
    """Per region, last year's buyers and the share of them without a completed order in ``year``.

    Orders are reduced to two flags per customer before they meet the customer table.
    """
    when = F.year("order_date")
    years = completed_orders(s).where(when.isin(year - 1, year)).groupBy("customer_id").agg(
        F.bool_or(when == year - 1).alias("_last"), F.bool_or(when == year).alias("_this")
    )
    regions = s.customers.where(F.col("region_name").isNotNull()).select("customer_id", "region_name")
    buyers = years.where("_last").join(regions, "customer_id")
    g = buyers.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("buyers_last_year"), F.count_if(~F.col("_this")).alias("churned")
    )
    return g.select(
        "region_name", "buyers_last_year", "churned", pct_half_up("churned", "buyers_last_year", 1).alias("churn_rate_pct")
    )


CUSTOMER_CHURN_BY_REGION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
y AS (SELECT customer_id, bool_or(year(order_date) = 2023) AS l, bool_or(year(order_date) = 2024) AS t
      FROM cur WHERE status = 'completed' GROUP BY customer_id)
SELECT region_name, count(*) AS buyers_last_year, count(*) FILTER (WHERE NOT t) AS churned,
       {pct_half_up_sql("count(*) FILTER (WHERE NOT t)", "count(*)", 1)} AS churn_rate_pct
FROM y JOIN customers USING (customer_id) WHERE l AND region_name IS NOT NULL GROUP BY region_name
"""
