"""How order values spread: exact percentiles per region and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions import ratio_half_up
from bizlens.operators.stats import exact_quantiles_bracketed
from bizlens.plans.sales import MONEY, SalesTables, completed_orders, line_revenue
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE, ratio_half_up_sql

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_value_percentiles(s: SalesTables) -> DataFrame:
    """Orders, mean value and exact percentiles of the value of completed orders, per customer region and year.

    A few bulk orders pull the mean up; the percentiles show what usual and
    large orders are worth. A line without a price adds nothing to its order.
    """
    value = F.sum(F.coalesce(line_revenue(), F.lit(0))).cast(MONEY)
    per_order = s.lines().groupBy("order_id").agg(value.alias("value")).join(completed_orders(s), "order_id")
    regions = s.customers.where("region_name is not null").select("customer_id", "region_name")
    orders = per_order.join(regions, "customer_id").select("region_name", F.year("order_date").alias("order_year"), "value")
    keys = ["region_name", "order_year"]
    means = orders.groupBy(*keys).agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("orders"))
    spread = exact_quantiles_bracketed(orders, "value", PERCENTILES, keys)
    mean = ratio_half_up("total", "orders", 2, scale=2).cast(MONEY)
    return means.join(spread, keys).select(*keys, "orders", mean.alias("avg_order_value"), *PERCENTILES).orderBy(*keys)


ORDER_VALUE_PERCENTILES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT order_id, customer_id, order_date, coalesce(sum(quantity * unit_price), 0) AS v FROM cl GROUP BY ALL),
r AS (SELECT region_name, CAST(year(order_date) AS INTEGER) AS order_year, v FROM o JOIN customers USING (customer_id) WHERE region_name IS NOT NULL)
SELECT region_name, order_year, count(*) AS orders, CAST({ratio_half_up_sql('sum(v)', 'count(*)', 2, 2)} AS DECIMAL(38,2)) AS avg_order_value,
       quantile_cont(CAST(v AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(v AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(v AS DOUBLE), 0.99) AS p99
FROM r GROUP BY region_name, order_year ORDER BY region_name, order_year
"""
