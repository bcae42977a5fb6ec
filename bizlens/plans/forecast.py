"""Demand forecasts for restocking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import month_key
from bizlens.operators.joins import join_spread
from bizlens.plans.sales import SalesTables, completed_lines
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE

START = date(2024, 7, 1)
MONTHS = 6


def category_demand_forecast(s: SalesTables, start: date = START, months: int = MONTHS) -> DataFrame:
    """Completed units per category for ``months`` months from ``start``, beside what was sold then and a year earlier.

    The forecast of a month is the whole shop's units in that month a year
    earlier, times the shop's growth (the last six months against the same
    months a year before; none if those had no sales), times the category's
    share of the last twelve months. Single categories are too noisy for
    seasons and growth of their own. Categories without sales before
    ``start`` are left out, and orders from ``start`` on change no forecast.
    """
    first = F.lit(start)
    products = s.products.select("product_id", "category_id")
    lines = join_spread(completed_lines(s), products, "product_id", by="order_id")

    def units(since: int, until: int) -> Column:
        """Units sold from ``since`` months after the start until ``until`` months after it."""
        inside = (F.col("order_date") >= F.add_months(first, since)) & (F.col("order_date") < F.add_months(first, until))
        return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0))

    def month(k: int) -> Column:
        return F.struct(month_key(F.add_months(first, k)).alias("month"), units(k, k + 1).alias("actual_units"), units(k - 12, k - 11).alias("last_year_units"))

    sold = lines.groupBy("category_id").agg(
        F.count_if(F.col("order_date") < first).alias("known"),
        units(-6, 0).alias("recent"),
        units(-18, -12).alias("before"),
        units(-12, 0).alias("year"),
        F.array(*[month(k) for k in range(months)]).alias("months"),
    )
    # From here on there is a row per category and month.
    names = F.broadcast(s.categories.select("category_id", "category_name"))
    rows = sold.where("known > 0").join(names, "category_id").select("*", F.inline("months"))
    total = lambda c: F.sum(c).over(Window.partitionBy("month"))
    growth = F.coalesce(F.try_divide(total("recent"), total("before")), F.lit(1.0))
    share = F.coalesce(F.try_divide(F.col("year"), total("year")), F.lit(0.0))
    return rows.select(
        "category_id", "category_name", "month", (total("last_year_units") * growth * share).alias("forecast_units"), "actual_units", "last_year_units"
    ).orderBy("category_id", "month")


CATEGORY_DEMAND_FORECAST_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
x AS (SELECT c.category_id, c.category_name, cl.month, sum(cl.quantity) AS units
      FROM cl JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id GROUP BY ALL),
h AS (SELECT * FROM x WHERE month < '2024-07' AND category_id IN (SELECT category_id FROM x WHERE month < '2024-07')),
g AS (SELECT sum(units) FILTER (WHERE month >= '2024-01') / sum(units) FILTER (WHERE month BETWEEN '2023-01' AND '2023-06') AS growth,
             sum(units) FILTER (WHERE month >= '2023-07') AS year FROM h),
k AS (SELECT category_id, category_name, coalesce(sum(units) FILTER (WHERE month >= '2023-07'), 0) AS year FROM h GROUP BY ALL),
m AS (SELECT printf('2024-%02d', i) AS month, printf('2023-%02d', i) AS earlier FROM range(7, 13) t(i))
SELECT k.category_id, k.category_name, m.month,
       coalesce((SELECT sum(units) FROM h WHERE h.month = m.earlier), 0) * coalesce(g.growth, 1) * coalesce(k.year / g.year, 0) AS forecast_units,
       CAST(coalesce((SELECT sum(units) FROM x WHERE x.month = m.month AND x.category_id = k.category_id), 0) AS BIGINT) AS actual_units,
       CAST(coalesce((SELECT sum(units) FROM h WHERE h.month = m.earlier AND h.category_id = k.category_id), 0) AS BIGINT) AS last_year_units
FROM k, m, g ORDER BY k.category_id, m.month
"""
