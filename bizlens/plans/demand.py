"""Demand per product over a calendar without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import deal_out
from bizlens.plans.sales import AS_OF, SalesTables, completed_lines
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE

WINDOW_DAYS = 90


def demand_moving_average(s: SalesTables, as_of: str = AS_OF, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Units and their moving average for every product and day from its first sale to ``as_of``.

    The window reaches from ``window_days`` before a day to the day itself, as
    in the reorder alerts, and its sum is divided by ``window_days``; days
    without sales and days before the first sale count as 0.

    Sales are summed per product and day first, so a best-seller is a row per
    day. The sum of the window changes only on days with sales and when these
    leave it again, so it is kept as a running total over those days. Each of
    them then spawns the days until the next one, which fills the calendar
    last: nothing has to sort or hold its many rows.
    """
    end = F.to_date(F.lit(as_of))
    lines = completed_lines(s).where(F.col("order_date") <= end)
    daily = lines.groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").cast("bigint").alias("sold"))
    daily = deal_out(daily, "product_id").join(s.products.select("product_id"), "product_id", "left_semi")
    sale = F.struct("day", F.col("sold").alias("units"), F.col("sold").alias("change"))
    leaving = F.struct(F.date_add("day", window_days + 1).alias("day"), F.lit(0).cast("bigint").alias("units"), (-F.col("sold")).alias("change"))
    changes = daily.select("product_id", F.inline(F.array(sale, leaving))).where(F.col("day") <= end)
    changes = changes.groupBy("product_id", "day").agg(F.sum("units").alias("sold"), F.sum("change").alias("change"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), end)
    totals = changes.select("product_id", F.col("day").alias("since"), "sold", F.sum("change").over(by_day).alias("recent"), until.alias("until"))
    days = totals.select("product_id", "since", "sold", "recent", F.explode(F.sequence("since", "until")).alias("day"))
    return days.select(
        "product_id",
        "day",
        F.when(F.col("day") == F.col("since"), F.col("sold")).otherwise(F.lit(0)).cast("bigint").alias("units"),
        (F.col("recent") / F.lit(float(window_days))).alias("avg_daily_units"),
    )


DEMAND_MOVING_AVERAGE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT product_id, order_date AS day, sum(quantity) AS sold FROM cl JOIN products USING (product_id)
      WHERE order_date <= DATE '2024-12-31' GROUP BY ALL),
f AS (SELECT product_id, min(day) AS first FROM d GROUP BY ALL),
g AS (SELECT product_id, CAST(unnest(generate_series(first, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM f),
u AS (SELECT g.*, CAST(coalesce(sold, 0) AS BIGINT) AS units FROM g LEFT JOIN d USING (product_id, day))
SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 90 PRECEDING AND CURRENT ROW) / 90.0 AS avg_daily_units FROM u
"""
