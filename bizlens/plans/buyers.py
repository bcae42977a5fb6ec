"""Who buys in which months: exact and approximate distinct buyers over any pair of months.

Both reports store a small summary per group and month and answer from it, so
a dashboard can ask for any period without reading orders or lines again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_key
from bizlens.operators.joins import join_spread
from bizlens.plans.sales import SalesTables, completed_lines, completed_orders
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE
from bizlens.sources import input_version, write_report

SKETCH_BITS = 15  # 32,768 entries: a standard error of 0.55% of the customers of both months


def month_number(day: str) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"))


# ---------------------------------------------------------------- categories


def category_months(s: SalesTables) -> DataFrame:
    """Summary per category and month of completed sales: orders, and buyers by the month they last bought in before.

    A customer counts in a span of months exactly once: in the first of its
    months in which they bought, where the last purchase lies before the span.
    So these counts, at most one per earlier month, give the exact buyers of
    any span, however many customers there are.
    """
    products = s.products.select("product_id", "category_id").where("category_id is not null")
    lines = completed_lines(s).select("order_id", "customer_id", "product_id", month_number("order_date").alias("month"))
    orders = join_spread(lines, products, "product_id", by="order_id").select("category_id", "customer_id", "order_id", "month").distinct()
    # One row per customer and month: a very large customer is as small as any other.
    active = orders.groupBy("category_id", "customer_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    last = F.lag("month").over(Window.partitionBy("category_id", "customer_id").orderBy("month"))
    by_last = active.withColumn("last", last).groupBy("category_id", "month", "last").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"))
    months = by_last.groupBy("category_id", "month").agg(
        F.sum("orders").alias("orders"), F.collect_list(F.struct("last", "buyers")).alias("buyers_by_last")
    )
    return months.join(F.broadcast(s.categories.select("category_id", "category_name")), "category_id")


def buyers_by_span(months: DataFrame) -> DataFrame:
    """Orders and distinct buyers per category for every span of months, from :func:`category_months` alone."""
    edges = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = edges.where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("month"), "lo")
    grid = months.select("category_id", "category_name").distinct().crossJoin(F.broadcast(calendar))
    filled = grid.join(months.drop("category_name"), ["category_id", "month"], "left")
    begun = filled.select("*", F.explode(F.sequence("lo", "month")).alias("start"))
    fresh = F.filter("buyers_by_last", lambda b: b["last"].isNull() | (b["last"] < F.col("start")))
    added = F.aggregate(F.coalesce(fresh, F.array().cast("array<struct<last:int,buyers:bigint>>")), F.lit(0).cast("bigint"), lambda n, b: n + b["buyers"])
    span = Window.partitionBy("category_id", "start").orderBy("month")
    total = lambda c: F.sum(c).over(span).cast("bigint")
    return begun.withColumn("added", added).select(
        "category_id",
        "category_name",
        month_name("start").alias("from_month"),
        month_name("month").alias("to_month"),
        total(F.coalesce("orders", F.lit(0))).alias("orders"),
        total("added").alias("buyers"),
    )


def category_buyers_by_period(spark: SparkSession, s: SalesTables, out_dir: str) -> DataFrame:
    """Write the monthly summaries once per state of the input, and answer every span of months from them."""
    version = input_version(s.categories, s.products, s.shop_orders, s.order_lines)
    return buyers_by_span(spark.read.parquet(write_report(category_months(s), os.path.join(out_dir, "category_months", version))))


CATEGORY_BUYERS_BY_PERIOD_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT category_id, category_name, order_id, customer_id, date_trunc('month', order_date) AS m
      FROM cl JOIN products USING (product_id) JOIN categories USING (category_id)),
g AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM a),
p AS (SELECT f.m AS f, t.m AS t FROM g f JOIN g t ON f.m <= t.m),
c AS (SELECT DISTINCT category_id, category_name FROM a)
SELECT c.category_id, c.category_name, strftime(f, '%Y-%m') AS from_month, strftime(t, '%Y-%m') AS to_month,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM c CROSS JOIN p LEFT JOIN a ON a.category_id = c.category_id AND a.m BETWEEN f AND t
GROUP BY ALL
"""


# ---------------------------------------------------------------- regions


def approx_returning_buyers(s: SalesTables, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated share of a month's buyers who bought again in a later month, per region and pair of months.

    One Theta sketch per region and month holds a fixed number of hashed
    customers; intersecting two of them estimates who bought in both. An
    estimate is off by about ``2 ** (-bits / 2)`` of the customers of both
    months, and exact while these are fewer than ``2 ** bits``.
    """
    active = completed_orders(s).select("customer_id", month_key("order_date").alias("month")).distinct()
    regions = s.customers.where("region_name is not null").select("customer_id", "region_name")
    sketches = active.join(regions, "customer_id").groupBy("region_name", "month").agg(F.theta_sketch_agg("customer_id", F.lit(bits)).alias("sketch"))
    a, b = sketches.alias("a"), sketches.alias("b")
    pairs = a.join(b, (F.col("a.region_name") == F.col("b.region_name")) & (F.col("a.month") < F.col("b.month")))
    both = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return pairs.select(
        "a.region_name",
        F.col("a.month").alias("from_month"),
        F.col("b.month").alias("to_month"),
        F.theta_sketch_estimate("a.sketch").cast("bigint").alias("buyers"),
        both.cast("bigint").alias("returned"),
    ).withColumn("return_pct", F.try_divide(F.lit(100.0) * F.col("returned"), F.col("buyers")))


#: Exact counts, for comparison.
RETURNING_BUYERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT DISTINCT region_name, customer_id, strftime(order_date, '%Y-%m') AS m FROM done JOIN customers USING (customer_id) WHERE region_name IS NOT NULL),
n AS (SELECT region_name, m, count(*) AS buyers FROM a GROUP BY ALL),
r AS (SELECT a.region_name, a.m AS f, b.m AS t, count(*) AS returned FROM a JOIN a b ON a.customer_id = b.customer_id AND a.region_name = b.region_name AND a.m < b.m GROUP BY ALL)
SELECT x.region_name, x.m AS from_month, y.m AS to_month, x.buyers, coalesce(returned, 0) AS returned, 100.0 * coalesce(returned, 0) / x.buyers AS return_pct
FROM n x JOIN n y ON x.region_name = y.region_name AND x.m < y.m LEFT JOIN r ON r.region_name = x.region_name AND r.f = x.m AND r.t = y.m
"""
