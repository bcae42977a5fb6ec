"""Monthly completed revenue kept current from streams of order versions and order lines.

Both streams become one stream of events. A streaming aggregation keeps, per
order, its latest version and its distinct lines in the state store; no
Python runs per order. Each micro-batch sums the orders as they then stand
into a per-month totals table, written once per epoch. So a late status
change or a late line amends the month it belongs to, and a restart neither
loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import month_key, normalized_status, ratio_half_up
from bizlens.streaming.common import fold_into_totals, latest_totals

VERSION = "struct<updated_at:timestamp_ntz,customer_id:bigint,order_date:date,status:string>"
LINE = "struct<line_id:bigint,cents:bigint>"


def order_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order versions and lines as one stream of ``(order_id, version, line)`` (revenue in cents)."""
    version = F.struct("updated_at", "customer_id", "order_date", "status").cast(VERSION)
    cents = (F.col("quantity") * F.col("unit_price") * 100).cast("long")
    line = F.struct("line_id", cents.alias("cents")).cast(LINE)
    o = orders.select("order_id", version.alias("version"), F.lit(None).cast(LINE).alias("line"))
    return o.unionByName(lines.select("order_id", F.lit(None).cast(VERSION).alias("version"), line.alias("line")))


def tracked_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order so far with its latest ``version`` and its ``lines``; copies of a line collapse into one."""
    return order_events(orders, lines).groupBy("order_id").agg(
        F.max("version").alias("version"), F.collect_set("line").alias("lines")
    )


def monthly_totals(tracked: DataFrame) -> DataFrame:
    """Completed orders with lines, their revenue in cents and their priced lines per month."""
    completed = (normalized_status(F.col("version.status")) == "completed") & (F.size("lines") > 0)
    known = F.filter("lines.cents", lambda c: c.isNotNull())
    per_order = tracked.where(completed).select(
        month_key("version.order_date").alias("month"),
        F.aggregate(known, F.lit(0).cast("long"), lambda total, c: total + c).alias("cents"),
        F.size(known).alias("priced"),
    )
    return per_order.where("month is not null").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents"), F.sum("priced").alias("priced")
    )


def start(orders: DataFrame, lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the streaming query; totals land in ``out_dir/totals``, progress in ``out_dir/checkpoint``."""
    writer = (
        tracked_orders(orders, lines)
        .writeStream.foreachBatch(fold_into_totals(os.path.join(out_dir, "totals"), lambda _, tracked: monthly_totals(tracked)))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("complete")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly revenue as of the latest committed epoch, in the batch report's layout."""
    totals = latest_totals(spark, os.path.join(out_dir, "totals"))
    if totals is None:
        return spark.createDataFrame([], "month string, total_orders bigint, gross_revenue decimal(38,2), avg_order_value decimal(38,2)")
    revenue = F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(38,0)") / 100)).cast("decimal(38,2)")
    return (
        totals.where(F.col("orders") > 0)
        .select("month", F.col("orders").cast("bigint").alias("total_orders"), revenue.alias("gross_revenue"))
        .withColumn("avg_order_value", ratio_half_up("gross_revenue", "total_orders", 2, scale=2).cast("decimal(38,2)"))
        .orderBy("month")
    )
