"""Completed revenue per month as known at its close, and what changed it since."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import month_key, normalized_status
from bizlens.operators.joins import deal_out
from bizlens.plans.sales import MONEY, SalesTables, line_revenue
from bizlens.sources import input_version, write_report

CLOSE_DAY = 6  # of the following month, at midnight


def order_states(s: SalesTables) -> DataFrame:
    """Per order its month, the month's cutoff, and whether it is completed now and was at the cutoff."""
    current = s.current_orders().select(
        "order_id",
        month_key("order_date").alias("month"),
        F.date_add(F.add_months(F.trunc("order_date", "month"), 1), CLOSE_DAY - 1).cast("timestamp_ntz").alias("cutoff"),
        (F.col("status") == "completed").alias("now"),
    )
    known = s.shop_orders.select("order_id", "updated_at", "status").join(current, "order_id")
    closed = F.max(F.when(F.col("updated_at") < F.col("cutoff"), F.struct("updated_at", "status")))
    per_order = known.groupBy("order_id", "month", "cutoff", "now").agg(closed.alias("v"))
    then = F.coalesce(normalized_status(F.col("v.status")) == "completed", F.lit(False))
    return per_order.select("order_id", "month", "cutoff", F.coalesce("now", F.lit(False)).alias("now"), then.alias("then"))


def counted_lines(s: SalesTables) -> DataFrame:
    """Every line that counts now or counted at its month's close, with its value."""
    lines = s.order_lines.select("line_id", "order_id", "quantity", "unit_price", "loaded_at")
    lines = deal_out(lines, "order_id").dropDuplicates(["order_id", "line_id"])
    states = order_states(s).where(F.col("now") | F.col("then"))
    late = F.col("loaded_at") >= F.col("cutoff")
    rows = lines.join(states, "order_id").select(
        "month", "now", late.alias("late"), (F.col("then") & ~late).alias("closed"), F.coalesce(line_revenue(), F.lit(0)).alias("value")
    )
    return rows.where(F.col("now") | F.col("closed"))


def _total(condition) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0)).cast(MONEY)


def month_close_restatement(spark: SparkSession, s: SalesTables, out_dir: str) -> DataFrame:
    """Write each month's revenue at close as ``revenue_at_close``; return it with the changes since.

    Both tables are written once for a state of the input, so a rerun or a
    restart after a stop reuses what is there.
    """
    now, closed, late = F.col("now"), F.col("closed"), F.col("late")
    version = input_version(s.shop_orders, s.order_lines)
    monthly = counted_lines(s).groupBy("month").agg(
        _total(closed).alias("revenue_at_close"),
        _total(now & ~closed & late).alias("late_lines"),
        _total(now & ~closed & ~late).alias("late_status"),
        _total(closed & ~now).alias("removed"),
        _total(now).alias("revenue_now"),
    )
    restated = spark.read.parquet(write_report(monthly, os.path.join(out_dir, "restatement", version)))
    write_report(restated.select("month", "revenue_at_close"), os.path.join(out_dir, "revenue_at_close", version))
    return restated


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH cur AS (
  SELECT order_id, arg_max(order_date, updated_at) AS d, lower(trim(arg_max(status, updated_at))) = 'completed' AS is_now
  FROM shop_orders GROUP BY order_id
),
c AS (SELECT *, date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS cutoff FROM cur),
o AS (
  SELECT c.order_id, c.d, c.cutoff, c.is_now,
         coalesce((SELECT lower(trim(arg_max(v.status, v.updated_at))) = 'completed'
                   FROM shop_orders v WHERE v.order_id = c.order_id AND v.updated_at < c.cutoff), false) AS was
  FROM c
),
l AS (SELECT DISTINCT line_id, order_id, coalesce(quantity * unit_price, 0) AS v, loaded_at FROM order_lines),
x AS (SELECT strftime(d, '%Y-%m') AS month, v, is_now, loaded_at >= cutoff AS late, was AND loaded_at < cutoff AS closed FROM l JOIN o USING (order_id))
SELECT month, coalesce(sum(v) FILTER (WHERE closed), 0) AS revenue_at_close,
       coalesce(sum(v) FILTER (WHERE is_now AND NOT closed AND late), 0) AS late_lines,
       coalesce(sum(v) FILTER (WHERE is_now AND NOT closed AND NOT late), 0) AS late_status,
       coalesce(sum(v) FILTER (WHERE closed AND NOT is_now), 0) AS removed,
       coalesce(sum(v) FILTER (WHERE is_now), 0) AS revenue_now
FROM x WHERE is_now OR closed GROUP BY month
"""
