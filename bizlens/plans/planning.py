"""Planning analyses: booking summaries, scenario costing and cumulative cash flow.

Inputs are supplied tables:

* ``bookings``: ``booking_id, booking_date, tier, cancelled, amount``
* ``cost_items``: ``project_id, item_id, is_labour, base_estimate``
* ``scenarios``: ``scenario, contingency, labour_multiplier, waste, change_orders``
  (a handful of rows, one per scenario)
* ``budgets``: ``project_id, budget``
* ``flows``: ``project_id, scenario, period, amount``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions import month_key, pct_half_up
from bizlens.operators.joins import join_spread
from bizlens.operators.windows import ordered_position

MONEY = "decimal(38,2)"


def booking_monthly_summary(bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations, cancellation rate and revenue by month and membership tier.

    Revenue counts bookings that were not cancelled. The cancellation rate
    is a percentage with one decimal, and 0 when a group has no bookings.
    """
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    g = bookings.groupBy(month_key("booking_date").alias("month"), "tier").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(cancelled).alias("cancellations"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("amount"))), F.lit(0)).alias("revenue"),
    )
    return g.select(
        "month",
        "tier",
        F.col("bookings").cast("bigint").alias("bookings"),
        F.col("cancellations").cast("bigint").alias("cancellations"),
        F.when(F.col("bookings") == 0, F.lit(0.0)).otherwise(pct_half_up("cancellations", "bookings", 1)).alias("cancellation_rate_pct"),
        F.col("revenue").cast(MONEY).alias("revenue"),
    ).orderBy("month", "tier")


def scenario_costs(cost_items: DataFrame, scenarios: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per-line costs under each scenario, with the project total and the budget headroom.

    A line costs ``base * (1 + contingency)``, times the labour multiplier
    for labour lines. A project's total adds waste on the line subtotal and
    the scenario's change orders; headroom is budget minus total.
    """
    # The scenario table holds a few parameter rows, so every line is costed once per scenario.
    lines = cost_items.crossJoin(F.broadcast(scenarios))
    multiplier = F.when(F.col("is_labour"), F.col("labour_multiplier")).otherwise(F.lit(1))
    costed = lines.withColumn(
        "line_cost", (F.col("base_estimate") * (F.lit(1) + F.col("contingency")) * multiplier).cast(MONEY)
    )
    totals = costed.groupBy("project_id", "scenario").agg(
        F.sum("line_cost").alias("_subtotal"),
        F.first("waste").alias("_waste"),
        F.first("change_orders").alias("_change_orders"),
    )
    totals = totals.select(
        "project_id",
        "scenario",
        (F.col("_subtotal") * (F.lit(1) + F.col("_waste")) + F.col("_change_orders")).cast(MONEY).alias("project_total"),
    ).join(budgets, "project_id", "left")
    totals = totals.withColumn("headroom", (F.col("budget") - F.col("project_total")).cast(MONEY))
    lines = costed.select("project_id", "item_id", "scenario", "is_labour", "base_estimate", "line_cost")
    return join_spread(lines, totals, ["project_id", "scenario"], by="item_id", copies=1024)


def cumulative_cashflow(flows: DataFrame) -> DataFrame:
    """Running total per project and scenario by period, with the first period it reaches zero or more.

    Amounts are first summed per period; the running total is a distributed
    ordered position within each (project, scenario), so one very long
    project is spread across tasks.
    """
    per_period = flows.groupBy("project_id", "scenario", "period").agg(F.sum("amount").cast(MONEY).alias("amount"))
    running = ordered_position(per_period, ["project_id", "scenario"], [F.col("period").asc()], value="amount")
    running = running.withColumn("cumulative", F.col("_cum").cast(MONEY))
    even = running.groupBy("project_id", "scenario").agg(
        F.min(F.when(F.col("cumulative") >= 0, F.col("period"))).alias("break_even_period")
    )
    return (
        running.select("project_id", "scenario", "period", "amount", "cumulative")
        .join(even, ["project_id", "scenario"])
        .orderBy("project_id", "scenario", "period")
    )
