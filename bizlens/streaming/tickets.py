"""Monthly support KPIs kept current from a stream of ticket export rows.

Rows are coerced and range-checked as they arrive. A streaming aggregation
keeps, per ticket id, the valid row with the smallest ``row_id`` in the state
store, so an earlier row that arrives late takes the place of a later one; no
Python runs per ticket. Each micro-batch sums the tickets as they then stand
into a per-month totals table, written once per epoch. So the final table
equals the batch KPIs over the whole export and no late row is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import flag, month_key, round_half_even
from bizlens.plans import support
from bizlens.streaming.common import fold_into_totals, latest_totals

EXACT = "decimal(24,10)"


def valid_ticket_rows(raw: DataFrame) -> DataFrame:
    """Coerced, range-checked rows with the per-row KPI inputs."""
    valid = support.coerce_tickets(raw).where(support.range_guard())
    return valid.select(
        "ticket_id",
        "row_id",
        month_key("created_date").alias("month"),
        F.col("handle_time_min").alias("handle"),
        flag(F.col("reopened") == 0).cast("long").alias("fcr"),
        flag(F.col("handle_time_min") > F.col("sla_target_min")).cast("long").alias("sla"),
        F.col("csat_score").alias("csat"),
    )


def first_rows(raw: DataFrame) -> DataFrame:
    """Every ticket so far with its first valid row as ``first``."""
    first = F.min(F.struct("row_id", "month", "handle", "fcr", "sla", "csat"))
    return valid_ticket_rows(raw).groupBy("ticket_id").agg(first.alias("first"))


def monthly_totals(tickets: DataFrame) -> DataFrame:
    """Tickets per month and the sums behind their KPIs."""
    return tickets.select("first.*").groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("handle").cast(EXACT)).cast(EXACT).alias("handle"),
        F.sum("fcr").alias("fcr"),
        F.sum("sla").alias("sla"),
        F.sum(F.col("csat").cast(EXACT)).cast(EXACT).alias("csat"),
    )


def start(raw: DataFrame, out_dir: str, trigger: dict | None = None):
    writer = (
        first_rows(raw)
        .writeStream.foreachBatch(fold_into_totals(os.path.join(out_dir, "totals"), lambda _, tickets: monthly_totals(tickets)))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .outputMode("complete")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_monthly_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly support KPIs as of the latest committed epoch, rounded as the batch report rounds."""
    totals = latest_totals(spark, os.path.join(out_dir, "totals"))
    if totals is None:
        return spark.createDataFrame(
            [], "month string, total_tickets bigint, avg_handle_time double, fcr_rate double, sla_breach_rate double, avg_csat double"
        )
    n = F.col("n")
    return (
        totals.where(n > 0)
        .select(
            "month",
            n.cast("bigint").alias("total_tickets"),
            round_half_even((F.col("handle") / n).cast("double"), 1).alias("avg_handle_time"),
            round_half_even(F.col("fcr") / n * 100, 1).alias("fcr_rate"),
            round_half_even(F.col("sla") / n * 100, 1).alias("sla_breach_rate"),
            round_half_even((F.col("csat") / n).cast("double"), 2).alias("avg_csat"),
        )
        .orderBy("month")
    )
