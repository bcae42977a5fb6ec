"""How many orders each customer is likely to place next."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.plans.sales import SalesTables, completed_orders

START = date(2024, 7, 1)
MONTHS = 6


def fit_rates(repeats: np.ndarray, months: np.ndarray, customers: np.ndarray) -> tuple[float, float]:
    """Shape and scale of the gamma distribution of monthly order rates, by maximum likelihood.

    Takes a histogram: how many ``customers`` placed ``repeats`` orders in the
    ``months`` since their first. Each orders at random at a rate of their own.
    Searches a grid that closes in on the best pair.
    """
    seen, place = np.unique(repeats, return_inverse=True)
    total = customers.sum()

    def likelihood(shape: float, scale: float) -> float:
        log_gamma = np.array([math.lgamma(shape + x) for x in seen]) - math.lgamma(shape)
        return float(customers @ (log_gamma[place] - (shape + repeats) * np.log(scale + months))) + total * shape * math.log(scale)

    shape, scale, reach = 0.0, math.log(max(months @ customers / total, 1.0)), 4.0
    while reach > 1e-3:
        steps = np.linspace(-reach, reach, 7)
        shape, scale = max(((shape + a, scale + b) for a in steps for b in steps), key=lambda p: likelihood(math.exp(p[0]), math.exp(p[1])))
        reach *= 0.6
    return math.exp(shape), math.exp(scale)


def customer_purchase_forecast(s: SalesTables, start: date = START, months: int = MONTHS) -> DataFrame:
    """Expected completed orders of every known customer in the ``months`` from ``start``, beside what they ordered.

    Customers who have ordered little so far are drawn towards the usual rate,
    the more so the shorter they are known. The model is fitted on a histogram
    of customers, so its cost on the driver does not grow with them. Seasons
    come from the whole shop: its orders in the same months a year earlier,
    against those just before them. Orders from ``start`` on change no
    forecast.
    """
    first = F.lit(start)
    day = F.col("order_date")
    within = lambda since, until: (day >= F.add_months(first, since)) & (day < F.add_months(first, until))
    since = (start.year * 12 + start.month) - (F.year(F.min(day)) * 12 + F.month(F.min(day)))
    known = completed_orders(s).groupBy("customer_id").agg(
        F.count_if(day < first).alias("orders_before"),
        F.count_if(within(-months, 0)).alias("last_half_orders"),
        F.count_if(within(0, months)).alias("actual_orders"),
        F.count_if(within(-12, months - 12)).alias("year_ago"),
        F.count_if(within(-12 - months, -12)).alias("before_that"),
        since.alias("months"),
    ).where("orders_before > 0")
    known = known.join(s.customers.select("customer_id"), "customer_id", "left_semi")
    histogram = known.groupBy((F.col("orders_before") - 1).alias("repeats"), "months").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("year_ago").alias("year_ago"), F.sum("before_that").alias("before_that")
    )
    repeats, spans, customers, year_ago, before_that = np.array(histogram.collect(), float).reshape(-1, 5).T
    shape, scale = fit_rates(repeats, spans, customers) if len(repeats) else (1.0, 1.0)
    season = year_ago.sum() / before_that.sum() if before_that.sum() and year_ago.sum() else 1.0
    rate = (F.col("orders_before") - 1 + F.lit(shape)) / (F.col("months") + F.lit(scale))
    return known.select("customer_id", "orders_before", "last_half_orders", "actual_orders", (rate * F.lit(months * season)).alias("expected_orders"))
