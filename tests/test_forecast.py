"""The demand forecast: SQL comparison, accuracy, and independence of later orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens import jobs
from bizlens.plans import forecast
from bizlens.plans.sales import SalesTables
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_same(jobs.category_demand_forecast(spark, base), forecast.CATEGORY_DEMAND_FORECAST_SQL, base, ordered=True)


def test_closer_than_last_year(spark):
    """Also for a half-year that the method was not chosen on."""
    s = SalesTables.read(spark, data_dir("sf0.1"))
    for start in (dt.date(2024, 7, 1), dt.date(2024, 1, 1)):
        rows = forecast.category_demand_forecast(s, start).collect()
        miss = sum(abs(r.forecast_units - r.actual_units) for r in rows)
        assert 0 < miss < 0.8 * sum(abs(r.last_year_units - r.actual_units) for r in rows)


def test_later_orders_change_no_forecast(spark):
    s = SalesTables.read(spark, data_dir("sf0.001"))
    whole = forecast.category_demand_forecast(s).select("category_id", "month", "forecast_units").collect()
    s = SalesTables(s.categories, s.customers, s.products, s.shop_orders.where(F.col("order_date") < forecast.START), s.order_lines)
    assert whole == forecast.category_demand_forecast(s).select("category_id", "month", "forecast_units").collect()
