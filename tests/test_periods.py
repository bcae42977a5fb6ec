"""Moving averages, buyers by period and order values: SQL comparison, and small tables worked by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens import jobs
from bizlens.operators.stats import exact_quantiles_bracketed
from bizlens.plans import buyers, demand
from bizlens.plans.sales import SalesTables
from tests.conftest import data_dir, duck


def shop(spark, sales, as_completed=True):
    """Tables with one line per sale: (product, day, quantity, customer)."""
    now = dt.datetime(2025, 1, 1)
    orders = [(k, c, day, "completed", now) for k, (_, day, _, c) in enumerate(sales)]
    lines = [(k, k, p, q, 1, now) for k, (p, _, q, _) in enumerate(sales)]
    return SalesTables(
        categories=spark.createDataFrame([(1, "Tea")], "category_id smallint, category_name string"),
        customers=spark.createDataFrame([(c, "North") for c in (1, 2)], "customer_id long, region_name string"),
        products=spark.createDataFrame([(1, 1), (2, 1)], "product_id long, category_id smallint"),
        shop_orders=spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status string, updated_at timestamp_ntz"),
        order_lines=spark.createDataFrame(lines, "line_id long, order_id long, product_id long, quantity smallint, unit_price int, loaded_at timestamp_ntz"),
    )


def test_moving_average_over_days_without_sales(spark):
    day = dt.date(2024, 9, 1)
    late = dt.date(2025, 1, 5)
    sales = [(1, day, 9, 1), (1, day, 9, 2), (1, day + dt.timedelta(91), 90, 1), (2, dt.date(2024, 12, 30), 3, 1), (1, late, 5, 1), (7, day, 5, 1)]
    rows = {(r.product_id, r.day): (r.units, r.avg_daily_units) for r in demand.demand_moving_average(shop(spark, sales)).collect()}
    assert len(rows) == 122 + 2 and max(d for _, d in rows) == dt.date(2024, 12, 31)
    at = lambda k: rows[1, day + dt.timedelta(k)]
    assert at(0) == (18, 0.2) and at(1) == (0, 0.2) and at(90) == (0, 0.2) and at(91) == (90, 1.0) and at(121) == (0, 1.0)
    assert rows[2, dt.date(2024, 12, 31)] == (0, 3 / 90)


def test_moving_average_fills_the_calendar_last(spark):
    """The days of a product are many more than its sales: no window may have to sort them."""
    plan = jobs.demand_moving_average(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Window" not in plan[: plan.index("Generate explode(sequence(")]


def test_buyers_count_once_per_span(spark):
    """Customer 1 buys in January and March, customer 2 in March; nobody in February."""
    sales = [(1, dt.date(2024, 1, 5), 1, 1), (2, dt.date(2024, 1, 9), 1, 1), (1, dt.date(2024, 3, 5), 1, 1), (1, dt.date(2024, 3, 7), 1, 2)]
    got = buyers.buyers_by_span(buyers.category_months(shop(spark, sales))).collect()
    assert {(r.from_month[-1], r.to_month[-1]): (r.orders, r.buyers) for r in got} == {
        ("1", "1"): (2, 1), ("1", "2"): (2, 1), ("1", "3"): (4, 2), ("2", "2"): (0, 0), ("2", "3"): (2, 2), ("3", "3"): (2, 2)
    }
    back = buyers.approx_returning_buyers(shop(spark, sales)).collect()
    assert [tuple(r) for r in back] == [("North", "2024-01", "2024-03", 1, 1, 100.0)]


def test_sketches_stay_within_three_percent(spark):
    """Sketches far smaller than the months they describe still give close estimates."""
    base = data_dir("sf0.1")
    small = buyers.approx_returning_buyers(SalesTables.read(spark, base), bits=12).toPandas()
    exact = duck(base).sql(buyers.RETURNING_BUYERS_SQL).df()
    both = small.merge(exact, on=["region_name", "from_month", "to_month"], suffixes=("", "_exact"))
    assert len(both) == len(small) == len(exact)
    sizes = exact.groupby(["region_name", "from_month"]).buyers.first()
    union = both.buyers_exact + [sizes.get((r, t), 0) for r, t in zip(both.region_name, both.to_month)] - both.returned_exact
    for c in ("buyers", "returned"):
        assert ((both[c] - both[f"{c}_exact"]).abs() <= 0.03 * union + 1).all()


def test_bracketed_quantiles_match_numpy(spark):
    draw = np.random.default_rng(2)
    groups = {"hot": draw.lognormal(size=60_000), "ties": draw.integers(0, 3, 5000).astype(float), "one": np.array([4.5]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"least": 0.0, "q1": 0.25, "mid": 0.5, "p99": 0.99, "most": 1.0}
    got = {r.g: r for r in exact_quantiles_bracketed(df, "v", qs, ["g"]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert [got[g][name] for name in qs] == pytest.approx(np.quantile(values, list(qs.values())).tolist(), abs=1e-12)
    whole = exact_quantiles_bracketed(df.where(F.col("g") == "hot"), "v", {"mid": 0.5}).collect()
    assert whole[0].mid == pytest.approx(np.median(groups["hot"]))
