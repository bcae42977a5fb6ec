"""Price elasticity within products and purchase forecasts: dense regression, made-up data with known answers."""

import numpy as np
import pandas as pd
import pytest

from bizlens import jobs
from bizlens.plans import elasticity, purchases, retail
from tests.conftest import data_dir


def dense(frame):
    """The same fit with a column per product and week."""
    found = {}
    for category, d in frame.groupby("category"):
        effects = np.hstack([pd.get_dummies(d[c]).to_numpy(float) for c in ("product_id", "week")])
        clear = lambda v: v - effects @ np.linalg.lstsq(effects, v, rcond=1e-10)[0]
        x, y = clear(np.log(d.sell_price.to_numpy())), clear(np.log(d.units_sold.to_numpy(float)))
        if x @ x < 1e-18 * len(d):
            found[category] = (len(d), d.product_id.nunique(), None, None)
            continue
        slope = x @ y / (x @ x)
        scores = pd.Series(x * (y - slope * x)).groupby(d.product_id.to_numpy()).sum()
        found[category] = (len(d), d.product_id.nunique(), slope, np.sqrt((scores**2).sum()) / (x @ x))
    return found


def compared(got, want):
    got = {r.category: tuple(r)[1:] for r in got.collect()}
    assert set(got) == set(want)
    for category, values in want.items():
        assert got[category] == pytest.approx(values, rel=1e-6), category


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_elasticity_matches_dense_regression(spark, scale):
    base = data_dir(scale)
    clean = retail.clean_retail(retail.read_retail(spark, base)).toPandas()
    clean = clean[clean.category.notna() & (clean.sell_price > 0) & (clean.units_sold > 0)]
    compared(jobs.elasticity_within_products(spark, base), dense(clean))


def weekly(spark, rows):
    frame = pd.DataFrame(rows, columns=["product_id", "category", "week", "unit_price", "units_sold"])
    frame = frame.assign(supplier="S", cost_price=1.0, discount_pct=0.0, sell_price=0.0)
    return spark.createDataFrame(frame[retail.COLUMNS])


def test_finds_the_elasticity_that_a_plain_slope_misses(spark):
    """Dear products sell more here and every product sells less when its price rises: -2 within, upwards between."""
    draw, rows = np.random.default_rng(6), []
    for p in range(60):
        level = 5 + p
        for week in range(1, 31):
            price = round(level * draw.uniform(0.8, 1.2), 2)
            units = 40_000 * level**3.0 / 1000 * price**-2.0 * (1 + week % 7)
            rows.append((f"P{p}", "Tea", week, price, max(1, round(units))))
    rows += [("flat", "Salt", w, 4.0, w) for w in range(1, 9)]
    table = weekly(spark, rows)
    got = {r.category: r for r in elasticity.elasticity_within_products(table).collect()}
    assert got["Tea"].elasticity == pytest.approx(-2, abs=0.05) and got["Tea"].std_error < 0.05
    plain = {r.category: r for r in retail.price_elasticity(retail.clean_retail(table)).collect()}["Tea"]
    assert plain.elasticity > -1
    assert (got["Salt"].observations, got["Salt"].products, got["Salt"].elasticity, got["Salt"].std_error) == (8, 1, None, None)


def test_elasticity_of_an_empty_table(spark):
    assert elasticity.elasticity_within_products(weekly(spark, [("a", "Tea", 1, 2.0, 3)]).limit(0)).collect() == []


def test_rates_are_recovered():
    draw = np.random.default_rng(8)
    months = draw.integers(1, 31, 40_000)
    repeats = draw.poisson(draw.gamma(1.8, 1 / 9.0, 40_000) * months)
    cells, customers = np.unique(np.stack([repeats, months]), axis=1, return_counts=True)
    shape, scale = purchases.fit_rates(*cells.astype(float), customers.astype(float))
    assert shape == pytest.approx(1.8, rel=0.05) and scale == pytest.approx(9, rel=0.05)


def test_forecast_beats_last_half_and_the_mean(spark):
    got = jobs.customer_purchase_forecast(spark, data_dir("sf0.1")).toPandas()
    error = lambda forecast: (forecast - got.actual_orders).abs().sum()
    assert got.customer_id.is_unique and (got.expected_orders >= 0).all()
    assert error(got.expected_orders) < 0.9 * error(got.last_half_orders)
    assert error(got.expected_orders) < error(got.expected_orders.mean())
