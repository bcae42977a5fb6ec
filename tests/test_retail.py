"""Retail cleaning, features and statistics against DuckDB, pandas and closed forms."""

import math

import numpy as np
import pytest

from bizlens import jobs
from bizlens.operators.stats import correlation_test, exact_quantiles
from bizlens.plans import retail
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("clean_retail", jobs.clean_retail, retail.CLEAN_RETAIL_SQL, False),
    ("retail_features", jobs.retail_features, retail.RETAIL_FEATURES_SQL, False),
    ("retail_category_summary", jobs.retail_category_summary, retail.RETAIL_CATEGORY_SUMMARY_SQL, True),
    ("retail_category_revenue", jobs.retail_category_revenue, retail.RETAIL_CATEGORY_REVENUE_SQL, True),
    ("abc_tier_split", jobs.abc_tier_split, retail.ABC_TIER_SPLIT_SQL, True),
    ("discount_margin_relation", jobs.discount_margin_relation, retail.DISCOUNT_MARGIN_RELATION_SQL, True),
    ("margin_distribution", jobs.margin_distribution, retail.MARGIN_DISTRIBUTION_SQL, True),
    ("supplier_discount", jobs.supplier_discount, retail.SUPPLIER_DISCOUNT_SQL, True),
    ("margin_by_discount_band", jobs.margin_by_discount_band, retail.MARGIN_BY_DISCOUNT_BAND_SQL, True),
    ("price_elasticity", jobs.price_elasticity, retail.PRICE_ELASTICITY_SQL, True),
    ("retail_profile", jobs.retail_profile, retail.RETAIL_PROFILE_SQL, True),
    ("retail_duplicate_count", jobs.retail_duplicate_count, retail.RETAIL_DUPLICATE_COUNT_SQL, True),
    ("retail_null_report", jobs.retail_null_report, retail.RETAIL_NULL_REPORT_SQL, False),
    ("retail_cleaning_audit", jobs.retail_cleaning_audit, retail.RETAIL_CLEANING_AUDIT_SQL, True),
    ("supplier_margin_scorecard", jobs.supplier_margin_scorecard, retail.SUPPLIER_MARGIN_SCORECARD_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, ordered):
    base = data_dir(scale)
    assert_same(job(spark, base), sql, base, ordered=ordered, tol=1e-9)


def test_pvalues_against_closed_forms(spark):
    # One and two degrees of freedom have closed forms; for very many rows Student's t is normal.
    rows = [(3, 0.6), (4, 0.789352217), (10**12 + 2, 2e-6), (2, 0.5), (5, 1.0), (9, None)]
    got = [r.p_value for r in correlation_test(spark.createDataFrame(rows, "n long, r double").coalesce(1)).collect()]
    t = 0.6 / math.sqrt(1 - 0.36)
    assert abs(got[0] - (1 - 2 / math.pi * math.atan(t))) < 1e-9
    assert abs(got[1] - 0.210648) < 1e-6
    assert abs(got[2] / math.erfc(2 / math.sqrt(2)) - 1) < 1e-6
    assert got[3:] == [None, 0.0, None]


def test_pvalue_job(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 7.0), (4.0, 6.0)], "discount_pct double, gross_margin_pct double")
    out = retail.correlation_test(retail.pearson_fit(df, "discount_pct", "gross_margin_pct")).collect()[0]
    assert out.n == 4 and abs(out.p_value - 0.210648) < 1e-6


def test_exact_quantiles_match_numpy(spark):
    # Small made-up values with ties, a NULL and two groups.
    rows = [("a", v) for v in [5.0, 1.0, 3.0, 3.0, 9.0, 2.5, None]] + [("b", v) for v in [7.0]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "p99": 0.99}, ["g"]).collect()}
    a = np.array([5.0, 1.0, 3.0, 3.0, 9.0, 2.5])
    for name, q in (("q1", 0.25), ("med", 0.5), ("p99", 0.99)):
        assert abs(getattr(got["a"], name) - np.quantile(a, q)) < 1e-12
        assert getattr(got["b"], name) == 7.0
    assert got["a"].n == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_histogram_matches_numpy(spark, scale):
    base = data_dir(scale)
    feats = jobs.retail_features(spark, base).select("units_sold").toPandas()
    got = jobs.units_distribution(spark, base).toPandas()
    counts, edges = np.histogram(feats.units_sold.astype(float), bins=30)
    assert list(got.rows) == list(counts)
    assert np.allclose(got.bin_start, edges[:-1]) and np.allclose(got.bin_end, edges[1:])
    assert math.isclose(got.median_units[0], float(np.median(feats.units_sold)))
    assert math.isclose(got.mean_units[0], float(feats.units_sold.mean()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fitted_line_and_findings(spark, scale):
    base = data_dir(scale)
    fit = jobs.discount_margin_relation(spark, base).collect()[0]
    line = jobs.discount_margin_fitted_line(spark, base).collect()
    assert len(line) == 100 and line[0].x == 0.0 and abs(line[-1].x - 0.40) < 1e-15
    assert abs(line[50].y - (fit.intercept + fit.slope * line[50].x)) < 1e-12
    kf = jobs.retail_key_findings(spark, base).collect()[0]
    summary = jobs.retail_category_summary(spark, base).toPandas()
    best = summary.sort_values(["avg_margin", "category"], ascending=[False, True]).iloc[0]
    assert kf.top_category == best.category and kf.top_category_margin == best.avg_margin
    assert abs(kf.r - fit.r) < 1e-12
    pv = jobs.discount_margin_pvalue(spark, base).collect()[0]
    assert pv.n == fit.n and 0.0 <= pv.p_value <= 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_price_quantiles_rank_error(spark, scale):
    base = data_dir(scale)
    prices = sorted(
        v for (v,) in duck(base).sql(
            f"WITH {retail.RETAIL_CLEAN_CTE.split(',cap AS')[0]} SELECT unit_price FROM dd"
        ).fetchall()
    )
    n = len(prices)
    for r in jobs.approx_price_quantiles(spark, base).collect():
        assert r.value in prices
        lo = sum(1 for x in prices if x < r.value)
        hi = sum(1 for x in prices if x <= r.value)
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n
