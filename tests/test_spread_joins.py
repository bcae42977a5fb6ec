"""Joins with dimensions that hold a few much-used keys: results, and what every task has to hold."""

import pytest
from pyspark.sql import functions as F

from bizlens import jobs
from bizlens.operators.joins import join_spread
from bizlens.plans import buyers
from bizlens.plans.refresh import curated_sales
from bizlens.plans.sales import SalesTables
from bizlens.sources.files import file_statuses
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_copies_are_never_sent_to_every_task(spark, tmp_path, how):
    """A small dimension is sent whole but once; the copies of a larger one are dealt out. Both give the plain join's rows."""
    rows = spark.range(20000).select(F.when(F.col("id") % 9 > 0, F.col("id") % 7).alias("product_id"), F.col("id").alias("order_id"))
    rows.write.parquet(str(tmp_path / "facts"))
    products = [(0, "a"), (1, "b"), (1, "b again"), (2, None), (None, "no key"), (99, "unsold")]
    spark.createDataFrame(products, "product_id bigint, name string").write.parquet(str(tmp_path / "products"))
    facts, dimension = spark.read.parquet(str(tmp_path / "facts")), spark.read.parquet(str(tmp_path / "products"))
    want = sorted(map(str, facts.join(dimension, "product_id", how).collect()))
    small = join_spread(facts, dimension, "product_id", by="order_id", how=how)
    large = join_spread(facts, dimension, "product_id", by="order_id", how=how, whole_bytes=0)
    assert "BroadcastHashJoin" in plan(small) and "_copy" not in plan(small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Enough for the dimension, but not for its copies.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(4 * sum(status.getLen() for _, status in file_statuses(dimension))))
        assert "BroadcastHashJoin" not in plan(large) and "_copy" in plan(large)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect())) == want


@pytest.mark.parametrize("job", [jobs.category_revenue, jobs.category_refund_rate, jobs.category_demand_forecast, jobs.category_scorecard, jobs.category_mix, jobs.sales_revenue_reconciliation])
def test_reports_send_products_once(spark, job):
    assert "_copy" not in plan(job(spark, data_dir("sf0.001")))


def test_buyers_summary_sends_products_once(spark):
    months = buyers.category_months(SalesTables.read(spark, data_dir("sf0.001")))
    assert "_copy" not in plan(months)


def test_stored_lines_are_dealt_out_by_order(spark, tmp_path):
    """The reports of a refresh read lines from files, which keep no partitioning."""
    stored = curated_sales(spark, SalesTables.read(spark, data_dir("sf0.001")), str(tmp_path), "v1")
    assert "REPARTITION_BY" in plan(stored.lines())
