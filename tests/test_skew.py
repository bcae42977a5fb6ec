"""Reports stay exact when one customer and one product hold a third of all rows."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from bizlens import jobs
from bizlens.operators.joins import deal_out
from bizlens.plans import dashboard, sales
from bizlens.sources.files import file_statuses
from tests.conftest import assert_same, data_dir


@pytest.fixture(scope="module")
def skewed_dir():
    src = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="bizlens-skew-")
    con = duckdb.connect()
    for t in ("categories", "customers", "products"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{t}.parquet')) TO '{dst}/{t}.parquet' (FORMAT parquet)")
    n = con.sql(f"SELECT count(DISTINCT order_id) FROM read_parquet('{src}/shop_orders.parquet')").fetchall()[0][0]
    # Extra completed orders for customer 1, each with three lines of product 1 (one with a missing price).
    con.execute(
        f"""COPY (
          SELECT * FROM read_parquet('{src}/shop_orders.parquet')
          UNION ALL
          SELECT 1000000000 + i AS order_id, 1 AS customer_id, DATE '2022-01-01' + CAST(i % 1090 AS INTEGER) AS order_date,
                 CASE WHEN i % 10 = 0 THEN ' Completed' ELSE 'completed' END AS status,
                 TIMESTAMP '2025-01-01 00:00:00' + INTERVAL (i) SECOND AS updated_at
          FROM range({n}) t(i)
        ) TO '{dst}/shop_orders.parquet' (FORMAT parquet)"""
    )
    con.execute(
        f"""COPY (
          SELECT * FROM read_parquet('{src}/order_lines.parquet')
          UNION ALL
          SELECT 5000000000 + i * 3 + j AS line_id, 1000000000 + i AS order_id, 1 AS product_id,
                 CAST(1 + (i + j) % 3 AS SMALLINT) AS quantity,
                 CASE WHEN j = 2 AND i % 7 = 0 THEN NULL ELSE CAST(19.99 AS DECIMAL(10,2)) END AS unit_price,
                 TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
          FROM range({n}) t(i), range(3) u(j)
        ) TO '{dst}/order_lines.parquet' (FORMAT parquet)"""
    )
    return dst


CASES = [
    ("monthly_revenue", jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL, True),
    ("category_revenue", jobs.category_revenue, sales.CATEGORY_REVENUE_SQL, True),
    ("top_skus", jobs.top_skus, sales.TOP_SKUS_SQL, True),
    ("region_revenue", jobs.region_revenue, sales.REGION_REVENUE_SQL, True),
    ("repeat_purchase_rate", jobs.repeat_purchase_rate, sales.REPEAT_PURCHASE_RATE_SQL, True),
    ("customer_lifetime_value", jobs.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL, True),
    ("reorder_alerts", jobs.reorder_alerts, sales.REORDER_ALERTS_SQL, True),
    ("sku_abc_tiers", jobs.sku_abc_tiers, sales.SKU_ABC_TIERS_SQL, False),
    ("region_month_rollup", jobs.region_month_rollup, dashboard.REGION_MONTH_ROLLUP_SQL, False),
    ("purchase_cohort_retention", jobs.purchase_cohort_retention, dashboard.PURCHASE_COHORT_RETENTION_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_hot_customer_and_product(spark, skewed_dir, name, job, sql, ordered):
    assert_same(job(spark, skewed_dir), sql, skewed_dir, ordered=ordered)


def test_large_inputs_are_dealt_out_to_more_tasks(spark, tmp_path):
    """Small tables leave the number of tasks to Spark; with the input it grows beyond the number of shuffle partitions."""
    path = str(tmp_path / "lines")
    spark.range(1000).select((F.col("id") % 100).alias("order_id"), "id").write.parquet(path)
    lines = spark.read.parquet(path)
    size = sum(status.getLen() for _, status in file_statuses(lines))
    dealt = deal_out(lines, "order_id", task_bytes=size // 40)
    assert dealt.rdd.getNumPartitions() >= 40
    assert dealt.groupBy(F.spark_partition_id().alias("task"), "order_id").count().count() == 100
    assert deal_out(lines, "order_id").rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_a_task_holds_few_megabytes_of_input(spark, tmp_path):
    """Lines from 64 MB of files are more than eight tasks should hold."""
    spark.range(8 << 20).select(F.xxhash64("id").alias("order_id")).write.parquet(str(tmp_path / "lines"))
    dealt = deal_out(spark.read.parquet(str(tmp_path / "lines")), "order_id")
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
