"""Results do not depend on how rows are split across partitions."""

import pytest

from bizlens import jobs
from tests.conftest import data_dir

NAMES = [
    "monthly_revenue", "category_revenue", "salary_quartiles", "sku_abc_tiers", "monthly_support_kpis",
    "retail_category_summary", "margin_distribution", "rolling_attrition",
]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_with_other_partition_counts(spark, name):
    base = data_dir("odd")
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, job(spark, base).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, job(spark, base).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
