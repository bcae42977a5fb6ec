"""Declared schemas of the reporting tables and typed scans over them.

Each table is read with its declared schema, so a file whose columns drift
fails loudly instead of silently changing a report. Scans stay lazy: the
reports select only the columns they use and Catalyst prunes the rest at
the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Shop tables
CATEGORIES = "category_id smallint, category_name string"
CUSTOMERS = (
    "customer_id bigint, full_name string, email string, region_id smallint, "
    "region_name string, registered_at date"
)
PRODUCTS = (
    "product_id bigint, sku string, product_name string, category_id smallint, "
    "unit_price decimal(10,2), cost_price decimal(10,2), stock_on_hand int, "
    "reorder_point int, stock_updated_at timestamp_ntz"
)
SHOP_ORDERS = (
    "order_id bigint, customer_id bigint, order_date date, status string, updated_at timestamp_ntz"
)
ORDER_LINES = (
    "line_id bigint, order_id bigint, product_id bigint, quantity smallint, "
    "unit_price decimal(10,2), loaded_at timestamp_ntz"
)

# Workforce tables
DEPARTMENTS = "dept_id smallint, dept_name string, manager_id bigint, headcount_cap int"
JOB_GRADES = "grade_id smallint, grade_label string, salary_min decimal(10,2), salary_max decimal(10,2)"
EMPLOYEES = (
    "emp_id bigint, full_name string, dept_id smallint, grade_id smallint, hire_date date, "
    "salary decimal(10,2), employment_status string, gender string, age_at_hire smallint"
)
PERFORMANCE_REVIEWS = "review_id bigint, emp_id bigint, review_year int, score smallint, promoted int"
SEPARATIONS = "sep_id bigint, emp_id bigint, sep_date date, sep_type string, reason string"

# Support desk: the raw export keeps handle time as text
TICKETS = (
    "row_id bigint, ticket_id string, created_date date, issue_type string, channel string, "
    "agent string, handle_time_min string, reopened int, csat_score double, "
    "sla_target_min int, exported_at timestamp_ntz"
)

# Retail weekly product observations
RETAIL_WEEKLY = (
    "product_id string, category string, supplier string, unit_price double, cost_price double, "
    "discount_pct double, sell_price double, units_sold bigint, week int"
)

SCHEMAS: dict[str, str] = {
    name: ddl
    for name, ddl in {
        "categories": CATEGORIES,
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "shop_orders": SHOP_ORDERS,
        "order_lines": ORDER_LINES,
        "departments": DEPARTMENTS,
        "job_grades": JOB_GRADES,
        "employees": EMPLOYEES,
        "performance_reviews": PERFORMANCE_REVIEWS,
        "separations": SEPARATIONS,
        "tickets": TICKETS,
        "retail_weekly": RETAIL_WEEKLY,
    }.items()
}

SALES_TABLES = ("categories", "customers", "products", "shop_orders", "order_lines")
WORKFORCE_TABLES = ("departments", "job_grades", "employees", "performance_reviews", "separations")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a Parquet file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Scan several tables; returns name -> DataFrame."""
    return {n: read_table(spark, base_dir, n) for n in names}
