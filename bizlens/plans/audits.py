"""Constraint audits of the shop and HR tables against their declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.quality import ForeignKey, RowRule, Unique, check_constraints, enum_rule, not_null_rule

ORDER_STATUSES = ["completed", "refunded", "pending"]
EMPLOYMENT_STATUSES = ["active", "on_leave", "separated"]
GENDERS = ["M", "F", "Other"]
SEPARATION_TYPES = ["voluntary", "involuntary", "retirement", "contract_end"]


def sales_rules() -> list:
    return [
        Unique("customers", ("customer_id",), "pk customer_id"),
        Unique("customers", ("email",), "unique email"),
        Unique("products", ("sku",), "unique sku"),
        Unique("order_lines", ("line_id",), "pk line_id"),
        ForeignKey("products", "category_id", "categories", "category_id", "fk category_id"),
        ForeignKey("shop_orders", "customer_id", "customers", "customer_id", "fk customer_id"),
        ForeignKey("order_lines", "order_id", "shop_orders", "order_id", "fk order_id"),
        ForeignKey("order_lines", "product_id", "products", "product_id", "fk product_id"),
        RowRule("products", F.col("stock_on_hand") < 0, "unsigned stock_on_hand"),
        enum_rule("shop_orders", "status", ORDER_STATUSES, "enum status"),
        not_null_rule("order_lines", "unit_price", "not null unit_price"),
    ]


def workforce_rules() -> list:
    return [
        ForeignKey("employees", "dept_id", "departments", "dept_id", "fk dept_id"),
        ForeignKey("employees", "grade_id", "job_grades", "grade_id", "fk grade_id"),
        ForeignKey("performance_reviews", "emp_id", "employees", "emp_id", "fk emp_id"),
        ForeignKey("separations", "emp_id", "employees", "emp_id", "fk emp_id"),
        ForeignKey("departments", "manager_id", "employees", "emp_id", "fk manager_id"),
        enum_rule("employees", "employment_status", EMPLOYMENT_STATUSES, "enum employment_status"),
        enum_rule("employees", "gender", GENDERS, "enum gender"),
        enum_rule("separations", "sep_type", SEPARATION_TYPES, "enum sep_type"),
        Unique("performance_reviews", ("emp_id", "review_year"), "unique emp_id, review_year"),
        RowRule("performance_reviews", (F.col("score") < 1) | (F.col("score") > 5), "check score 1-5"),
    ]


def sales_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Eleven rules over the shop tables; zero violations means the tables keep their promises."""
    return check_constraints(tables, sales_rules())


def workforce_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Ten rules over the HR tables."""
    return check_constraints(tables, workforce_rules())


def _uniq(t: str, cols: str, rule: str) -> str:
    return f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS violations FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols})"


def _fk(t: str, c: str, p: str, pc: str, rule: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST(count(*) AS BIGINT) AS violations FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    )


def _rows(t: str, cond: str, rule: str) -> str:
    return f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {t}"


SALES_CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _uniq("customers", "customer_id", "pk customer_id"),
        _uniq("customers", "email", "unique email"),
        _uniq("products", "sku", "unique sku"),
        _uniq("order_lines", "line_id", "pk line_id"),
        _fk("products", "category_id", "categories", "category_id", "fk category_id"),
        _fk("shop_orders", "customer_id", "customers", "customer_id", "fk customer_id"),
        _fk("order_lines", "order_id", "shop_orders", "order_id", "fk order_id"),
        _fk("order_lines", "product_id", "products", "product_id", "fk product_id"),
        _rows("products", "stock_on_hand < 0", "unsigned stock_on_hand"),
        _rows("shop_orders", "status IS NULL OR status NOT IN ('completed', 'refunded', 'pending')", "enum status"),
        _rows("order_lines", "unit_price IS NULL", "not null unit_price"),
    ]
)

WORKFORCE_CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _fk("employees", "dept_id", "departments", "dept_id", "fk dept_id"),
        _fk("employees", "grade_id", "job_grades", "grade_id", "fk grade_id"),
        _fk("performance_reviews", "emp_id", "employees", "emp_id", "fk emp_id"),
        _fk("separations", "emp_id", "employees", "emp_id", "fk emp_id"),
        _fk("departments", "manager_id", "employees", "emp_id", "fk manager_id"),
        _rows("employees", "employment_status IS NULL OR employment_status NOT IN ('active', 'on_leave', 'separated')", "enum employment_status"),
        _rows("employees", "gender IS NULL OR gender NOT IN ('M', 'F', 'Other')", "enum gender"),
        _rows("separations", "sep_type IS NULL OR sep_type NOT IN ('voluntary', 'involuntary', 'retirement', 'contract_end')", "enum sep_type"),
        _uniq("performance_reviews", "emp_id, review_year", "unique emp_id, review_year"),
        _rows("performance_reviews", "score < 1 OR score > 5", "check score 1-5"),
    ]
)
