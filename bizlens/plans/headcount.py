"""Movements of the workforce: hires and exits per department and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.plans.buyers import month_name, month_number
from bizlens.plans.sales import AS_OF
from bizlens.plans.workforce import WorkforceTables


def headcount_movement(h: WorkforceTables, as_of: str = AS_OF) -> DataFrame:
    """Opening headcount, hires, exits and closing headcount of every department and month up to ``as_of``.

    Employees leave on their earliest separation that is not before their
    hire; later ones are ignored. Months run from the first hire anywhere,
    without gaps, and a month's closing headcount opens the next one.
    """
    end = F.to_date(F.lit(as_of))
    staff = h.employees.where(F.col("hire_date") <= end).select("emp_id", "dept_id", "hire_date")
    staff = staff.join(F.broadcast(h.departments.select("dept_id", "dept_name")), "dept_id")
    left = h.separations.where(F.col("sep_date") <= end).join(staff.select("emp_id", "hire_date"), "emp_id").where("sep_date >= hire_date")
    first = left.groupBy("emp_id").agg(F.min(F.struct("sep_date", "sep_id", "sep_type")).alias("exit"))
    hired = F.struct(month_number("hire_date").alias("month"), F.lit(1).alias("hired"), F.lit(0).alias("gone"), F.lit(0).alias("by_choice"))
    by_choice = F.when(F.col("exit.sep_type") == "voluntary", 1).otherwise(0)
    gone = F.struct(month_number("exit.sep_date").alias("month"), F.lit(0).alias("hired"), F.lit(1).alias("gone"), by_choice.alias("by_choice"))
    events = F.when(F.col("exit").isNull(), F.array(hired)).otherwise(F.array(hired, gone))
    moves = staff.join(first, "emp_id", "left").select("dept_id", "dept_name", F.inline(events))
    count = lambda c, name: F.sum(c).cast("bigint").alias(name)
    moves = moves.groupBy("dept_id", "dept_name", "month").agg(count("hired", "hires"), count("gone", "exits"), count("by_choice", "voluntary_exits"))
    # From here on there is a row per department and month.
    start = moves.agg(F.min("month").alias("start")).where("start is not null")
    months = start.select(F.explode(F.sequence(F.col("start"), F.year(end) * 12 + F.month(end) - 1)).alias("month"))
    grid = moves.select("dept_id", "dept_name").distinct().crossJoin(F.broadcast(months))
    names = ("hires", "exits", "voluntary_exits")
    filled = grid.join(moves.drop("dept_name"), ["dept_id", "month"], "left").fillna(0, names)
    closing = F.sum(F.col("hires") - F.col("exits")).over(Window.partitionBy("dept_id").orderBy("month"))
    return filled.withColumn("closing", closing).select(
        "dept_id", "dept_name", month_name("month").alias("month"), (F.col("closing") - F.col("hires") + F.col("exits")).alias("opening"), *names, "closing"
    )


HEADCOUNT_MOVEMENT_SQL = """
WITH e AS (SELECT emp_id, dept_id, dept_name, hire_date FROM employees JOIN departments USING (dept_id) WHERE hire_date <= DATE '2024-12-31'),
x AS (SELECT emp_id, sep_date, sep_type FROM separations JOIN e USING (emp_id) WHERE sep_date BETWEEN hire_date AND DATE '2024-12-31'
      QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY sep_date, sep_id) = 1),
a AS (SELECT e.*, sep_date, sep_type FROM e LEFT JOIN x USING (emp_id)),
m AS (SELECT unnest(generate_series(date_trunc('month', min(hire_date)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS m FROM a)
SELECT dept_id, dept_name, strftime(m, '%Y-%m') AS month,
       count(*) FILTER (hire_date < m AND (sep_date IS NULL OR sep_date >= m)) AS opening,
       count(*) FILTER (date_trunc('month', hire_date) = m) AS hires,
       count(*) FILTER (date_trunc('month', sep_date) = m) AS exits,
       count(*) FILTER (date_trunc('month', sep_date) = m AND sep_type = 'voluntary') AS voluntary_exits,
       count(*) FILTER (hire_date < m + INTERVAL 1 MONTH AND (sep_date IS NULL OR sep_date >= m + INTERVAL 1 MONTH)) AS closing
FROM a CROSS JOIN m GROUP BY dept_id, dept_name, m
"""
