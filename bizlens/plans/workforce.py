"""Workforce reports over the HR tables.

"Active" means ``employment_status`` is exactly ``active``; ``on_leave``
counts in totals but not as active. Departments and job grades are fixed
dimension tables and are broadcast. Employees, reviews and separations grow
with the organisation: separations are aggregated per employee before they
meet the employee table, and within-department orderings use a distributed
position operator instead of one task per department.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import pct_half_up, ratio_half_up, whole_months
from bizlens.operators.windows import ntile_from_position, ordered_position
from bizlens.plans.sqlfrag import pct_half_up_sql, ratio_half_up_sql
from bizlens.sources.tables import WORKFORCE_TABLES, read_tables

AS_OF = "2024-12-31"


@dataclass
class WorkforceTables:
    departments: DataFrame
    job_grades: DataFrame
    employees: DataFrame
    performance_reviews: DataFrame
    separations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "WorkforceTables":
        return cls(**read_tables(spark, base_dir, WORKFORCE_TABLES))


def _active(h: WorkforceTables) -> DataFrame:
    return h.employees.where(F.col("employment_status") == "active")


def _departments(h: WorkforceTables) -> DataFrame:
    return F.broadcast(h.departments)


def _grades(h: WorkforceTables) -> DataFrame:
    return F.broadcast(h.job_grades)


# ---------------------------------------------------------------- headcount_vs_cap


def headcount_vs_cap(h: WorkforceTables) -> DataFrame:
    """Active headcount per department against its cap; departments without staff stay."""
    counts = _active(h).groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"))
    joined = h.departments.join(F.broadcast(counts), "dept_id", "left")
    hc = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "dept_id",
        "dept_name",
        hc.alias("current_headcount"),
        "headcount_cap",
        (F.col("headcount_cap").cast("bigint") - hc).alias("vacancies"),
        pct_half_up(hc, "headcount_cap", 1).alias("utilisation_pct"),
    ).orderBy(F.desc("current_headcount"), "dept_id")


HEADCOUNT_VS_CAP_SQL = f"""
WITH c AS (SELECT dept_id, count(*) AS n FROM employees WHERE employment_status = 'active' GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, CAST(coalesce(c.n, 0) AS BIGINT) AS current_headcount, d.headcount_cap,
       CAST(d.headcount_cap - coalesce(c.n, 0) AS BIGINT) AS vacancies,
       {pct_half_up_sql('coalesce(c.n, 0)', 'd.headcount_cap', 1)} AS utilisation_pct
FROM departments d LEFT JOIN c USING (dept_id)
ORDER BY current_headcount DESC, dept_id
"""


# ---------------------------------------------------------------- salary_benchmark


def salary_benchmark(h: WorkforceTables, tolerance: str = "0.10") -> DataFrame:
    """Each active employee's salary against the midpoint of their grade."""
    e = _active(h).join(_departments(h).select("dept_id", "dept_name"), "dept_id").join(_grades(h), "grade_id")
    m = (F.col("salary_min") + F.col("salary_max")) / 2
    e = e.withColumn("_m", m.cast("decimal(12,3)"))
    hi = F.lit(1) + F.lit(tolerance).cast("decimal(6,4)")
    lo = F.lit(1) - F.lit(tolerance).cast("decimal(6,4)")
    positioning = (
        F.when(F.col("salary") > F.col("_m") * hi, F.lit("Above Range"))
        .when(F.col("salary") < F.col("_m") * lo, F.lit("Below Range"))
        .otherwise(F.lit("Within Range"))
    )
    return e.select(
        "emp_id",
        "full_name",
        "dept_name",
        "grade_label",
        "salary",
        F.round(F.col("_m"), 0).cast("decimal(38,0)").alias("grade_midpoint"),
        F.round(F.col("salary") - F.col("_m"), 0).cast("decimal(38,0)").alias("vs_midpoint"),
        pct_half_up(F.col("salary") - F.col("_m"), "_m", 1, scale=3).alias("pct_vs_midpoint"),
        positioning.alias("pay_positioning"),
    ).orderBy(F.desc_nulls_last("pct_vs_midpoint"), "emp_id")


SALARY_BENCHMARK_SQL = f"""
WITH e AS (
  SELECT e.emp_id, e.full_name, d.dept_name, g.grade_label, e.salary,
         CAST((g.salary_min + g.salary_max) / 2 AS DECIMAL(12,3)) AS m
  FROM employees e JOIN departments d USING (dept_id) JOIN job_grades g USING (grade_id)
  WHERE e.employment_status = 'active'
)
SELECT emp_id, full_name, dept_name, grade_label, salary,
       CAST(round(m, 0) AS DECIMAL(38,0)) AS grade_midpoint,
       CAST(round(salary - m, 0) AS DECIMAL(38,0)) AS vs_midpoint,
       {pct_half_up_sql('salary - m', 'm', 1, 3)} AS pct_vs_midpoint,
       CASE WHEN salary > m * 1.10 THEN 'Above Range' WHEN salary < m * 0.90 THEN 'Below Range'
            ELSE 'Within Range' END AS pay_positioning
FROM e ORDER BY pct_vs_midpoint DESC, emp_id
"""


# ---------------------------------------------------------------- department_attrition


def _separations_per_employee(h: WorkforceTables, where=None) -> DataFrame:
    seps = h.separations if where is None else h.separations.where(where)
    return seps.groupBy("emp_id").agg(F.count(F.lit(1)).alias("seps"))


def department_attrition(h: WorkforceTables) -> DataFrame:
    """Voluntary separations per department over everyone ever employed there, ranked."""
    vol = _separations_per_employee(h, F.col("sep_type") == "voluntary")
    per_emp = h.employees.select("emp_id", "dept_id").join(vol, "emp_id", "left")
    per_dept = per_emp.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("avg_headcount"), F.coalesce(F.sum("seps"), F.lit(0)).alias("voluntary_exits")
    )
    joined = per_dept.join(_departments(h).select("dept_id", "dept_name"), "dept_id")
    ratio = F.col("voluntary_exits") / F.col("avg_headcount")
    return joined.select(
        "dept_id",
        "dept_name",
        F.col("voluntary_exits").cast("bigint").alias("voluntary_exits"),
        F.col("avg_headcount").cast("bigint").alias("avg_headcount"),
        pct_half_up("voluntary_exits", "avg_headcount", 1).alias("voluntary_attrition_pct"),
        F.rank().over(Window.orderBy(ratio.desc())).alias("attrition_rank"),
    ).orderBy(F.desc("voluntary_attrition_pct"), "dept_id")


DEPARTMENT_ATTRITION_SQL = f"""
WITH v AS (SELECT emp_id, count(*) AS seps FROM separations WHERE sep_type = 'voluntary' GROUP BY emp_id),
g AS (SELECT e.dept_id, count(*) AS hc, coalesce(sum(v.seps), 0) AS ex
      FROM employees e LEFT JOIN v USING (emp_id) GROUP BY e.dept_id)
SELECT g.dept_id, d.dept_name, CAST(ex AS BIGINT) AS voluntary_exits, CAST(hc AS BIGINT) AS avg_headcount,
       {pct_half_up_sql('ex', 'hc', 1)} AS voluntary_attrition_pct,
       CAST(rank() OVER (ORDER BY ex / hc DESC) AS INTEGER) AS attrition_rank
FROM g JOIN departments d USING (dept_id)
ORDER BY voluntary_attrition_pct DESC, dept_id
"""


# ---------------------------------------------------------------- tenure_band_attrition

TENURE_BANDS = [
    # (upper bound exclusive in whole months, label)
    (6, "0–6 months"),
    (13, "6–12 months"),
    (25, "13–24 months"),
    (49, "25–48 months"),
    (None, "4+ years"),
]


def tenure_band(months: F.Column) -> F.Column:
    expr = None
    for hi, label in TENURE_BANDS:
        if hi is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = F.when(months < hi, F.lit(label)) if expr is None else expr.when(months < hi, F.lit(label))
    return expr


def tenure_band_order(band: F.Column) -> F.Column:
    expr = None
    for i, (_, label) in enumerate(TENURE_BANDS, start=1):
        expr = F.when(band == label, i) if expr is None else expr.when(band == label, i)
    return expr


def tenure_band_attrition(h: WorkforceTables, as_of: str = AS_OF) -> DataFrame:
    """Employees and separations per tenure band; one unit per (employee, separation).

    Separations are first counted per (employee, date), so an employee with
    many separations is one row per date when it meets the employee table.
    Employees without any separation come in through an anti join.
    """
    emp = h.employees.select("emp_id", "hire_date")
    seps = h.separations.groupBy("emp_id", "sep_date").agg(F.count(F.lit(1)).alias("units"))
    with_sep = emp.join(seps, "emp_id").select(
        whole_months(F.col("hire_date"), F.col("sep_date")).alias("m"), "units", F.col("units").alias("separated")
    )
    without = emp.join(seps.select("emp_id"), "emp_id", "left_anti").select(
        whole_months(F.col("hire_date"), F.to_date(F.lit(as_of))).alias("m"),
        F.lit(1).cast("bigint").alias("units"),
        F.lit(0).cast("bigint").alias("separated"),
    )
    units = with_sep.unionByName(without).withColumn("tenure_band", tenure_band(F.col("m")))
    per_band = units.groupBy("tenure_band").agg(
        F.sum("units").alias("total_employees"), F.sum("separated").alias("separations")
    )
    return per_band.select(
        "tenure_band",
        F.col("total_employees").cast("bigint").alias("total_employees"),
        F.col("separations").cast("bigint").alias("separations"),
        pct_half_up("separations", "total_employees", 1).alias("separation_rate_pct"),
    ).orderBy(tenure_band_order(F.col("tenure_band")))


def _months_sql(a: str, b: str) -> str:
    return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}) - CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)"


TENURE_BAND_ATTRITION_SQL = f"""
WITH u AS (
  SELECT {_months_sql('e.hire_date', "coalesce(s.sep_date, DATE '2024-12-31')")} AS m,
         CASE WHEN s.sep_id IS NULL THEN 0 ELSE 1 END AS sep
  FROM employees e LEFT JOIN separations s USING (emp_id)
),
b AS (
  SELECT CASE WHEN m < 6 THEN 1 WHEN m < 13 THEN 2 WHEN m < 25 THEN 3 WHEN m < 49 THEN 4 ELSE 5 END AS o, sep FROM u
)
SELECT CASE o WHEN 1 THEN '0–6 months' WHEN 2 THEN '6–12 months' WHEN 3 THEN '13–24 months'
              WHEN 4 THEN '25–48 months' ELSE '4+ years' END AS tenure_band,
       CAST(count(*) AS BIGINT) AS total_employees, CAST(sum(sep) AS BIGINT) AS separations,
       {pct_half_up_sql('sum(sep)', 'count(*)', 1)} AS separation_rate_pct
FROM b GROUP BY o ORDER BY o
"""


# ---------------------------------------------------------------- performance_trend

HIGH_PERFORMER = "High Performer — Review for Promotion"
CONCERN = "Performance Concern"
ON_TRACK = "On Track"


def performance_trend(h: WorkforceTables) -> DataFrame:
    """Every review with the previous present review's score, the change and a flag."""
    reviews = h.performance_reviews.select("emp_id", "review_year", "score", "promoted")
    emp = h.employees.select("emp_id", "full_name", "dept_id")
    joined = reviews.join(emp, "emp_id").join(_departments(h).select("dept_id", "dept_name"), "dept_id")
    w = Window.partitionBy("emp_id").orderBy("review_year")
    prev = F.lag("score").over(w)
    flag = (
        F.when((F.col("score") >= 4) & (F.col("promoted") == 0), F.lit(HIGH_PERFORMER))
        .when(F.col("score") <= 2, F.lit(CONCERN))
        .otherwise(F.lit(ON_TRACK))
    )
    return joined.select(
        "emp_id",
        "full_name",
        "dept_name",
        "review_year",
        "score",
        prev.alias("prev_year_score"),
        (F.col("score").cast("int") - prev.cast("int")).alias("yoy_change"),
        "promoted",
        flag.alias("flag"),
    ).orderBy("emp_id", "review_year")


PERFORMANCE_TREND_SQL = f"""
SELECT r.emp_id, e.full_name, d.dept_name, r.review_year, r.score,
       lag(r.score) OVER (PARTITION BY r.emp_id ORDER BY r.review_year) AS prev_year_score,
       CAST(r.score AS INTEGER) - CAST(lag(r.score) OVER (PARTITION BY r.emp_id ORDER BY r.review_year) AS INTEGER) AS yoy_change,
       r.promoted,
       CASE WHEN r.score >= 4 AND r.promoted = 0 THEN '{HIGH_PERFORMER}'
            WHEN r.score <= 2 THEN '{CONCERN}' ELSE '{ON_TRACK}' END AS flag
FROM performance_reviews r JOIN employees e USING (emp_id) JOIN departments d ON d.dept_id = e.dept_id
ORDER BY r.emp_id, r.review_year
"""


# ---------------------------------------------------------------- salary_quartiles


def salary_quartiles(h: WorkforceTables, n: int = 4) -> DataFrame:
    """Pay quartile of each active employee within the department, and pay against the department mean.

    The quartile is ``ntile(n)`` by salary (ties by ``emp_id``), computed from
    each employee's distributed position in the department.
    """
    e = _active(h).join(_departments(h).select("dept_id", "dept_name"), "dept_id").join(
        _grades(h).select("grade_id", "grade_label"), "grade_id"
    )
    dept_pay = _active(h).groupBy("dept_id").agg(
        F.sum("salary").alias("_dept_sum"), F.count(F.lit(1)).alias("_dept_n")
    )
    positioned = ordered_position(e, ["dept_id"], [F.col("salary").asc(), F.col("emp_id").asc()])
    # One row per department: the departments table is fixed, so this stays small.
    out = positioned.join(F.broadcast(dept_pay), "dept_id")
    return out.select(
        "emp_id",
        "full_name",
        "dept_name",
        "grade_label",
        "salary",
        ntile_from_position("_pos", "_group_n", n).alias("pay_quartile"),
        pct_half_up(F.col("salary") * F.col("_dept_n"), "_dept_sum", 1, scale=2).alias("pct_of_dept_avg"),
        "dept_id",
    ).orderBy("dept_id", "pay_quartile", "salary", "emp_id").drop("dept_id")


SALARY_QUARTILES_SQL = f"""
WITH e AS (
  SELECT e.emp_id, e.full_name, d.dept_name, g.grade_label, e.salary, e.dept_id,
         CAST(ntile(4) OVER (PARTITION BY e.dept_id ORDER BY e.salary, e.emp_id) AS INTEGER) AS pay_quartile,
         sum(e.salary) OVER (PARTITION BY e.dept_id) AS s, count(*) OVER (PARTITION BY e.dept_id) AS n
  FROM employees e JOIN departments d USING (dept_id) JOIN job_grades g USING (grade_id)
  WHERE e.employment_status = 'active'
)
SELECT emp_id, full_name, dept_name, grade_label, salary, pay_quartile,
       {pct_half_up_sql('salary * n', 's', 1, 2)} AS pct_of_dept_avg
FROM e ORDER BY dept_id, pay_quartile, salary, emp_id
"""


# ---------------------------------------------------------------- hire_cohort_retention


def hire_cohort_retention(h: WorkforceTables) -> DataFrame:
    """Hired, still active and separated per hire year, with the retention rate."""
    g = h.employees.groupBy(F.year("hire_date").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("total_hired"),
        F.count_if(F.col("employment_status") == "active").alias("still_active"),
        F.count_if(F.col("employment_status") == "separated").alias("separated"),
    )
    return g.select(
        "hire_year",
        F.col("total_hired").cast("bigint").alias("total_hired"),
        F.col("still_active").cast("bigint").alias("still_active"),
        F.col("separated").cast("bigint").alias("separated"),
        pct_half_up("still_active", "total_hired", 1).alias("retention_rate_pct"),
    ).orderBy("hire_year")


HIRE_COHORT_RETENTION_SQL = f"""
WITH g AS (
  SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS total_hired,
         count(*) FILTER (WHERE employment_status = 'active') AS still_active,
         count(*) FILTER (WHERE employment_status = 'separated') AS separated
  FROM employees GROUP BY 1
)
SELECT hire_year, CAST(total_hired AS BIGINT) AS total_hired, CAST(still_active AS BIGINT) AS still_active,
       CAST(separated AS BIGINT) AS separated, {pct_half_up_sql('still_active', 'total_hired', 1)} AS retention_rate_pct
FROM g ORDER BY hire_year
"""


# ---------------------------------------------------------------- gender_pay_gap


def gender_pay_gap(h: WorkforceTables) -> DataFrame:
    """Active headcount by gender, mean salaries of women and men, and the raw gap, per department."""
    female = F.col("gender") == "F"
    male = F.col("gender") == "M"
    g = _active(h).groupBy("dept_id").agg(
        F.count_if(female).alias("female_count"),
        F.count_if(male).alias("male_count"),
        F.count(F.lit(1)).alias("total_active"),
        F.sum(F.when(female, F.col("salary"))).alias("_sf"),
        F.sum(F.when(male, F.col("salary"))).alias("_sm"),
    )
    joined = g.join(_departments(h).select("dept_id", "dept_name"), "dept_id")
    gap_num = F.col("_sm") * F.col("female_count") - F.col("_sf") * F.col("male_count")
    gap_den = F.col("_sm") * F.col("female_count")
    return joined.select(
        "dept_id",
        "dept_name",
        F.col("female_count").cast("bigint").alias("female_count"),
        F.col("male_count").cast("bigint").alias("male_count"),
        F.col("total_active").cast("bigint").alias("total_active"),
        pct_half_up("female_count", "total_active", 1).alias("female_pct"),
        ratio_half_up("_sf", "female_count", 0, scale=2).alias("avg_female_salary"),
        ratio_half_up("_sm", "male_count", 0, scale=2).alias("avg_male_salary"),
        F.when((F.col("female_count") > 0) & (F.col("male_count") > 0), pct_half_up(gap_num, gap_den, 1, scale=2)).alias(
            "raw_gender_pay_gap_pct"
        ),
    ).orderBy(F.desc("female_pct"), "dept_id")


GENDER_PAY_GAP_SQL = f"""
WITH g AS (
  SELECT dept_id, count(*) FILTER (WHERE gender = 'F') AS f, count(*) FILTER (WHERE gender = 'M') AS m,
         count(*) AS t, sum(salary) FILTER (WHERE gender = 'F') AS sf, sum(salary) FILTER (WHERE gender = 'M') AS sm
  FROM employees WHERE employment_status = 'active' GROUP BY dept_id
)
SELECT g.dept_id, d.dept_name, CAST(f AS BIGINT) AS female_count, CAST(m AS BIGINT) AS male_count,
       CAST(t AS BIGINT) AS total_active, {pct_half_up_sql('f', 't', 1)} AS female_pct,
       CAST({ratio_half_up_sql('sf', 'f', 0, 2)} AS DECIMAL(38,0)) AS avg_female_salary,
       CAST({ratio_half_up_sql('sm', 'm', 0, 2)} AS DECIMAL(38,0)) AS avg_male_salary,
       CASE WHEN f > 0 AND m > 0 THEN {pct_half_up_sql('sm * f - sf * m', 'sm * f', 1, 2)} END AS raw_gender_pay_gap_pct
FROM g JOIN departments d USING (dept_id)
ORDER BY female_pct DESC, dept_id
"""


# ---------------------------------------------------------------- exit_reasons


def exit_reasons(h: WorkforceTables, collation: str | None = None) -> DataFrame:
    """Frequency of each (reason, type), its share of all exits, and the sorted employee names.

    Text compares exactly by default. ``collation`` (for example
    ``UNICODE_CI_AI``) groups reasons and types and sorts names ignoring case
    and accents instead. The name list is the report's content, so it grows
    with the group.
    """
    seps = h.separations.select("emp_id", "reason", "sep_type")
    names = h.employees.select("emp_id", "full_name")
    if collation:
        seps = seps.select("emp_id", F.collate("reason", collation).alias("reason"), F.collate("sep_type", collation).alias("sep_type"))
        names = names.select("emp_id", F.collate("full_name", collation).alias("full_name"))
    joined = seps.join(names, "emp_id")
    g = joined.groupBy("reason", "sep_type").agg(
        F.count(F.lit(1)).alias("frequency"), F.array_sort(F.collect_list("full_name")).alias("_names")
    )
    # One row per (reason, type): the grand total is a window over that small aggregate.
    total = F.sum("frequency").over(Window.partitionBy())
    return g.select(
        "reason",
        "sep_type",
        F.col("frequency").cast("bigint").alias("frequency"),
        pct_half_up("frequency", total, 1).alias("pct_of_all_exits"),
        F.array_join("_names", ", ").alias("employees"),
    ).orderBy(F.desc("frequency"), F.asc_nulls_last("reason"), "sep_type")


EXIT_REASONS_SQL = f"""
WITH g AS (
  SELECT s.reason, s.sep_type, count(*) AS frequency,
         string_agg(e.full_name, ', ' ORDER BY e.full_name COLLATE "binary") AS employees
  FROM separations s JOIN employees e USING (emp_id) GROUP BY s.reason, s.sep_type
)
SELECT reason, sep_type, CAST(frequency AS BIGINT) AS frequency,
       {pct_half_up_sql('frequency', '(SELECT sum(frequency) FROM g)', 1)} AS pct_of_all_exits, employees
FROM g ORDER BY frequency DESC, reason NULLS LAST, sep_type
"""


# ---------------------------------------------------------------- rolling_attrition


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def rolling_attrition(h: WorkforceTables, year: int = 2024, months: int = 12) -> DataFrame:
    """Trailing ``months``-month separations over mean month-end headcount, for each month of ``year``.

    Month-end headcount of month E counts employees hired by the end of E
    with no separation on or before that day. It is built from two monthly
    counts, hires and "gone" (the later of hire month and first separation
    month), accumulated over a calendar of months, so the work is a few
    aggregates and windows over one row per month.
    """
    first = year * 12
    lo, hi = first - (months - 1), first + 11
    first_sep = h.separations.groupBy("emp_id").agg(F.min("sep_date").alias("first_sep"))
    emp = h.employees.select("emp_id", "hire_date").join(first_sep, "emp_id", "left")
    hire_m = _month_index(F.col("hire_date"))
    gone_m = F.greatest(hire_m, _month_index(F.col("first_sep")))
    hires = emp.groupBy(F.least(hire_m, F.lit(hi + 1)).alias("mi")).agg(F.count(F.lit(1)).alias("hired"))
    gone = (
        emp.where(F.col("first_sep").isNotNull())
        .groupBy(F.least(gone_m, F.lit(hi + 1)).alias("mi"))
        .agg(F.count(F.lit(1)).alias("gone"))
    )
    exits = h.separations.groupBy(_month_index(F.col("sep_date")).alias("mi")).agg(F.count(F.lit(1)).alias("exits"))
    first_month = hires.agg(F.min("mi").alias("m0"))
    start = F.least(F.col("m0"), F.lit(lo))
    calendar = first_month.select(F.explode(F.sequence(F.coalesce(start, F.lit(lo)), F.lit(hi))).alias("mi"))
    monthly = (
        calendar.join(hires, "mi", "left")
        .join(gone, "mi", "left")
        .join(exits, "mi", "left")
        .na.fill(0, ["hired", "gone", "exits"])
    )
    # One row per calendar month: ordered windows over a small table.
    upto = Window.orderBy("mi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.orderBy("mi").rowsBetween(-(months - 1), Window.currentRow)
    heads = monthly.withColumn("headcount", F.sum("hired").over(upto) - F.sum("gone").over(upto))
    rolled = heads.select(
        "mi",
        F.sum("exits").over(trailing).alias("exits"),
        F.sum("headcount").over(trailing).alias("_hc_sum"),
    ).where((F.col("mi") >= first) & (F.col("mi") <= hi))
    out = rolled.select(
        F.format_string("%04d-%02d", F.floor(F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int")).alias(
            "month"
        ),
        F.col("exits").cast("bigint").alias("exits"),
        (F.col("_hc_sum") / F.lit(months)).cast("double").alias("avg_headcount"),
        pct_half_up(F.col("exits") * months, "_hc_sum", 1).alias("rolling_attrition_pct"),
    )
    return out.orderBy("month")


ROLLING_ATTRITION_SQL = f"""
WITH months AS (
  SELECT m AS month_start, (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS month_end
  FROM generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
),
fs AS (SELECT emp_id, min(sep_date) AS first_sep FROM separations GROUP BY emp_id),
hc AS (
  SELECT mo.month_start, mo.month_end,
         (SELECT count(*) FROM employees e LEFT JOIN fs USING (emp_id)
          WHERE e.hire_date <= mo.month_end AND (fs.first_sep IS NULL OR fs.first_sep > mo.month_end)) AS headcount
  FROM months mo
),
w AS (
  SELECT a.month_start, sum(b.headcount) AS hc_sum,
         (SELECT count(*) FROM separations s
          WHERE s.sep_date >= (a.month_start - INTERVAL 11 MONTH)::DATE AND s.sep_date <= a.month_end) AS exits
  FROM hc a JOIN hc b ON b.month_start BETWEEN (a.month_start - INTERVAL 11 MONTH)::DATE AND a.month_start
  WHERE a.month_start >= DATE '2024-01-01'
  GROUP BY a.month_start, a.month_end
)
SELECT strftime(month_start, '%Y-%m') AS month, CAST(exits AS BIGINT) AS exits, hc_sum / 12.0 AS avg_headcount,
       {pct_half_up_sql('exits * 12', 'hc_sum', 1)} AS rolling_attrition_pct
FROM w ORDER BY month
"""


# ---------------------------------------------------------------- voluntary_exit_survival


def voluntary_exit_survival(h: WorkforceTables, as_of: str = AS_OF) -> DataFrame:
    """Per grade and month of tenure, the Kaplan-Meier share of employees who have not left voluntarily.

    Employees are reduced to counts per grade and month first; the running
    product then covers one row per month of tenure.
    """
    end = F.lit(as_of).cast("date")
    people = h.employees.where(F.col("hire_date") <= end).select("emp_id", "grade_id", "hire_date")
    people = people.join(F.broadcast(h.job_grades.select("grade_id")), "grade_id", "left_semi")
    left = h.separations.where(F.col("sep_date") <= end).join(people, "emp_id").where(F.col("sep_date") >= F.col("hire_date"))
    first = left.groupBy("emp_id").agg(F.min(F.struct("sep_date", "sep_id", "sep_type")).alias("sep"))
    tenure = people.join(first, "emp_id", "left").select(
        "grade_id",
        whole_months("hire_date", F.coalesce("sep.sep_date", end)).alias("tenure_months"),
        F.coalesce(F.col("sep.sep_type") == "voluntary", F.lit(False)).alias("exit"),
    )
    ended = tenure.groupBy("grade_id", "tenure_months").agg(F.count("*").alias("ended"), F.count_if("exit").alias("exits"))
    longest = ended.groupBy("grade_id").agg(F.max("tenure_months").alias("m"))
    months = longest.select("grade_id", F.explode(F.sequence(F.lit(0), "m")).alias("tenure_months"))
    by_month = Window.partitionBy("grade_id").orderBy("tenure_months")
    counts = months.join(ended, ["grade_id", "tenure_months"], "left").na.fill(0, ["ended", "exits"]).withColumn(
        "at_risk", F.sum("ended").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    stay = 1 - F.col("exits") / F.col("at_risk")
    curve = counts.withColumn("survival", F.product(stay).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return curve.join(_grades(h), "grade_id").select(
        "grade_id", "grade_label", "tenure_months", "at_risk", "exits", "survival"
    )


VOLUNTARY_EXIT_SURVIVAL_SQL = """
WITH p AS (SELECT emp_id, grade_id, grade_label, hire_date FROM employees JOIN job_grades USING (grade_id) WHERE hire_date <= DATE '2024-12-31'),
f AS (SELECT DISTINCT ON (emp_id) emp_id, sep_date, sep_type FROM separations JOIN p USING (emp_id)
      WHERE sep_date BETWEEN hire_date AND DATE '2024-12-31' ORDER BY emp_id, sep_date, sep_id),
t AS (SELECT grade_id, grade_label, hire_date AS s, coalesce(sep_date, DATE '2024-12-31') AS e, coalesce(sep_type = 'voluntary', false) AS x
      FROM p LEFT JOIN f USING (emp_id)),
m AS (SELECT *, CAST((year(e) - year(s)) * 12 + month(e) - month(s) - CASE WHEN day(e) < day(s) THEN 1 ELSE 0 END AS INTEGER) AS k FROM t),
n AS (SELECT grade_id, grade_label, max(k) AS longest FROM m GROUP BY ALL),
g AS (SELECT grade_id, grade_label, CAST(unnest(range(0, longest + 1)) AS INTEGER) AS tenure_months FROM n),
r AS (SELECT g.*, (SELECT count(*) FROM m WHERE m.grade_id = g.grade_id AND m.k >= g.tenure_months) AS at_risk,
             (SELECT count(*) FROM m WHERE m.grade_id = g.grade_id AND m.k = g.tenure_months AND m.x) AS exits FROM g)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY grade_id ORDER BY tenure_months) AS survival FROM r
"""
