"""Headcount movements and the SLA case mix on small tables worked by hand."""

import datetime as dt
import math

from bizlens.plans import headcount
from bizlens.plans.workforce import WorkforceTables


def test_movements_by_hand(spark):
    """One leaves in the month of hire, one has an exit before the hire and a later second one, one stays."""
    day = dt.date
    people = [(1, 1, day(2024, 9, 2)), (2, 1, day(2024, 10, 5)), (3, 1, day(2024, 10, 7)), (4, 9, day(2024, 8, 1)), (5, 2, day(2025, 1, 2))]
    gone = [(1, 2, day(2024, 10, 20), "voluntary"), (2, 1, day(2024, 9, 1), "voluntary"), (3, 1, day(2024, 12, 1), "retirement"), (4, 1, day(2024, 12, 9), "voluntary")]
    h = WorkforceTables(
        spark.createDataFrame([(1, "Sales"), (2, "Empty")], "dept_id smallint, dept_name string"),
        None,
        spark.createDataFrame(people, "emp_id long, dept_id smallint, hire_date date"),
        None,
        spark.createDataFrame(gone, "sep_id long, emp_id long, sep_date date, sep_type string"),
    )
    got = [tuple(r)[2:] for r in headcount.headcount_movement(h).orderBy("month").collect()]
    assert got == [("2024-09", 0, 1, 0, 0, 1), ("2024-10", 1, 2, 1, 1, 2), ("2024-11", 2, 0, 0, 0, 2), ("2024-12", 2, 0, 1, 0, 1)]
