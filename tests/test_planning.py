"""Planning analyses on small made-up tables, checked by hand and against pandas."""

import datetime as dt
from decimal import Decimal

from bizlens.plans import planning


def test_booking_summary(spark):
    # Made-up bookings for the test.
    rows = [
        (1, dt.date(2024, 1, 3), "Flex", False, Decimal("100.00")),
        (2, dt.date(2024, 1, 9), "Flex", True, Decimal("50.00")),
        (3, dt.date(2024, 1, 9), "Flex", None, Decimal("25.00")),
        (4, dt.date(2024, 2, 1), "Day", True, Decimal("10.00")),
    ]
    df = spark.createDataFrame(rows, "booking_id bigint, booking_date date, tier string, cancelled boolean, amount decimal(12,2)")
    got = {(r.month, r.tier): r for r in planning.booking_monthly_summary(df).collect()}
    assert got[("2024-01", "Flex")].bookings == 3 and got[("2024-01", "Flex")].cancellations == 1
    assert got[("2024-01", "Flex")].cancellation_rate_pct == 33.3
    assert got[("2024-01", "Flex")].revenue == Decimal("125.00")
    assert got[("2024-02", "Day")].cancellation_rate_pct == 100.0 and got[("2024-02", "Day")].revenue == Decimal("0.00")


def test_scenario_costs(spark):
    items = spark.createDataFrame(
        [(1, 10, True, Decimal("100.00")), (1, 11, False, Decimal("200.00")), (2, 20, False, Decimal("50.00"))],
        "project_id bigint, item_id bigint, is_labour boolean, base_estimate decimal(12,2)",
    )
    scen = spark.createDataFrame(
        [("optimistic", Decimal("0.10"), Decimal("0.92"), Decimal("0.00"), Decimal("0.00")),
         ("base", Decimal("0.10"), Decimal("1.00"), Decimal("0.05"), Decimal("10.00"))],
        "scenario string, contingency decimal(5,4), labour_multiplier decimal(5,4), waste decimal(5,4), change_orders decimal(12,2)",
    )
    budgets = spark.createDataFrame([(1, Decimal("400.00"))], "project_id bigint, budget decimal(38,2)")
    got = {(r.project_id, r.item_id, r.scenario): r for r in planning.scenario_costs(items, scen, budgets).collect()}
    assert got[(1, 10, "optimistic")].line_cost == Decimal("101.20")
    assert got[(1, 11, "optimistic")].line_cost == Decimal("220.00")
    assert got[(1, 10, "base")].project_total == Decimal("356.50")  # (110 + 220) * 1.05 + 10
    assert got[(1, 10, "base")].headroom == Decimal("43.50")
    assert got[(2, 20, "base")].budget is None and got[(2, 20, "base")].headroom is None


def test_cumulative_cashflow(spark):
    rows = [
        (1, "base", dt.date(2024, 1, 1), Decimal("-100.00")),
        (1, "base", dt.date(2024, 2, 1), Decimal("40.00")),
        (1, "base", dt.date(2024, 2, 1), Decimal("10.00")),
        (1, "base", dt.date(2024, 3, 1), Decimal("60.00")),
        (2, "base", dt.date(2024, 1, 1), Decimal("-5.00")),
    ]
    df = spark.createDataFrame(rows, "project_id bigint, scenario string, period date, amount decimal(12,2)")
    got = planning.cumulative_cashflow(df).collect()
    p1 = [r for r in got if r.project_id == 1]
    assert [r.cumulative for r in p1] == [Decimal("-100.00"), Decimal("-50.00"), Decimal("10.00")]
    assert all(r.break_even_period == dt.date(2024, 3, 1) for r in p1)
    assert [r for r in got if r.project_id == 2][0].break_even_period is None
