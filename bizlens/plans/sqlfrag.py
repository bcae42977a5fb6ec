"""SQL fragments for the DuckDB statements that state what the reports return.

The statements serve as independent checks of the Spark plans. Exact
half-away-from-zero rounding of a ratio is spelled with integer arithmetic
so both engines agree on ties.
"""

from __future__ import annotations


def ratio_half_up_sql(num: str, den: str, d: int, scale: int = 0) -> str:
    """``num / den`` rounded half away from zero to ``d`` decimals, as a DuckDB double."""
    f = 10**scale
    n = f"CAST(ROUND(({num}) * {f}) AS HUGEINT)"
    q = f"CAST(ROUND(({den}) * {f}) AS HUGEINT)"
    p = 10**d
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({q}) * ((2 * abs({n}) * {p} + abs({q})) // (2 * abs({q}))) AS DOUBLE) / {p} END)"
    )


def pct_half_up_sql(num: str, den: str, d: int = 1, scale: int = 0) -> str:
    """``100 * num / den`` rounded half away from zero to ``d`` decimals."""
    return ratio_half_up_sql(f"({num}) * 100", den, d, scale)


def half_even_sql(x: str, d: int) -> str:
    """NumPy-style rounding of a double: scale, round half to even, unscale."""
    return f"(round_even(({x}) * {10**d}, 0) / {10**d})"


CURRENT_ORDERS_CTE = """
cur AS (
  SELECT order_id,
         arg_max(customer_id, updated_at) AS customer_id,
         arg_max(order_date, updated_at) AS order_date,
         lower(trim(arg_max(status, updated_at))) AS status,
         max(updated_at) AS updated_at
  FROM shop_orders GROUP BY order_id
),
ln AS (
  SELECT DISTINCT line_id, order_id, product_id, quantity, unit_price FROM order_lines
),
done AS (SELECT * FROM cur WHERE status = 'completed'),
cl AS (
  SELECT ln.*, done.customer_id, done.order_date, strftime(done.order_date, '%Y-%m') AS month
  FROM ln JOIN done USING (order_id)
)"""
