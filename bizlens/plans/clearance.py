"""Products to clear: low revenue, but stock on the shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.windows import ordered_position
from bizlens.plans.sales import AS_OF, MONEY, SKU_ABC_TIERS_SQL, SalesTables, completed_lines, sku_abc_tiers
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE


def clearance_candidates(s: SalesTables, as_of: str = AS_OF, window_days: int = 90) -> DataFrame:
    """Tier C products that hold stock, by the money tied up in them.

    ``days_of_stock`` says how long the stock lasts at the pace of the
    ``window_days`` before ``as_of``, as in the reorder alerts; it is NULL for
    products that did not sell then.
    """
    since = F.date_sub(F.to_date(F.lit(as_of)), window_days)
    sold = completed_lines(s).groupBy("product_id").agg(
        F.sum(F.when(F.col("order_date") >= since, F.col("quantity"))).alias("demand"), F.max("order_date").alias("last_sold")
    )
    low = sku_abc_tiers(s).where("abc_tier = 'C'").select("product_id")
    held = s.products.where("stock_on_hand > 0").select("product_id", "sku", "product_name", "stock_on_hand", "cost_price")
    rows = held.join(low, "product_id", "left_semi").join(sold, "product_id", "left")
    rows = rows.withColumn("stock_value", (F.col("stock_on_hand") * F.col("cost_price")).cast(MONEY))
    ranked = ordered_position(rows, [], [F.desc("stock_value"), F.asc("product_id")])
    pace = F.when(F.col("demand") != 0, F.col("demand")) / F.lit(float(window_days))
    return ranked.select(
        "product_id",
        "sku",
        "product_name",
        "stock_on_hand",
        "stock_value",
        F.col("_pos").cast("int").alias("value_rank"),
        (F.col("stock_on_hand") / pace).alias("days_of_stock"),
        "last_sold",
    )


CLEARANCE_CANDIDATES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS ({SKU_ABC_TIERS_SQL}),
d AS (SELECT product_id, sum(quantity) FILTER (order_date >= DATE '2024-12-31' - INTERVAL 90 DAY) AS demand, max(order_date) AS last_sold FROM cl GROUP BY ALL)
SELECT product_id, sku, product_name, stock_on_hand, CAST(stock_on_hand * cost_price AS DECIMAL(38,2)) AS stock_value,
       CAST(row_number() OVER (ORDER BY stock_on_hand * cost_price DESC, product_id) AS INTEGER) AS value_rank,
       CASE WHEN demand <> 0 THEN stock_on_hand / (demand / 90.0) END AS days_of_stock, last_sold
FROM products JOIN t USING (product_id) LEFT JOIN d USING (product_id) WHERE abc_tier = 'C' AND stock_on_hand > 0
"""
