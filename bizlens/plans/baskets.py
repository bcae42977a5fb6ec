"""Products that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.plans.sales import SalesTables, completed_orders
from bizlens.plans.sqlfrag import CURRENT_ORDERS_CTE

_WIDE = "decimal(19,0)"  # products of two counts stay exact


def _cell(seen: Column, row: Column, col: Column) -> Column:
    """One cell's part of the log-likelihood ratio; an empty cell adds nothing."""
    n = F.col("n").cast("double")
    return F.when(seen > 0, seen * F.log(seen * n / (row.cast("double") * col))).otherwise(0.0)


def cross_sell_companions(s: SalesTables, most: int = 5) -> DataFrame:
    """The ``most`` products that share each product's completed orders most clearly beyond chance.

    ``strength`` is the log-likelihood ratio of the two-by-two table of orders
    with either product. Pairs are formed within an order only and counted
    before they meet the products' own counts, so a product that is in many
    orders is one row per companion by then.
    """
    orders = completed_orders(s).select("order_id")
    lines = s.order_lines.select("order_id", "product_id").join(s.products.select("product_id"), "product_id", "left_semi")
    items = lines.repartition("order_id").distinct().join(orders, "order_id", "left_semi")
    own = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    baskets = items.select("order_id").distinct().agg(F.count("*").alias("n"))  # one row
    other = items.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = items.join(other, "order_id").where("product_id < companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("t"))
    counted = (
        pairs.join(own.withColumnRenamed("orders", "a"), "product_id")
        .join(own.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("b")), "companion_id")
        .crossJoin(F.broadcast(baskets))
        .where(F.col("t").cast(_WIDE) * F.col("n").cast(_WIDE) > F.col("a").cast(_WIDE) * F.col("b").cast(_WIDE))
    )
    a, b, t, n = (F.col(c) for c in "abtn")
    cells = _cell(t, a, b) + (_cell(a - t, a, n - b) + _cell(b - t, n - a, b)) + _cell(n - a - b + t, n - a, n - b)
    scored = counted.select(
        "product_id",
        "companion_id",
        t.alias("orders_together"),
        (t.cast("double") * n / (a.cast("double") * b)).alias("lift"),
        (2 * cells).alias("strength"),
    )
    way = lambda x, y: F.struct(F.col(x).alias("product_id"), F.col(y).alias("companion_id"))
    both = scored.withColumn("way", F.explode(F.array(way("product_id", "companion_id"), way("companion_id", "product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("strength"), "companion_id")
    ranked = both.select("way.*", "orders_together", "lift", "strength").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select(
        "product_id", "companion_id", "rank", "orders_together", "lift", "strength"
    )


CROSS_SELL_COMPANIONS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
i AS (SELECT DISTINCT order_id, product_id FROM cl WHERE product_id IN (SELECT product_id FROM products)),
o AS (SELECT product_id, count(*)::DOUBLE AS c FROM i GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*)::DOUBLE AS t
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
k AS (SELECT p.*, oa.c AS a, ob.c AS b, (SELECT count(DISTINCT order_id) FROM i)::DOUBLE AS n
      FROM p JOIN o oa ON oa.product_id = p.product_id JOIN o ob ON ob.product_id = p.companion_id),
s AS (SELECT *, 2 * (t * ln(t * n / (a * b))
        + CASE WHEN a > t THEN (a - t) * ln((a - t) * n / (a * (n - b))) ELSE 0 END
        + CASE WHEN b > t THEN (b - t) * ln((b - t) * n / ((n - a) * b)) ELSE 0 END
        + CASE WHEN n - a - b + t > 0 THEN (n - a - b + t) * ln((n - a - b + t) * n / ((n - a) * (n - b))) ELSE 0 END) AS strength
      FROM k WHERE t * n > a * b)
SELECT product_id, companion_id, row_number() OVER (PARTITION BY product_id ORDER BY round(strength, 9) DESC, companion_id) AS rank,
       t::BIGINT AS orders_together, t * n / (a * b) AS lift, strength
FROM s QUALIFY rank <= 5
"""
