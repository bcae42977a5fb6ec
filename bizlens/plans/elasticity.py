"""Price elasticity from comparing products with themselves over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.aggregates import attach_by_group
from bizlens.plans.retail import clean_retail
from bizlens.session import ensure_checkpoint_dir

#: Mean square that is left of log prices when rounding errors are all that remains.
NOTHING = 1e-20
EFFECTS = "category string, week int, x_effect double, y_effect double"


def week_equations(cells: DataFrame, weeks: list[int]) -> dict[str, np.ndarray]:
    """Normal equations of the week effects per category, once product effects are taken out.

    ``cells`` has a row per category and product with its ``weeks``: number of
    rows, sum of x and sum of y in each. Tasks add up small matrices, weeks by
    weeks, with the right sides for x and y as their last two columns.
    """
    place, size = {w: k for k, w in enumerate(weeks)}, len(weeks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for category, own in zip(*(c.to_pylist() for c in batch.columns)):
                at = [place[c["week"]] for c in own]
                n, *sides = np.array([(c["n"], c["x"], c["y"]) for c in own], float).T
                total = sums.setdefault(category, np.zeros((size, size + 2)))
                total[np.ix_(at, at)] += np.diag(n) - np.outer(n, n) / n.sum()
                for k, side in enumerate(sides):
                    total[at, size + k] += side - n * side.sum() / n.sum()
        for category, total in sums.items():
            yield pa.RecordBatch.from_pydict({"category": [category] * total.size, "place": range(total.size), "part": total.ravel()})

    parts = cells.select("category", "weeks").mapInArrow(run, "category string, place long, part double")
    found: dict[str, np.ndarray] = {}
    for category, at, value in parts.groupBy("category", "place").agg(F.sum("part")).collect():
        found.setdefault(category, np.zeros((size, size + 2))).flat[at] = value
    return found


def elasticity_within_products(raw: DataFrame) -> DataFrame:
    """Per category, the elasticity of units sold to price, free of differences between products and between weeks.

    Fits log units on log price with an effect per product and one per week,
    over the cleaned observations. Only price changes of a product count, so
    a range of cheap and dear products, or a week in which everything sells,
    does not bias the slope. ``std_error`` allows for errors that are alike
    within a product. Both are NULL where prices do not vary beyond the
    effects.

    Product effects are averages over a product's rows. Week effects solve a
    small system per category; it is summed up over all products in one pass.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    rows = clean_retail(raw).where("category is not null and sell_price > 0 and units_sold > 0")
    rows = rows.select("category", "product_id", "week", F.ln("sell_price").alias("x"), F.ln("units_sold").alias("y")).checkpoint()
    by_week = rows.groupBy("category", "product_id", "week").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"))
    cells = by_week.groupBy("category", "product_id").agg(F.collect_list(F.struct("week", "n", "x", "y")).alias("weeks"))
    weeks = sorted(r[0] for r in rows.select("week").distinct().collect())  # the weeks of a year
    effects = []
    for category, system in week_equations(cells, weeks).items():
        solved = np.linalg.lstsq(system[:, :-2], system[:, -2:], rcond=1e-10)[0]
        effects += [(category, w, *map(float, pair)) for w, pair in zip(weeks, solved)]
    left = rows.join(F.broadcast(spark.createDataFrame(effects, EFFECTS)), ["category", "week"])
    x, y = F.col("x") - F.col("x_effect"), F.col("y") - F.col("y_effect")
    products = left.groupBy("category", "product_id").agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("xx"), F.regr_sxy(y, x).alias("xy"))
    slopes = products.groupBy("category").agg(F.sum("xy").alias("xy"), F.sum("xx").alias("xx"), F.sum("n").alias("n"))
    slopes = slopes.select("category", F.when(F.col("xx") > NOTHING * F.col("n"), F.col("xx")).alias("moved"), (F.col("xy") / F.col("moved")).alias("slope"))
    score = F.col("xy") - F.col("slope") * F.col("xx")
    return attach_by_group(products, slopes, "category").groupBy("category").agg(
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("products"),
        F.max("slope").alias("elasticity"),
        (F.sqrt(F.sum(score * score)) / F.max("moved")).alias("std_error"),
    )
