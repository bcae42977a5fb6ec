"""Generic operators and sources on small made-up tables, checked by hand and against pandas."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from bizlens.functions import case_when, clip, cut, flag, round_half_even, title_case, whole_months
from bizlens.functions.rounding import ratio_half_up
from bizlens.operators import aggregates, cleaning, quality
from bizlens.operators.windows import cumulative_share, ntile_from_position, ordered_position
from bizlens.sources import load_rows, read_raw_export, write_report


def test_dedup_by_key_keeps_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 2, None)], "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in cleaning.dedup_by_key(df, ["k"], ["o"]).collect()}
    assert got == {"a": (1, "y"), "b": (2, "z")}


def test_coerce_types_and_null_report(spark):
    # Made-up text values: padded numbers, junk, empty and NaN.
    df = spark.createDataFrame([(" 7",), ("12.0",), ("n/a",), ("",), (None,), ("NaN",)], "t string")
    got = [r.t for r in cleaning.coerce_types(df, {"t": "double"}).collect()]
    assert got == [7.0, 12.0, None, None, None, None]
    nulls = cleaning.null_report(cleaning.coerce_types(df, {"t": "double"})).collect()
    assert [(r.column_name, r.null_count) for r in nulls] == [("t", 4)]


def test_cap_and_impute_match_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({
        "g": rng.choice(["A", "B", None], 200),
        "price": np.round(rng.uniform(1, 20, 200), 2),
        "cost": np.where(rng.random(200) < 0.2, np.nan, np.round(rng.uniform(0.5, 10, 200), 2)),
    })
    pdf.loc[:3, "price"] = [99.0, 120.0, 150.0, 80.0]
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, price double, cost double")
    capped = cleaning.cap_outliers(df, "price", 0.99, cap_col="cap")
    cap = float(np.quantile(pdf.price, 0.99))
    got = capped.toPandas()
    assert abs(got.cap.iloc[0] - cap) < 1e-12
    assert got._was_capped.sum() == (pdf.price > cap).sum()
    imputed = cleaning.impute_by_group_ratio(capped, "cost", "price", "g", 0.55).toPandas()
    exp = pdf.copy()
    exp["price"] = exp.price.clip(upper=cap)
    for g, part in exp[exp.g.notna() & exp.cost.notna()].groupby("g"):
        ratio = part.cost.median() / part.price.median()
        m = (exp.g == g) & exp.cost.isna()
        exp.loc[m, "cost"] = exp.loc[m, "price"] * ratio
    exp.loc[exp.cost.isna(), "cost"] = exp.loc[exp.cost.isna(), "price"] * 0.55
    a = imputed.sort_values(["g", "price", "cost"], na_position="first").cost.to_numpy()
    b = exp.sort_values(["g", "price", "cost"], na_position="first").cost.to_numpy()
    assert np.allclose(np.sort(a), np.sort(b))


def test_ordered_position_matches_window(spark):
    rng = np.random.default_rng(3)
    # One hot group holding most rows, as a skewed key would.
    pdf = pd.DataFrame({"k": np.where(rng.random(500) < 0.7, 1, rng.integers(2, 6, 500)), "v": rng.integers(0, 50, 500), "id": range(500)})
    df = spark.createDataFrame(pdf)
    got = ordered_position(df, ["k"], [F.col("v").asc(), F.col("id").asc()], value="v").toPandas().sort_values("id")
    exp = pdf.sort_values(["k", "v", "id"])
    exp["pos"] = exp.groupby("k").cumcount() + 1
    exp["cum"] = exp.groupby("k").v.cumsum()
    exp = exp.sort_values("id")
    assert (got._pos.to_numpy() == exp.pos.to_numpy()).all()
    assert (got._cum.to_numpy() == exp.cum.to_numpy()).all()
    tiles = ordered_position(df, ["k"], [F.col("v").asc(), F.col("id").asc()]).select(
        "id", "k", ntile_from_position("_pos", "_group_n", 4).alias("q")
    ).toPandas().sort_values("id")
    exp_q = pdf.sort_values(["k", "v", "id"]).assign(q=lambda d: d.groupby("k").cumcount())
    sizes = pdf.groupby("k").size()
    exp_q["q"] = [
        (p // (sizes[k] // 4 + 1) + 1) if p < (sizes[k] % 4) * (sizes[k] // 4 + 1)
        else (sizes[k] % 4 + (p - (sizes[k] % 4) * (sizes[k] // 4 + 1)) // (sizes[k] // 4) + 1)
        for k, p in zip(exp_q.k, exp_q.q)
    ]
    assert (tiles.q.to_numpy() == exp_q.sort_values("id").q.to_numpy()).all()


def test_cumulative_share_matches_global_order(spark):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(["5", "5", "10", "1", "0", "7"])], "id long, v decimal(10,2)")
    got = {r.id: float(r.cum_value) for r in cumulative_share(df, "id", "v", buckets=3).collect()}
    assert got == {2: 10.0, 5: 17.0, 0: 22.0, 1: 27.0, 3: 28.0, 4: 28.0}


def test_functions(spark):
    df = spark.createDataFrame([(0.575, 10.0, "non-stick PAN", dt.date(2024, 1, 31), dt.date(2024, 2, 28))], "x double, h double, s string, a date, b date")
    r = df.select(
        round_half_even("x", 2).alias("r"),
        cut("h", [0, 10, 20], ["<10", "10-20"]).alias("band"),
        title_case(F.col("s")).alias("t"),
        whole_months("a", "b").alias("m"),
        clip(F.lit(None).cast("double"), 0.0, 1.0).alias("c"),
        flag(F.lit(None).cast("boolean")).alias("f"),
        case_when([(F.col("h") > 100, "big")]).alias("cw"),
        ratio_half_up(F.lit(Decimal("110.465")), F.lit(1), 2, scale=3).alias("hu"),
    ).collect()[0]
    assert (r.r, r.band, r.t, r.m, r.c, r.f, r.cw, float(r.hu)) == (0.57, "<10", "Non-Stick Pan", 0, None, 0, None, 110.47)


def test_aggregates(spark):
    df = spark.createDataFrame([("b", 2), ("a", 5), ("c", 5), ("a", 1)], "k string, v int")
    dom = spark.createDataFrame([("a",), ("b",), ("z",)], "k string")
    counts = {r.k: r["count"] for r in aggregates.value_counts(df, "k", dom).collect()}
    assert counts == {"a": 2, "b": 1, "z": 0}
    assert tuple(aggregates.arg_max(df, "k", "v").collect()[0]) == ("a", 5)
    names = aggregates.ordered_string_agg(df, [], "k").collect()[0].k
    assert names == "a, a, b, c"
    mapped = [r.value for r in aggregates.lookup_map(df, "k", {"a": "A"}, "?").orderBy("v").collect()]
    assert mapped == ["A", "?", "A", "?"]
    assert quality.duplicate_count(df.select("k")).collect()[0].duplicate_rows == 1


def test_sources_round_trip(spark):
    rows = load_rows(spark, [{"id": 1}, {"id": 2, "stock": 5}], _schema(spark), {"reorder_point": 20})
    got = [tuple(r) for r in rows.orderBy("id").collect()]
    assert got == [(1, None, 20), (2, 5, 20)]
    folder = tempfile.mkdtemp(prefix="bizlens-src-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as f:
        # A made-up export with padded and broken numbers.
        f.write("id,stock,reorder_point\n1, 7 ,3\n2,n/a,4\n")
    raw = read_raw_export(spark, path, _schema(spark))
    assert [tuple(r) for r in raw.orderBy("id").collect()] == [(1, 7, 3), (2, None, 4)]
    dated = StructType([StructField("id", LongType()), StructField("stock", DateType()), StructField("reorder_point", StringType())])
    with pytest.raises(Exception, match="stock holds no date"):
        read_raw_export(spark, path, dated).collect()
    target = os.path.join(folder, "report")
    first = write_report(raw, target)
    second = write_report(raw, target)
    assert first == second and spark.read.parquet(first).count() == 2


def _schema(spark):
    from pyspark.sql.types import IntegerType, LongType, StructField, StructType

    return StructType([StructField("id", LongType()), StructField("stock", IntegerType()), StructField("reorder_point", IntegerType())])


def test_window_helpers(spark):
    from bizlens.operators import windows

    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 0.0), ("a", 3, 30.0), ("b", 1, 5.0), ("b", 2, 5.0)], "k string, t int, v double"
    )
    share = {(r.k, r.t): r.share_pct for r in windows.share_of_total(df, "v").collect()}
    assert share[("a", 3)] == 60.0
    growth = {(r.k, r.t): r.growth_pct for r in windows.period_growth(df, "t", "v", ["k"]).collect()}
    assert growth[("a", 1)] is None and growth[("a", 2)] == -100.0 and growth[("a", 3)] is None and growth[("b", 2)] == 0.0
    lag = {(r.k, r.t): (r.prev, r.delta) for r in windows.lag_delta(df, ["k"], "t", "v", "prev", "delta").collect()}
    assert lag[("a", 3)] == (0.0, 30)
    ranks = {(r.k, r.t): r.rank for r in windows.rank_by(df, F.col("v")).collect()}
    assert ranks[("b", 1)] == ranks[("b", 2)] == 3 and ranks[("a", 2)] == 5
    tiles = [r.ntile for r in windows.ntile_by(df, ["k"], [F.col("t")], 2).orderBy("k", "t").collect()]
    assert tiles == [1, 1, 2, 1, 2]
    mean = {(r.k, r.t): r.pct_of_mean for r in windows.pct_of_group_mean(df, ["k"], "v").collect()}
    assert mean[("a", 3)] == 225.0


def test_distributed_quantiles_match_numpy(spark):
    from bizlens.operators.stats import exact_quantiles_distributed

    rng = np.random.default_rng(11)
    vals = rng.normal(size=300)
    groups = np.where(rng.random(300) < 0.8, "hot", "cold")
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": vals}))
    got = {r.g: r for r in exact_quantiles_distributed(df, "v", {"q1": 0.25, "q99": 0.99}, ["g"]).collect()}
    for g in ("hot", "cold"):
        part = vals[groups == g]
        assert got[g].n == len(part)
        assert abs(got[g].q1 - np.quantile(part, 0.25)) < 1e-12
        assert abs(got[g].q99 - np.quantile(part, 0.99)) < 1e-12
