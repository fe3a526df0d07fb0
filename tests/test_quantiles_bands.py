"""Interpolated quantiles, right-closed bands and the small statistics of the profile jobs."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.functions.columns import normal_quantile
from panelfit.operators.features import band_number, guarded_log, guarded_sqrt
from panelfit.operators.quantiles import approx_quantiles, exact_quantiles, to_long
from panelfit.operators.ranks import global_row_number

VALUES = [1.0, 2.0, 2.0, 3.0, 7.0, 20.0]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    q = exact_quantiles(to_long(df, ["x"]), ["column_name"], "value", [0.1, 0.5, 0.9])
    got = [r["quantile"] for r in q.orderBy("i").collect()]
    assert got == pytest.approx([1.5, 2.5, 13.5])


def test_ranked_quantiles_with_a_hot_value_and_groups(spark):
    # Made-up values: one value holds a third of the rows, as a hot key would.
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(1500, 0.25)])
    grp = rng.integers(0, 3, size=len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(grp, vals)], "g int, value double")
    probs = [0.1, 0.25, 0.5, 0.9]
    for r in exact_quantiles(df, ["g"], "value", probs, n_partitions=5).collect():
        expect = np.quantile(vals[grp == r["g"]], probs[r["i"] - 1])
        assert r["quantile"] == pytest.approx(expect, abs=1e-12)


def test_approx_quantiles_rank_bound(spark):
    rng = np.random.default_rng(1)
    vals = np.sort(rng.exponential(size=20000))
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    q = approx_quantiles(df.withColumn("k", F.lit(1)), ["k"], "value", [0.1, 0.5, 0.9]).collect()
    n = len(vals)
    for r in q:
        target = (n - 1) * [0.1, 0.5, 0.9][r["i"] - 1]
        lo, hi = np.searchsorted(vals, r["quantile"], "left"), np.searchsorted(vals, r["quantile"], "right") - 1
        dist_rank = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert dist_rank <= 0.001 * n


def test_bands_are_right_closed_and_keep_missing(spark):
    df = spark.createDataFrame([(v,) for v in VALUES] + [(None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(band_number(F.col("x"), [2.0, 7.0])).collect()]
    assert got == [0, 0, 0, 1, 1, 2, None, None]


def test_guarded_transforms(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (float("inf"),), (float("nan"),), (None,), (4.0,)], "x double")
    rows = df.select(guarded_log(F.col("x")).alias("l"), guarded_sqrt(F.col("x")).alias("s")).collect()
    assert [r["l"] for r in rows] == [None, None, None, None, None, pytest.approx(np.log(4.0))]
    assert [r["s"] for r in rows] == [0.0, None, None, None, None, 2.0]


def test_population_sd_and_adjusted_skew(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    r = df.agg(F.stddev_pop("x").alias("sd"), F.stddev_samp("x").alias("ss"), F.skewness("x").alias("g"),
               F.count("x").alias("n")).first()
    n = r["n"]
    assert r["sd"] == pytest.approx(6.618577, abs=1e-6)
    assert r["ss"] == pytest.approx(7.250287, abs=1e-6)
    assert r["g"] * (n * (n - 1)) ** 0.5 / (n - 2) == pytest.approx(2.043782, abs=1e-6)


def test_global_row_number_and_normal_quantile(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=500)
    df = spark.createDataFrame([(float(v),) for v in vals], "z double")
    ranked = global_row_number(df, "z", "i", n_partitions=4).orderBy("i").collect()
    assert [r["i"] for r in ranked] == list(range(1, 501))
    assert [r["z"] for r in ranked] == pytest.approx(sorted(vals))
    ps = [0.001, 0.02, 0.3, 0.5, 0.97, 0.9995]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select(normal_quantile(F.col("p"))).collect()
    assert [g[0] for g in got] == pytest.approx([statistics.NormalDist().inv_cdf(p) for p in ps], rel=1e-8)


def test_pair_histograms_match_brute_force(spark):
    from panelfit.operators.moments import pair_histograms
    rng = np.random.default_rng(11)
    n = 600
    a = rng.normal(size=n)
    b = np.where(rng.random(n) < 0.2, np.nan, rng.exponential(size=n))
    c = np.full(n, 3.0)
    rows = [(float(x), None if np.isnan(y) else float(y), float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_x"], r["col_y"], r["bin_x"], r["bin_y"]): r["n"] for r in pair_histograms(df, ["a", "b", "c"], 5).collect()}
    data = {"a": a, "b": b, "c": c}
    expect = {}
    for x, y in (("a", "b"), ("a", "c"), ("b", "c")):
        m = ~np.isnan(data[x]) & ~np.isnan(data[y])
        def bins(v):
            lo, hi = v.min(), v.max()
            return np.zeros(len(v), int) if hi == lo else np.minimum(np.floor((v - lo) / ((hi - lo) / 5)).astype(int), 4)
        for i, j in zip(bins(data[x][m]), bins(data[y][m])):
            expect[(x, y, int(i), int(j))] = expect.get((x, y, int(i), int(j)), 0) + 1
    assert got == expect


def _rank_distance(sorted_vals, value, target):
    lo = np.searchsorted(sorted_vals, value, "left")
    hi = np.searchsorted(sorted_vals, value, "right") - 1
    if lo > hi:
        return np.inf
    return 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


def test_approx_edges_and_medians_within_rank_bound(spark, sf001):
    from panelfit import presets as P
    from panelfit.plans import profile, tiers
    from panelfit.plans.panel import panel
    p = panel(spark, sf001)
    train = p.train.where(P.COARSE.complete()).select(*P.BAND_COLUMNS).toPandas()
    for r in tiers.approx_quantile_edges(spark, sf001).collect():
        vals = np.sort(train[r["column_name"]].astype(float).values)
        n = len(vals)
        assert _rank_distance(vals, r["edge"], (n - 1) * r["i"] / 10) <= 0.001 * n
    cur = p.current.select(*P.NUMERIC_COLUMNS).toPandas()
    for r in profile.approx_column_ranges(spark, sf001).collect():
        vals = np.sort(cur[r["column_name"]].dropna().astype(float).values)
        n = len(vals)
        assert _rank_distance(vals, r["median"], (n - 1) / 2) <= 0.001 * n
        assert r["min"] == vals[0] and r["max"] == vals[-1]


def test_approx_distinct_within_two_percent(spark, sf001):
    from panelfit.plans import profile
    from panelfit.plans.panel import panel
    rec = panel(spark, sf001).records
    got = profile.approx_distinct_entities(spark, sf001).first()
    exact = rec.agg(F.count_distinct("area_id").alias("a"), F.count_distinct("record_id").alias("r"),
                    F.count_distinct(F.when(F.col("Year").isNotNull(), F.struct("area_id", "Year"))).alias("ay"),
                    F.count(F.lit(1)).alias("n")).first()
    assert abs(got["n_areas"] - exact["a"]) <= 0.02 * exact["a"]
    assert abs(got["n_records"] - exact["r"]) <= 0.02 * exact["r"]
    assert abs(got["n_area_years"] - exact["ay"]) <= 0.02 * exact["ay"]
    assert got["n_rows"] == exact["n"]


def test_histogram_ranks_for_quartiles_only_to_choose_bins(spark, monkeypatch):
    from panelfit.plans import inference

    asked = []
    ranked = inference.exact_quantiles
    monkeypatch.setattr(inference, "exact_quantiles", lambda *a: asked.append(a[3]) or ranked(*a))
    x = np.random.default_rng(4).normal(size=3000).round(3)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    assert [r["n"] for r in inference.equal_width_histogram(df, "x", 40).orderBy("bin").collect()] == np.histogram(x, 40)[0].tolist()
    assert asked == []
    assert [r["n"] for r in inference.equal_width_histogram(df, "x").orderBy("bin").collect()] == np.histogram(x, "auto")[0].tolist()
    assert asked == [[0.25, 0.75]]
