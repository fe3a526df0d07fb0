"""Least squares from moments against known answers and brute-force NumPy fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.functions import distributions as dist
from panelfit.operators.features import Feature, TierSpec
from panelfit.operators.moments import block_moments, from_vector, grouped_moments, moments
from panelfit.operators.ols import fit_ols, vif_from_moments

SIX = [("A", 1.0, 2.0), ("A", 2.0, 4.0), ("B", 3.0, 5.0), ("B", 4.0, 4.0), ("C", 5.0, 5.0), ("C", 6.0, 7.0)]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "g string, x double, y double")


def _m(df, cols):
    return moments(df, {c: F.col(c) for c in cols})


def test_six_row_fit(six):
    fit = fit_ols(_m(six, ["x", "y"]), ["x"], "y")
    tab = fit.coefficient_table()
    assert fit.const == pytest.approx(1.8, abs=1e-6)
    assert fit.coef[0] == pytest.approx(0.771429, abs=1e-6)
    assert [r["std_error"] for r in tab] == pytest.approx([0.817662, 0.209956], abs=1e-6)
    assert [r["t_value"] for r in tab] == pytest.approx([2.201398, 3.674235], abs=1e-6)
    assert [r["p_value"] for r in tab] == pytest.approx([0.092508, 0.021312], abs=1e-6)
    assert fit.ssr == pytest.approx(3.085714, abs=1e-6)
    assert fit.train_rmse == pytest.approx(0.717137, abs=1e-6)
    assert fit.r2 == pytest.approx(0.771429, abs=1e-6)
    q = dist.t_ppf(0.975, fit.df_resid)
    assert q == pytest.approx(2.776445, abs=1e-6)
    x = np.array([7.0])
    assert fit.predict(x) == pytest.approx(7.2, abs=1e-6)
    assert q * math.sqrt(fit.s2 * (1 + fit.leverage(x))) == pytest.approx(3.331734, abs=1e-6)


def test_six_row_prediction_columns(six):
    fit = fit_ols(_m(six, ["x", "y"]), ["x"], "y")
    cols = {"x": F.col("x")}
    row = six.select((F.col("y") - fit.predict_expr(cols)).alias("e"), fit.leverage_expr(cols).alias("h")).agg(
        F.avg(F.abs("e")).alias("mae"), F.sum("h").alias("trace")).first()
    assert row["mae"] == pytest.approx(0.704762, abs=1e-6)
    assert row["trace"] == pytest.approx(2.0, abs=1e-9)


def test_six_row_no_intercept(six):
    fit = fit_ols(_m(six, ["x", "y"]), ["x"], "y", intercept=False)
    assert fit.coef[0] == pytest.approx(1.186813, abs=1e-6)


def _random_frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3)) * [1.0, 50.0, 0.01] + [2000.0, 10.0, 0.0]
    y = 1.5 + X @ [0.3, -0.02, 40.0] + rng.normal(size=n)
    flag = (rng.random(n) < 0.4).astype(float)
    rows = [(float(a), float(b), float(c), float(f), float(1 - f), float(t), int(i % 7))
            for i, (a, b, c, f, t) in enumerate(zip(X[:, 0], X[:, 1], X[:, 2], flag, y))]
    df = spark.createDataFrame(rows, "a double, b double, c double, f double, nf double, y double, grp int")
    return df, X, y, flag


def test_matches_numpy_lstsq(spark):
    df, X, y, _ = _random_frame(spark)
    fit = fit_ols(_m(df, ["a", "b", "c", "y"]), ["a", "b", "c"], "y")
    A = np.column_stack([np.ones(len(y)), X])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert fit.params() == pytest.approx(beta, rel=1e-8, abs=1e-8)
    resid = y - A @ beta
    s2 = resid @ resid / (len(y) - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(A.T @ A)))
    assert np.sqrt(np.diag(fit.cov_params())) == pytest.approx(se, rel=1e-6)


def test_rank_deficient_minimum_norm(spark):
    df, X, y, flag = _random_frame(spark)
    fit = fit_ols(_m(df, ["a", "f", "nf", "y"]), ["a", "f", "nf"], "y")
    A = np.column_stack([np.ones(len(y)), X[:, 0], flag, 1 - flag])
    beta = np.linalg.pinv(A) @ y
    assert fit.rank == 3
    assert fit.params() == pytest.approx(beta, rel=1e-6, abs=1e-6)
    reduced = fit_ols(_m(df, ["a", "f", "y"]), ["a", "f"], "y")
    assert fit.ssr == pytest.approx(reduced.ssr, rel=1e-9)


def test_group_removal_equals_refit(spark):
    df, X, y, _ = _random_frame(spark)
    exprs = {c: F.col(c) for c in ["a", "b", "c", "y"]}
    shift = {"a": 2000.0, "b": 10.0}
    total = moments(df, exprs, shift)
    for r in grouped_moments(df, ["grp"], exprs, shift).collect():
        g = from_vector(r["v"], ["a", "b", "c", "y"], [2000.0, 10.0, 0.0, 0.0])
        rest = total.remove(g)
        direct = moments(df.where(F.col("grp") != r["grp"]), exprs, shift)
        assert rest.n == direct.n
        assert rest.mean == pytest.approx(direct.mean, rel=1e-10)
        assert rest.S == pytest.approx(direct.S, rel=1e-7, abs=1e-6)


def test_vif_centred_and_uncentred(spark):
    df, X, _, _ = _random_frame(spark)
    m = _m(df, ["a", "b", "c"])
    v = vif_from_moments(m, ["a", "b", "c"], centred=True)
    Z = X - X.mean(axis=0)
    for j in range(3):
        o = [k for k in range(3) if k != j]
        A = np.column_stack([np.ones(len(Z)), Z[:, o]])
        r = Z[:, j] - A @ np.linalg.lstsq(A, Z[:, j], rcond=None)[0]
        assert v[j] == pytest.approx((Z[:, j] @ Z[:, j]) / (r @ r), rel=1e-6)
    u = vif_from_moments(m, ["a", "b", "c"], centred=False)
    G = X.T @ X
    assert u == pytest.approx(list(np.diag(np.linalg.inv(G)) * np.diag(G)), rel=1e-6)


def test_distribution_tails():
    assert dist.t_sf_two_sided(2.201398, 4) == pytest.approx(0.092508, abs=1e-6)
    assert dist.chi2_sf(5.991465, 2) == pytest.approx(0.05, abs=1e-6)
    assert dist.chi2_sf(18.307038, 10) == pytest.approx(0.05, abs=1e-6)
    assert dist.f_sf(3.708265, 3, 10) == pytest.approx(0.05, abs=1e-6)
    assert dist.t_ppf(0.975, 30) == pytest.approx(2.042272, abs=1e-6)


def test_colocated_group_moments_equal_partial_sums(spark):
    from panelfit.operators.moments import colocated_group_moments
    df, _, _, _ = _random_frame(spark)
    exprs = {c: F.col(c) for c in ["a", "b", "y"]}
    shift = {"a": 2000.0}
    a = {r["grp"]: r["v"] for r in grouped_moments(df, ["grp"], exprs, shift).collect()}
    b = {r["grp"]: r["v"] for r in colocated_group_moments(df, ["grp"], exprs, shift, n_partitions=3).collect()}
    assert a.keys() == b.keys()
    for g in a:
        assert b[g] == pytest.approx(a[g], rel=1e-9)


def test_designs_with_a_common_column_have_their_own_rows_and_shifts(spark):
    rows = spark.createDataFrame([(1.0, 2.0, True), (4.0, None, True), (5.0, 6.0, None), (7.0, 9.0, False)], "a double, b double, ok boolean")
    a, b = F.col("a"), F.col("b")
    plans = []

    class Watched:
        """The rows, noting how many columns are asked of them."""

        def select(self, *columns):
            plans.append(len(columns))
            return rows.select(*columns)

    found = block_moments(Watched(), {"both": ({"a": a, "b": b}, None), "one": ({"a": a}, F.col("ok"))}, {"both": {"a": 3.0}, "one": {"a": 1.0}})
    assert plans == [3]  # a once, b and the condition
    assert (found["both"].n, list(found["both"].mean)) == (3, pytest.approx([13 / 3, 17 / 3]))
    assert (found["one"].n, found["one"].mean[0], found["one"].S[0, 0]) == (2, pytest.approx(2.5), pytest.approx(4.5))


def test_training_asks_for_plain_figures_only_and_leaves_out_incomplete_rows(spark):
    from panelfit.plans.panel import fit_specs
    nan, inf = float("nan"), float("inf")
    values = [1.0, 2.0, 2.5, 4.0, 0.0, -1.0, nan, inf, None, 9.0, 3.0, 7.5]
    table = [(v, "abc"[i % 3] if i != 3 else None, float(i * i % 7)) for i, v in enumerate(values)] + [(5.0, "a", None), (5.0, "b", nan)]
    rows = spark.createDataFrame(table, "v double, g string, y double")
    kinds = {"raw": None, "log": None, "sqrt": None, "band": None, "dummy": "b"}
    specs = {kind: (TierSpec(kind, "y", (Feature("x", kind, "g" if kind == "dummy" else "v", level),)), {"v": [1.0, 2.5, 5.0]})
             for kind, level in kinds.items()}
    asked = []

    class Watched:
        """The rows, noting how many columns are asked of them."""

        def select(self, *columns):
            asked.append(len(columns))
            return rows.select(*columns)

    found = fit_specs(Watched(), specs, {"v": 3.0, "y": 2.0})
    assert asked == [3]  # each of v, g and y once, whatever the designs make of them
    for kind, (spec, edges) in specs.items():
        m = found[kind][1]
        want = np.array([tuple(r) for r in rows.where(spec.complete()).select(spec.design(edges)["x"], "y").collect()], float)
        assert (m.n, list(m.mean)) == (len(want), pytest.approx(list(want.mean(0))))
        assert m.S == pytest.approx(np.cov(want.T, bias=True) * len(want))
