"""Whole-model statistics and residual diagnostics checked against NumPy on the full tier."""

import math

import numpy as np
import pandas as pd
import pytest

from panelfit import presets as P
from panelfit.plans import inference, selection
from panelfit.plans.panel import panel
from tests.test_models_brute_force import complete


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    df = panel(spark, sf0001).current.drop("issues").toPandas()
    train = df[~df["is_test"]]
    X, y, rows = complete(train, P.FULL)
    A = np.column_stack([np.ones(len(X)), X.values])
    beta = np.linalg.lstsq(A, y.values, rcond=None)[0]
    e = y.values - A @ beta
    return A, y.values, e, rows, df


def test_fit_summary(spark, sf0001, fitted):
    A, y, e, _, _ = fitted
    n, k = A.shape
    ssr = e @ e
    r2 = 1 - ssr / np.sum((y - y.mean()) ** 2)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
    s = np.linalg.svd(A, compute_uv=False)
    got = inference.fit_summary(spark, sf0001).first()
    assert got["n_obs"] == n and got["df_resid"] == n - k
    assert got["r2"] == pytest.approx(r2, rel=1e-9)
    assert got["log_likelihood"] == pytest.approx(llf, rel=1e-9)
    assert got["bic"] == pytest.approx(-2 * llf + math.log(n) * k, rel=1e-9)
    assert got["train_rmse"] == pytest.approx(math.sqrt(ssr / n), rel=1e-9)
    assert got["condition_number"] == pytest.approx(s.max() / s.min(), rel=1e-3)


def test_residual_tests(spark, sf0001, fitted):
    _, _, e, rows, _ = fitted
    m2 = np.mean((e - e.mean()) ** 2)
    skew = np.mean((e - e.mean()) ** 3) / m2 ** 1.5
    kurt = np.mean((e - e.mean()) ** 4) / m2 ** 2
    frame = pd.DataFrame({"area": rows["area_id"].values, "year": rows["Year"].values, "e": e})
    frame = frame.sort_values(["area", "year"])
    d = frame.groupby("area")["e"].diff().dropna()
    got = inference.residual_tests(spark, sf0001).first()
    assert got["skew"] == pytest.approx(skew, rel=1e-8)
    assert got["kurtosis"] == pytest.approx(kurt, rel=1e-8)
    assert got["jarque_bera"] == pytest.approx(len(e) / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4), rel=1e-8)
    assert got["durbin_watson"] == pytest.approx(np.sum(d ** 2) / np.sum(e ** 2), rel=1e-8)


def test_prediction_interval_and_spread(spark, sf0001, fitted):
    A, y, e, rows, df = fitted
    n, k = A.shape
    s2 = e @ e / (n - k)
    inv = np.linalg.inv(A.T @ A)
    test = df[df["is_test"]]
    Xt, _, trows = complete(test, P.FULL)
    B = np.column_stack([np.ones(len(Xt)), Xt.values])
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    h = np.einsum("ij,jk,ik->i", B, inv, B)
    got = inference.prediction_interval(spark, sf0001).toPandas().set_index(["area_id", "Year"])
    keys = list(zip(trows["area_id"], trows["Year"]))
    g = got.loc[keys]
    assert g["mean"].values == pytest.approx(B @ beta, rel=1e-9)
    widths = (g["obs_ci_upper"] - g["obs_ci_lower"]).values / 2
    ratio = widths / np.sqrt(s2 * (1 + h))
    assert np.allclose(ratio, ratio[0], rtol=1e-8)
    aux = np.linalg.lstsq(A, e ** 2, rcond=None)[0]
    r = e ** 2 - A @ aux
    r2 = 1 - (r @ r) / np.sum((e ** 2 - np.mean(e ** 2)) ** 2)
    assert inference.spread_test(spark, sf0001).first()["lm"] == pytest.approx(n * r2, rel=1e-6)


def test_ridge_leave_one_out_matches_refits(spark, sf0001):
    df = panel(spark, sf0001).current.drop("issues").toPandas()
    train = df[~df["is_test"]]
    X, y, _ = complete(train, P.MINIMAL)
    got = selection.ridge_cv(spark, sf0001).toPandas()
    alpha = got["alpha"].iloc[0]
    Xv, yv = X.values, y.values

    def ridge(Xa, ya, a):
        mu, my = Xa.mean(axis=0), ya.mean()
        Z = Xa - mu
        b = np.linalg.solve(Z.T @ Z + a * np.eye(Z.shape[1]), Z.T @ (ya - my))
        return b, my - mu @ b

    errs = []
    for i in range(0, len(yv), max(1, len(yv) // 40)):
        keep = np.ones(len(yv), bool)
        keep[i] = False
        b, c = ridge(Xv[keep], yv[keep], alpha)
        errs.append((i, yv[i] - c - Xv[i] @ b))
    b, c = ridge(Xv, yv, alpha)
    coef = got.set_index("term")["coefficient"]
    assert coef["const"] == pytest.approx(c, rel=1e-6)
    assert [coef[f] for f in P.MINIMAL.names] == pytest.approx(list(b), rel=1e-6, abs=1e-9)
    # The exact leave-one-out residual is e / (1 - h) for every row.
    Z = np.column_stack([np.ones(len(Xv)), Xv])
    pen = np.diag([0.0] + [alpha] * Xv.shape[1])
    mu = Xv.mean(axis=0)
    Zc = np.column_stack([np.ones(len(Xv)), Xv - mu])
    H = Zc @ np.linalg.inv(Zc.T @ Zc + pen) @ Zc.T
    full_e = yv - c - Xv @ b
    for i, e_loo in errs:
        assert full_e[i] / (1 - H[i, i]) == pytest.approx(e_loo, rel=1e-6, abs=1e-8)
    assert Z.shape[0] == len(yv)


def test_lasso_fit_satisfies_optimality(spark, sf0001):
    df = panel(spark, sf0001).current.drop("issues").toPandas()
    X, y, _ = complete(df[~df["is_test"]], P.MINIMAL)
    got = selection.lasso_cv(spark, sf0001).toPandas().set_index("term")
    a = got["alpha"].iloc[0]
    b = np.array([got.loc[f, "coefficient"] for f in P.MINIMAL.names])
    c = got.loc["const", "coefficient"]
    Xv, yv = X.values, y.values
    r = yv - c - Xv @ b
    grad = Xv.T @ r / len(yv)
    assert abs(r.mean()) <= 1e-6 * max(1.0, abs(yv.mean()))
    scale = np.abs(Xv).max(axis=0)
    for j in range(len(b)):
        if b[j] != 0:
            assert grad[j] == pytest.approx(a * np.sign(b[j]), rel=1e-4, abs=1e-6 * a)
        else:
            assert abs(grad[j]) <= a * (1 + 1e-4) + 1e-9 * scale[j]
