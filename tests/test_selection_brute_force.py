"""Stepwise search and VIF pruning replayed with plain NumPy refits on the candidate rows."""

import numpy as np
import pytest

from panelfit import presets as P
from panelfit.functions import distributions as dist
from panelfit.plans import selection
from panelfit.plans.panel import panel
from tests.test_models_brute_force import complete


@pytest.fixture(scope="module")
def candidates(spark, sf0001):
    df = panel(spark, sf0001).current.drop("issues").toPandas()
    X, y, _ = complete(df[~df["is_test"]], P.CANDIDATES)
    return X, y.values


def _t_p(X, y, cols, name):
    A = np.column_stack([np.ones(len(X))] + [X[c].values for c in cols])
    beta, *_ = np.linalg.lstsq(A, y, rcond=None)
    if np.linalg.matrix_rank(A) < A.shape[1]:
        return None
    e = y - A @ beta
    df = len(y) - A.shape[1]
    cov = (e @ e / df) * np.linalg.inv(A.T @ A)
    j = 1 + cols.index(name)
    t = beta[j] / np.sqrt(cov[j, j])
    return t, dist.t_sf_two_sided(t, df)


def test_stepwise_trace(spark, sf0001, candidates):
    X, y = candidates
    names = P.CANDIDATES.names
    selected, trace, seen = [], [], {frozenset()}
    while True:
        changed = False
        best = None
        for c in names:
            if c in selected:
                continue
            r = _t_p(X, y, selected + [c], c)
            if r is None:
                continue
            if best is None or (-abs(r[0]), c) < best[0]:
                best = ((-abs(r[0]), c), c, r[1])
        if best and best[2] < 0.01:
            selected.append(best[1])
            trace.append(("add", best[1]))
            changed = True
        if selected:
            worst = min(((abs(_t_p(X, y, selected, c)[0]), c) for c in selected))
            pv = _t_p(X, y, selected, worst[1])[1]
            if pv > 0.05:
                selected.remove(worst[1])
                trace.append(("drop", worst[1]))
                changed = True
        if not changed or frozenset(selected) in seen:
            break
        seen.add(frozenset(selected))
    got = [(r["action"], r["feature"]) for r in selection.stepwise_select(spark, sf0001).orderBy("step").collect()]
    assert got == trace


def test_vif_prune_rounds(spark, sf0001, candidates):
    X, _ = candidates
    current = list(P.CANDIDATES.names)
    dropped = []
    while True:
        Z = X[current].values - X[current].values.mean(axis=0)
        vifs = []
        for j in range(len(current)):
            others = np.delete(Z, j, axis=1)
            A = np.column_stack([np.ones(len(Z)), others])
            r = Z[:, j] - A @ np.linalg.lstsq(A, Z[:, j], rcond=None)[0]
            vifs.append(np.inf if r @ r <= 1e-12 * (Z[:, j] @ Z[:, j]) else (Z[:, j] @ Z[:, j]) / (r @ r))
        top = max(range(len(current)), key=lambda j: (vifs[j], -j))
        if vifs[top] <= 10:
            break
        dropped.append(current.pop(top))
    got = selection.vif_prune(spark, sf0001).toPandas()
    order = got.dropna(subset=["drop_round"]).sort_values("drop_round")["feature"].tolist()
    assert order == dropped
    assert set(got[got["kept"]]["feature"]) == set(current)
