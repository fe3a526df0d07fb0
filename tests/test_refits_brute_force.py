"""Refits with relearned band edges, and forward validation, against plain NumPy refits."""

import numpy as np
import pytest
from panelfit.operators.quantiles import quantiles_without_groups
from tests.test_models_brute_force import complete, frame

__all__ = ["frame"]


def refit(fit_rows, own_rows, spec):
    """Errors of the least-norm fit on one set of rows over another."""
    edges = {c: list(np.quantile(fit_rows[c].astype(float), np.arange(1, 10) / 10)) for c in spec.banded}
    (xf, yf, _), (xo, yo, _) = (complete(rows, spec, edges) for rows in (fit_rows, own_rows))
    beta = np.linalg.pinv(np.column_stack([np.ones(len(xf)), xf.values])) @ yf.values
    return yo.values - np.column_stack([np.ones(len(xo)), xo.values]) @ beta


def test_quantiles_without_groups_match_numpy(spark):
    chance = np.random.default_rng(2)
    rows = [("c", "abcd"[int(g)], float(v)) for g, v in zip(chance.integers(0, 4, 300) ** 2 % 4, chance.integers(0, 40, 300))] + [("one", "a", 1.0)]
    found = quantiles_without_groups(spark.createDataFrame(rows, "column_name string, g string, value double"), "g", [0.0, 0.1, 0.5, 0.9, 1.0])
    for group in {g for c, g, _ in rows if c == "c"}:
        others = [v for c, g, v in rows if c == "c" and g != group]
        assert found["c", group] == pytest.approx(list(np.quantile(others, [0.0, 0.1, 0.5, 0.9, 1.0])))
    assert found["one", "a"] == []
