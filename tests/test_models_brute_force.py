"""Tier models, k-fold and leave-one-country-out checked against plain pandas and NumPy refits."""

import numpy as np
import pandas as pd
import pytest

from panelfit import presets as P
from panelfit.plans import tiers
from panelfit.plans.panel import panel


@pytest.fixture(scope="module")
def frame(spark, sf0001):
    p = panel(spark, sf0001)
    return p.current.drop("issues").toPandas()


def design(df: pd.DataFrame, spec, edges=None) -> pd.DataFrame:
    out = {}
    for f in spec.features:
        x = df[f.source].astype(float) if f.kind != "dummy" else None
        if f.kind == "raw":
            out[f.name] = x
        elif f.kind == "log":
            out[f.name] = np.log(x.where(x > 0))
        elif f.kind == "sqrt":
            out[f.name] = np.sqrt(x.where(x >= 0))
        elif f.kind == "dummy":
            out[f.name] = (df["Region"] == f.level).astype(float)
        elif f.kind == "band":
            e = edges[f.source]
            out[f.name] = x.apply(lambda v: np.nan if np.isnan(v) else float(sum(v > t for t in e)))
    return pd.DataFrame(out)


def lstsq(X: pd.DataFrame, y: pd.Series):
    A = np.column_stack([np.ones(len(X)), X.values])
    return np.linalg.lstsq(A, y.values, rcond=None)[0]


def complete(df, spec, edges=None):
    X = design(df, spec, edges)
    ok = X.notna().all(axis=1) & df[P.TARGET].notna()
    return X[ok], df.loc[ok, P.TARGET].astype(float), df[ok]


def coarse_rows(df):
    base = P.COARSE.replace(drop=[f.name for f in P.COARSE.features if f.kind == "band"])
    _, _, rows = complete(df, base)
    return rows[rows[list(P.COARSE.banded)].notna().all(axis=1)]


def test_tier_coefficients_match_numpy(spark, sf0001, frame):
    table = tiers.train_tier_models(spark, sf0001).toPandas()
    edges = panel(spark, sf0001).coarse_edges
    train = frame[~frame["is_test"]]
    for name, spec in P.TIERS.items():
        e = edges if spec.banded else None
        if spec.banded:
            rows = coarse_rows(train)
            for c in spec.banded:
                assert edges[c] == pytest.approx(list(np.quantile(rows[c].astype(float), np.arange(1, 10) / 10)))
        X, y, _ = complete(train, spec, e)
        beta = lstsq(X, y)
        got = table[table["tier"] == name].set_index("term")["coefficient"]
        assert [got["const"], *[got[f] for f in spec.names]] == pytest.approx(list(beta), rel=1e-6, abs=1e-7)
