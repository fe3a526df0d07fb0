"""Request scores recomputed row by row with NumPy from the trained models."""

import math

import numpy as np
import pytest

from panelfit import presets as P
from panelfit.functions import distributions as dist
from panelfit.plans import requests, tiers
from panelfit.plans.panel import panel


def _design_row(spec, r, edges, medians):
    x = []
    for f in spec.features:
        if f.kind == "dummy":
            x.append(1.0 if r["Region"] == f.level else 0.0)
            continue
        if f.kind == "band":
            v = medians[f.source][r[f"{f.source}_band"] - 1]
            x.append(float(sum(v > e for e in edges[f.source])))
            continue
        v = float(r[f.source])
        x.append(math.log(v) if f.kind == "log" else math.sqrt(v) if f.kind == "sqrt" else v)
    return np.array(x)


def test_scores_match_numpy(spark, sf0001):
    p = panel(spark, sf0001)
    trained = p.trained
    medians = requests.band_median_map(spark, sf0001)
    valid = {r["request_id"]: r for r in requests.validate_requests(spark, sf0001).where("valid").collect()}
    scored = requests.score_requests(spark, sf0001).collect()
    assert scored
    for s in scored:
        r = valid[s["request_id"]]
        t = trained[s["tier"]]
        x = _design_row(t.spec, r, t.edges, medians)
        assert s["estimate"] == pytest.approx(t.fit.predict(x), rel=1e-9)
        q = dist.t_ppf(0.975, t.fit.df_resid)
        assert s["half_width"] == pytest.approx(q * math.sqrt(t.fit.s2 * (1 + t.fit.leverage(x))), rel=1e-9)
        assert s["tier_rmse"] == pytest.approx(t.test_rmse)


def test_band_choices_decode_to_medians_inside_their_band(spark, sf0001):
    edges = panel(spark, sf0001).coarse_edges
    for r in requests.decode_bands(spark, sf0001).where("NOT empty_band").collect():
        e = [-math.inf, *edges[r["column_name"]], math.inf]
        assert e[r["band"]] < r["value"] <= e[r["band"] + 1]
        assert r["band"] == r["choice"] - 1


def test_fill_and_clamp_stays_in_range(spark, sf0001):
    from panelfit.plans.profile import column_ranges
    ranges = {r["column_name"]: r for r in column_ranges(spark, sf0001).collect()}
    rows = requests.fill_and_clamp(spark, sf0001).collect()
    assert rows
    for r in rows:
        lo, hi = ranges[r["column_name"]]["min"], ranges[r["column_name"]]["max"]
        assert lo <= r["value"] <= hi
        if r["filled"] and not r["clamped"]:
            assert r["value"] == pytest.approx(ranges[r["column_name"]]["median"])
    assert {r["column_name"] for r in rows} <= set(P.REQUEST_NUMBERS)


def test_tier_rows_are_made_by_compiled_expressions(spark, sf0001):
    for job in (tiers.predict_rows, tiers.tier_design):
        # An array filtered by a lambda keeps the whole projection from being compiled.
        assert "lambda" not in job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
