"""Rolled-up panels, drift, estimates and the selection workflow against pandas and NumPy."""

import numpy as np
import pytest

from panelfit import presets as P
from panelfit.plans import inference, intake, requests, selection, tiers
from tests.test_models_brute_force import complete, frame, lstsq

__all__ = ["frame"]


def test_country_panel_weighs_by_population(spark, sf0001, frame):
    got = intake.country_panel(spark, sf0001).toPandas().set_index(["Country", "Year"])
    known = frame[frame["Country"].notna()]
    groups = known.groupby(["Country", "Year"])
    assert got["n_areas"].sum() == len(known) and len(got) == groups.ngroups
    for key, rows in list(groups)[::25]:
        assert got.loc[key, "Population_mln"] == pytest.approx(rows["Population_mln"].sum(min_count=1), nan_ok=True)
        for c in ("Life_expectancy", "Schooling", "BMI"):
            both = rows[rows[c].notna() & rows["Population_mln"].notna()].astype({c: float})
            want = np.average(both[c], weights=both["Population_mln"]) if len(both) else np.nan
            assert got.loc[key, c] == pytest.approx(want, nan_ok=True)


def test_residual_autocorrelation_pairs_years_of_an_area(spark, sf0001):
    res = inference.residuals(spark, sf0001).toPandas()
    pairs = res.merge(res, on="area_id")
    pairs["lag"] = pairs["Year_y"] - pairs["Year_x"]
    pairs = pairs[pairs["lag"] > 0]
    want = (pairs["resid_x"] * pairs["resid_y"]).groupby(pairs["lag"]).agg(["size", "mean"])
    got = inference.residual_acf(spark, sf0001).toPandas().set_index("lag").sort_index()
    assert list(got["n_pairs"]) == list(want["size"])
    assert got["acf"].values == pytest.approx((want["mean"] / (res["resid"] ** 2).mean()).values)


def test_drift_adds_up_to_the_test_error(spark, sf0001):
    drift = tiers.tier_drift(spark, sf0001).toPandas()
    for r in tiers.regression_metrics(spark, sf0001).collect():
        own = drift[drift["tier"] == r["tier"]]
        assert own["n_test"].sum() == r["n"] and len(own) == own["month"].nunique()
        assert (own["n_test"] * own["rmse"] ** 2).sum() / r["n"] == pytest.approx(r["rmse"] ** 2)


def test_missing_targets_get_the_best_tier_that_fits(spark, sf0001, frame):
    predicted = {(r["area_id"], r["Year"], r["tier"]): r["predicted"] for r in tiers.predict_rows(spark, sf0001).collect()}
    got = tiers.estimate_missing(spark, sf0001).collect()
    assert len(got) == frame[P.TARGET].isna().sum() > 0
    for r in got:
        fitting = [t for t in ("full", "coarse", "minimal") if (r["area_id"], r["Year"], t) in predicted]
        assert r["tier"] == (fitting[0] if fitting else None)
        assert not fitting or (r["estimate"] == pytest.approx(predicted[r["area_id"], r["Year"], r["tier"]]) and r["half_width"] > 0)


def test_selection_workflow_errors_match_refits(spark, sf0001, frame):
    got = selection.selection_workflow(spark, sf0001).orderBy("stage").collect()
    assert [r["set_name"] for r in got] == ["all", "stepwise", "manual_drops", "stepwise_vif", "regions_back"]
    assert set(got[3]["features"]) <= set(got[1]["features"]) and set(selection.REGIONS_BACK) <= set(got[4]["features"])
    (x, y, _), (xt, yt, _) = (complete(frame[frame["is_test"] == side], P.CANDIDATES) for side in (False, True))
    for r in got:
        beta = lstsq(x[r["features"]], y)
        e, et = (b.values - np.column_stack([np.ones(len(a)), a[r["features"]].values]) @ beta for a, b in ((x, y), (xt, yt)))
        assert r["n_features"] == len(r["features"])
        assert (r["train_rmse"], r["test_rmse"], r["test_r2"]) == pytest.approx(
            (np.sqrt(np.mean(e**2)), np.sqrt(np.mean(et**2)), 1 - et @ et / np.sum((yt - yt.mean()) ** 2)), rel=1e-6)


def test_metrics_match_numpy(spark, sf0001):
    for r in tiers.regression_metrics(spark, sf0001).collect():
        rows = {"minimal": tiers.tier_minimal, "coarse": tiers.tier_coarse, "full": tiers.tier_full}[r["tier"]](spark, sf0001).where("is_test").toPandas()
        e = rows["actual"] - rows["predicted"]
        assert (r["n"], r["rmse"], r["mae"]) == pytest.approx((len(e), np.sqrt((e**2).mean()), e.abs().mean()))
        assert r["r2"] == pytest.approx(1 - (e**2).sum() / ((rows["actual"] - rows["actual"].mean()) ** 2).sum())


def test_jobs_leave_their_tables(spark, sf0001):
    models = tiers.write_model_tables(spark, sf0001)
    assert spark.read.parquet(f"{models}/models").count() == 13 + 15 + 16 + 3
    assert spark.read.parquet(f"{models}/band_edges").count() == 27 and spark.read.parquet(f"{models}/row_counts").count() == 3
    panel = intake.write_current_panel(spark, sf0001)
    assert spark.read.parquet(f"{panel}/current").count() == intake.holdout_split(spark, sf0001).count()
    assert spark.read.parquet(f"{panel}/quarantine").columns == ["record_id", "area_id", "reason"]
    scores = requests.write_scored_requests(spark, sf0001)
    n = requests.scored_in(spark, scores).count() + requests.rejected_in(spark, scores).count()
    assert n == requests.validate_requests(spark, sf0001).count()
