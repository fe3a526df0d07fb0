"""The change log, errors by country, screened uploads and drift of requests against plain pandas and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelfit import presets as P
from panelfit.operators.clustered import clustered_covariances
from panelfit.operators.distances import distribution_distances
from panelfit.operators.moments import block_moments
from panelfit.operators.ols import fit_ols
from panelfit.operators.revisions import figure_changes
from panelfit.plans import intake, requests, tiers
from panelfit.plans.panel import panel
from pyspark.sql import functions as F
from tests.test_models_brute_force import design, frame

__all__ = ["frame"]


def test_changes_follow_the_order_of_arrival(spark):
    at = [dt.datetime(2020, 1, 31, 23), dt.datetime(2020, 1, 31, 23), dt.datetime(2020, 2, 1), dt.datetime(2020, 5, 1)]
    # Made-up records: a tie in time, a repeat, a month without records, and a key with a single record.
    rows = [(1, at[0], 10, 1.0, None), (1, at[1], 11, 2.0, None), (1, at[1], 11, 2.0, None), (1, at[2], 5, 2.0, 7.0), (1, at[3], 4, None, 7.0), (2, at[0], 12, 3.0, 3.0)]
    records = spark.createDataFrame(rows, "k long, received timestamp, id long, a double, b double")
    got = figure_changes(records, ["k"], "received", "id", {"a": F.col("a"), "b": F.col("b")}).collect()
    assert sorted((r["id"], r["old_id"], r["column_name"], r["old_value"], r["new_value"]) for r in got) == [
        (4, 5, "a", 2.0, None), (5, 11, "b", None, 7.0), (11, 10, "a", 1.0, 2.0)]


def test_changes_lead_from_the_first_record_to_the_current_row(spark, sf0001):
    log = intake.panel_changes(spark, sf0001).toPandas().sort_values(["received_at", "record_id"])
    last = log.drop_duplicates(["area_id", "Year", "column_name"], keep="last")
    current = panel(spark, sf0001).current.toPandas().set_index(["area_id", "Year"])
    assert len(last)
    for r in last.itertuples():
        assert current.loc[(r.area_id, r.Year), r.column_name] == pytest.approx(r.new_value, nan_ok=True)


def test_six_rows_in_three_groups(spark):
    rows = spark.createDataFrame([("A", 1.0, 2.0), ("A", 2.0, 4.0), ("B", 3.0, 5.0), ("B", 4.0, 4.0), ("C", 5.0, 5.0), ("C", 6.0, 7.0)], "g string, x double, y double")
    columns = {"x": F.col("x"), "y": F.col("y")}
    fit = fit_ols(block_moments(rows, {"m": (columns, None)}, {})["m"], ["x"], "y")
    groups, covariance = clustered_covariances(rows, "g", {"m": (fit, columns, F.col("y"))})["m"]
    assert groups == 3 and np.sqrt(np.diag(covariance)) == pytest.approx([0.298363, 0.084879], abs=1e-6)
    assert clustered_covariances(rows.withColumn("g", F.lit(None).cast("string")), "g", {"m": (fit, columns, F.col("y"))})["m"] == (1, None)


def test_errors_by_country_match_a_plain_sandwich(spark, sf0001, frame):
    got = tiers.clustered_errors(spark, sf0001).toPandas()
    trained = panel(spark, sf0001).trained
    for name, t in trained.items():
        train = frame[~frame["is_test"]]
        x = design(train, t.spec, t.edges)
        known = x.notna().all(axis=1) & train[P.TARGET].notna()
        x, y, country = np.column_stack([np.ones(known.sum()), x[known]]), train[P.TARGET][known].to_numpy(float), train["Country"][known].fillna("")
        scale = np.sqrt((x**2).sum(0))
        solve = np.linalg.pinv(x / scale, rcond=1e-13) / scale[:, None]
        inverse = solve @ solve.T
        e = y - x @ (inverse @ (x.T @ y))
        u = pd.DataFrame(x * e[:, None]).groupby(country.to_numpy()).sum().to_numpy()
        n, k, g = *x.shape, len(u)
        want = np.sqrt(np.diag(g / (g - 1) * (n - 1) / (n - k) * inverse @ u.T @ u @ inverse))
        own = got[got["tier"] == name]
        assert (own["n_groups"] == g).all() and own["clustered_error"].to_numpy() == pytest.approx(want, rel=1e-4)
        assert own["p_value"].between(0, 1).all()


def test_distances_match_all_values_of_x(spark):
    chance = np.random.default_rng(4)
    groups = {("a", 1): [1.0, 2.0, 9.0], ("a", 2): list(chance.integers(-3, 9, 40) / 2.0), ("b", 1): [5.0], ("c", 1): [1.0]}
    known = {"a": [1.0, 2.0, 3.0, 4.0], "b": [5.0, 5.0]}
    values = spark.createDataFrame([(c, g, float(v)) for (c, g), own in groups.items() for v in own], "column_name string, g int, value double")
    reference = spark.createDataFrame([(c, v) for c, own in known.items() for v in own], "column_name string, value double")
    got = {(r["column_name"], r["g"]): tuple(r)[2:] for r in distribution_distances(values, reference, "g").collect()}
    assert got["a", 1] == (3, pytest.approx(1 / 3), pytest.approx(1 / 3)) and got["c", 1] == (1, None, None)
    for (c, g), own in groups.items():
        if c in known:
            own, other = np.array(own), np.array(known[c])
            far = max(abs((own <= x).mean() - (other <= x).mean()) for x in [*own, *other])
            assert got[c, g] == (len(own), pytest.approx(far), pytest.approx(((own < other.min()) | (own > other.max())).mean()))


def test_drift_counts_every_valid_figure(spark, sf0001):
    got = requests.request_drift(spark, sf0001).toPandas()
    valid = requests.validate_requests(spark, sf0001).where("valid").toPandas()
    assert len(got) and not got.duplicated(["month", "column_name"]).any() and got["distance"].between(0, 1).all()
    for c, own in got.groupby("column_name"):
        assert own["n_requests"].sum() == valid[c].notna().sum()
