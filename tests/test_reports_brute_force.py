"""Reports, designs and comparisons of designs, recomputed with pandas and NumPy from the current panel."""

import numpy as np
import pytest

from panelfit import presets as P
from panelfit.plans import inference, selection, tiers
from panelfit.plans.selection import RECIPE_INPUTS
from tests.test_models_brute_force import coarse_rows, complete, design, frame, lstsq

__all__ = ["frame"]


def ones(x):
    return np.column_stack([np.ones(len(x)), x.values])


def rmse(e):
    return np.sqrt(np.mean(np.asarray(e) ** 2))


@pytest.fixture(scope="module")
def fits(frame):
    """Per tier: edges, coefficients and its complete rows with their predictions."""
    out = {}
    for name, spec in P.TIERS.items():
        rows = coarse_rows(frame) if spec.banded else complete(frame, spec)[2]
        rows = rows[rows[P.TARGET].notna()]
        train = rows[~rows["is_test"]]
        edges = {c: list(np.quantile(train[c].astype(float), np.arange(1, 10) / 10)) for c in spec.banded}
        beta = lstsq(design(train, spec, edges), train[P.TARGET])
        out[name] = edges, beta, rows.assign(predicted=ones(design(rows, spec, edges)) @ beta).set_index(["area_id", "Year"], drop=False)
    return out


def test_designs_hold_what_the_models_see(spark, sf0001, frame, fits):
    got = tiers.tier_design(spark, sf0001).toPandas()
    for name, spec in P.TIERS.items():
        own = got[got["tier"] == name].pivot(index=["area_id", "Year"], columns="position", values="value").sort_index()
        want = design(frame.set_index(["area_id", "Year"], drop=False), spec, fits[name][0]).dropna().sort_index()
        assert own.index.equals(want.index) and np.allclose(own.values, want[spec.names].values)


def test_band_labels_show_the_edges(spark, sf0001, fits):
    edges = fits["coarse"][0]
    got = {(r["column_name"], r["choice"]): tuple(r)[2:] for r in tiers.band_labels(spark, sf0001).collect()}
    assert len(got) == 30
    for c in P.BAND_COLUMNS:
        text = [f"{e:,.2f}" if edges[c][-1] < 10 else f"{e:,.0f}" for e in edges[c]]
        assert got[c, 1] == (f"Lowest 10th (under {text[0]})", None, pytest.approx(edges[c][0]))
        assert got[c, 4] == (f"{text[2]} to {text[3]}", pytest.approx(edges[c][2]), pytest.approx(edges[c][3]))
        assert got[c, 10] == (f"Highest 10th (over {text[8]})", pytest.approx(edges[c][8]), None)


def test_predictions_stand_beside_the_actual_values(spark, sf0001, fits):
    tests = {name: rows[rows["is_test"]] for name, (_, _, rows) in fits.items()}
    got = tiers.align_predictions(spark, sf0001).toPandas().set_index(["area_id", "Year"])
    assert set(got.index) == set().union(*(t.index for t in tests.values()))
    for name, rows in tests.items():
        own = got[f"pred_{name}"].dropna()
        assert set(own.index) == set(rows.index) and np.allclose(own, rows["predicted"].loc[own.index])
    parity = tiers.parity_table(spark, sf0001).toPandas().set_index(["area_id", "Year"])
    assert len(parity) == len(tests["full"])
    assert np.allclose(parity[["actual", "predicted"]], tests["full"].loc[parity.index, [P.TARGET, "predicted"]].astype(float))


def test_example_report_rounds_and_marks_the_worst(spark, sf0001, fits):
    full, minimal = (fits[t][2].query("is_test and Year == 2010") for t in ("full", "minimal"))
    areas = sorted({a for a, _ in full.index} & {a for a, _ in minimal.index})[:3]
    got = tiers.example_report(spark, sf0001, 2010).collect()
    assert sorted(r["area_id"] for r in got) == areas and [r["actual"] for r in got] == sorted((r["actual"] for r in got), reverse=True)
    for r in got:
        key = (r["area_id"], 2010)
        assert (r["actual"], r["full"], r["minimal"]) == pytest.approx(
            (full.loc[key, P.TARGET], full.loc[key, "predicted"], minimal.loc[key, "predicted"]), abs=0.0501)
        assert (r["miss_full"], r["miss_minimal"]) == pytest.approx((abs(r["full"] - r["actual"]), abs(r["minimal"] - r["actual"])))
    assert [r["area_id"] for r in got if r["is_worst"]] == [min(got, key=lambda r: (-r["miss_full"], r["area_id"]))["area_id"]]


def test_ladder_and_benchmark_follow_from_the_errors(spark, sf0001, frame, fits):
    error = {name: rmse(rows[P.TARGET] - rows["predicted"]) for name, (_, _, all_rows) in fits.items() for rows in [all_rows[all_rows["is_test"]]]}
    for r in tiers.tier_ladder(spark, sf0001).collect():
        assert r["test_rmse"] == pytest.approx(error[r["tier"]]) and r["n_features"] == len(P.TIERS[r["tier"]].features)
        assert r["gap_closed"] == pytest.approx((error["minimal"] - error["coarse"]) / (error["minimal"] - error["full"]))
    known = frame[frame[P.TARGET].notna() & frame["Country"].notna()]
    means = known[~known["is_test"]].groupby("Country")[P.TARGET].mean()
    tested = known[known["is_test"]]
    base = rmse((tested[P.TARGET] - tested["Country"].map(means)).dropna())
    got = {r["name"]: (r["rmse"], r["margin"]) for r in tiers.benchmark_table(spark, sf0001).collect()}
    assert got == {n: pytest.approx((e, (1.8 - e) / 1.8)) for n, e in (("model", error["full"]), ("country_mean_baseline", base), ("target", 1.8))}


def test_weakest_feature_and_interval_width(spark, sf0001, fits):
    _, beta, rows = fits["full"]
    train, tested = rows[~rows["is_test"]], rows[rows["is_test"]]
    x = ones(design(train, P.FULL))
    inverse = np.linalg.inv(x.T @ x)
    s2 = np.sum((train[P.TARGET] - train["predicted"]) ** 2) / (len(x) - x.shape[1])
    t = (beta / np.sqrt(s2 * np.diag(inverse)))[1:]
    got = inference.weakest_feature(spark, sf0001).first()
    assert got["feature"] == P.FULL.names[np.argmin(np.abs(t))] and got["t_value"] == pytest.approx(t[np.argmin(np.abs(t))], rel=1e-5)
    new = ones(design(tested, P.FULL))
    half = 1.96 * np.sqrt(s2 * (1 + np.einsum("ij,jk,ik->i", new, inverse, new)))
    width = inference.interval_width(spark, sf0001).first()
    assert width["n_test"] == len(new) and width["mean_half_width"] == pytest.approx(half.mean(), rel=0.01)


def test_uncentred_pruning(spark, sf0001, frame):
    both = complete(complete(frame[~frame["is_test"]], P.MINIMAL)[2], P.BASIC_NO_CONST)[0]
    current, dropped = list(P.BASIC_NO_CONST.names), []
    while True:
        gram = both[current].values.T @ both[current].values
        factors = np.diag(np.linalg.inv(gram)) * np.diag(gram)
        if factors.max() <= 5:
            break
        dropped.append(current.pop(int(np.argmax(factors))))
    got = selection.vif_prune_uncentered(spark, sf0001).toPandas()
    assert got.dropna(subset=["drop_round"]).sort_values("drop_round")["feature"].tolist() == dropped
    assert got[got["kept"]].sort_values("position")["feature"].tolist() == current
    assert got[got["kept"]].sort_values("position")["vif"].values == pytest.approx(factors, rel=1e-5)


def test_feature_sets_are_refits_on_common_rows(spark, sf0001, frame):
    (x, y, _), (xt, yt, _) = (complete(frame[frame["is_test"] == side], P.CANDIDATES) for side in (False, True))
    pruned = selection.vif_prune(spark, sf0001).where("kept").toPandas()["feature"].tolist()
    regions = [n for n in P.CANDIDATES.names if n.startswith("Region_")]
    sets = {"all": P.CANDIDATES.names, "manual_drops": [n for n in P.CANDIDATES.names if n not in P.MANUAL_DROPS], "vif_pruned": pruned,
            "vif_plus_regions": list(dict.fromkeys(pruned + regions))}
    got = {r["set_name"]: r for r in selection.compare_feature_sets(spark, sf0001).collect()}
    assert set(got) == {*sets, "stepwise"}
    for name, features in sets.items():
        beta = lstsq(x[features], y)
        e, et = y - ones(x[features]) @ beta, yt - ones(xt[features]) @ beta
        want = len(features), rmse(e), rmse(et), 1 - np.sum(et**2) / np.sum((yt - yt.mean()) ** 2)
        assert tuple(got[name])[1:] == pytest.approx(want, rel=1e-6)


def test_recipes_are_refits_on_common_rows(spark, sf0001, frame):
    rows = complete(frame, RECIPE_INPUTS)[2]
    train, tested = rows[~rows["is_test"]], rows[rows["is_test"]]
    y, yt = (r[P.TARGET].astype(float) for r in (train, tested))
    got = {r["recipe"]: r for r in selection.compare_recipes(spark, sf0001).collect()}
    assert set(got) == {"basic", "basic_vif", "stepwise", "banded", "banded_std"}
    kept = selection.vif_prune_uncentered(spark, sf0001).where("kept").toPandas()["feature"].tolist()
    for name, features in (("basic", P.BASIC_NO_CONST.names), ("basic_vif", kept)):
        x, xt = (design(r, P.BASIC_NO_CONST)[features].values for r in (train, tested))
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        assert tuple(got[name])[1:] == pytest.approx((len(features), rmse(y - x @ beta), rmse(yt - xt @ beta)), rel=1e-6)
    edges = {c: list(np.quantile(train[c].astype(float), np.arange(1, 10) / 10)) for c in P.BAND_COLUMNS}
    x, xt = (design(r, P.COARSE, edges) for r in (train, tested))
    for name in ("banded", "banded_std"):
        if name == "banded_std":
            x, xt = (d.assign(**{c: (d[c] - d[c].mean()) / d[c].std(ddof=0) for c in P.SCALED}) for d in (x, xt))
        beta = lstsq(x, y)
        assert tuple(got[name])[1:] == pytest.approx((15, rmse(y - ones(x) @ beta), rmse(yt - ones(xt) @ beta)), rel=1e-6)


def test_ablation_refits_without_each_country(spark, sf0001, frame):
    x, y, rows = complete(frame, P.CANDIDATES)
    got = {(r["group_name"], r["variant"]): r for r in selection.ablation(spark, sf0001).collect()}
    assert len(got) == 4
    country = rows["Country"]
    for (group, variant), r in got.items():
        features = [n for n in x if (n in P.ABLATION_GROUPS[group]) == (variant == "only")]
        e = y - ones(x[features]) @ lstsq(x[features], y)
        assert (r["n_features"], r["r2"]) == pytest.approx((len(features), 1 - np.sum(e**2) / np.sum((y - y.mean()) ** 2)))
        errors = []
        for name in country.dropna().unique():
            own, rest = country == name, (country != name) & country.notna()
            fit = np.linalg.pinv(ones(x[rest][features])) @ y[rest]
            errors += list(y[own] - ones(x[own][features]) @ fit)
        assert r["loco_pooled"] == pytest.approx(rmse(errors), rel=2e-3)
