"""Feature selection and comparison: VIF, stepwise search, named sets, recipes, ablation, penalised fits.

Each job takes one moments scan (training rows, plus one over test rows when a
test error is reported) and runs every trial fit as a sub-matrix solve on the
driver, so the number of Spark jobs does not grow with the number of
candidates or search rounds.
"""

from __future__ import annotations

import math
from typing import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit import presets as P
from panelfit.functions import distributions as dist
from panelfit.operators.features import Feature, TierSpec, finite
from panelfit.operators.moments import Moments, block_moments, from_vector, grouped_moments
from panelfit.operators.ols import OLSFit, fit_ols, vif_from_moments
from panelfit.plans.common import frame
from panelfit.plans.panel import feature_shift, learn_edges, panel
from panelfit.session import new_shared_dir

ALPHA_IN, ALPHA_OUT = 0.01, 0.05


def spec_moments(rows: DataFrame, spec: TierSpec, means: Mapping[str, float], edges=None,
                 extra: Mapping[str, Column] | None = None) -> Moments:
    exprs = dict(spec.design(edges))
    if extra:
        exprs.update(extra)
    exprs[spec.target] = finite(F.col(spec.target))
    return block_moments(rows, {"m": (exprs, None)}, {"m": feature_shift(spec, means)})["m"]


def _t_and_p(fit: OLSFit, name: str) -> tuple[float, float]:
    j = list(fit.terms()).index(name)
    se = math.sqrt(max(fit.cov_params()[j, j], 0.0))
    b = fit.params()[j]
    t = b / se if se > 0 else float("nan")
    return t, dist.t_sf_two_sided(t, fit.df_resid)


def stepwise(m: Moments, candidates: Sequence[str], target: str,
             alpha_in: float = ALPHA_IN, alpha_out: float = ALPHA_OUT) -> tuple[list[str], list[tuple]]:
    """Forward-backward selection on p-values; returns (selected, trace of (action, feature, p))."""
    selected: list[str] = []
    trace: list[tuple] = []
    seen = {frozenset()}
    while True:
        changed = False
        best = None
        for c in candidates:
            if c in selected:
                continue
            fit = fit_ols(m, selected + [c], target)
            if fit.rank < len(selected) + 2:
                continue
            t, pv = _t_and_p(fit, c)
            if math.isnan(t):
                continue
            key = (-abs(t), c)
            if best is None or key < best[0]:
                best = (key, c, pv)
        if best is not None and best[2] < alpha_in:
            selected.append(best[1])
            trace.append(("add", best[1], best[2]))
            changed = True
        if selected:
            fit = fit_ols(m, selected, target)
            worst = None
            for c in selected:
                t, pv = _t_and_p(fit, c)
                key = (abs(t) if not math.isnan(t) else -1.0, c)
                if worst is None or key < worst[0]:
                    worst = (key, c, pv)
            if worst is not None and worst[2] > alpha_out:
                selected.remove(worst[1])
                trace.append(("drop", worst[1], worst[2]))
                changed = True
        if not changed:
            break
        state = frozenset(selected)
        if state in seen:
            break
        seen.add(state)
    return selected, trace


def vif_prune_loop(m: Moments, features: Sequence[str], threshold: float, centred: bool) -> list[dict]:
    """Drop the highest VIF (ties to the earliest) until all are at most ``threshold``."""
    current = list(features)
    result = {f: {"kept": True, "drop_round": None, "vif": None} for f in features}
    rnd = 0
    while current:
        vifs = vif_from_moments(m, current, centred=centred)
        top = max(range(len(current)), key=lambda j: (vifs[j], -j))
        if vifs[top] <= threshold:
            for f, v in zip(current, vifs):
                result[f]["vif"] = v
            break
        rnd += 1
        name = current.pop(top)
        result[name].update(kept=False, drop_round=rnd, vif=vifs[top])
    return [{"feature": f, "position": i + 1, **result[f]} for i, f in enumerate(features)]


def _candidate_rows(spark: SparkSession, data_dir: str, train_only: bool = True) -> DataFrame:
    p = panel(spark, data_dir)
    base = p.train if train_only else p.current
    return base.where(P.CANDIDATES.complete())


def _candidate_moments(spark: SparkSession, data_dir: str) -> Moments:
    p = panel(spark, data_dir)
    key = "_candidate_moments"
    cache = p.__dict__.setdefault("_selection_cache", {})
    if key not in cache:
        cache[key] = spec_moments(_candidate_rows(spark, data_dir), P.CANDIDATES, p.means)
    return cache[key]


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred variance inflation factor of each of the 25 candidates."""
    m = _candidate_moments(spark, data_dir)
    vals = vif_from_moments(m, P.CANDIDATES.names, centred=True)
    return frame(spark, list(zip(P.CANDIDATES.names, vals)), "feature string, vif double")


def vif_prune_rows(spark: SparkSession, data_dir: str) -> list[dict]:
    return vif_prune_loop(_candidate_moments(spark, data_dir), P.CANDIDATES.names, 10.0, centred=True)


PRUNE_SCHEMA = "feature string, position int, kept boolean, drop_round int, vif double"


def vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the candidate with the highest centred VIF until every VIF is at most 10."""
    rows = vif_prune_rows(spark, data_dir)
    return frame(spark, [(r["feature"], r["position"], r["kept"], r["drop_round"], r["vif"]) for r in rows],
                 PRUNE_SCHEMA)


def _basic_moments(spark: SparkSession, data_dir: str) -> Moments:
    p = panel(spark, data_dir)
    rows = p.train.where(P.MINIMAL.complete() & P.BASIC_NO_CONST.complete())
    return spec_moments(rows, P.BASIC_NO_CONST, p.means)


def vif_prune_uncentered_rows(spark: SparkSession, data_dir: str) -> list[dict]:
    return vif_prune_loop(_basic_moments(spark, data_dir), P.BASIC_NO_CONST.names, 5.0, centred=False)


def vif_prune_uncentered(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-constant variant over the basic low-disclosure features, threshold 5."""
    rows = vif_prune_uncentered_rows(spark, data_dir)
    return frame(spark, [(r["feature"], r["position"], r["kept"], r["drop_round"], r["vif"]) for r in rows],
                 PRUNE_SCHEMA)


def stepwise_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-backward stepwise selection over the 25 candidates, as an add/drop trace."""
    _, trace = stepwise(_candidate_moments(spark, data_dir), P.CANDIDATES.names, P.TARGET)
    return frame(spark, [(i + 1, a, f, pv) for i, (a, f, pv) in enumerate(trace)],
                 "step int, action string, feature string, p_value double")


def _test_r2(fit: OLSFit, test: Moments) -> tuple[float, float]:
    sse = fit.heldout_sse(test)
    iy = test.index([fit.target])[0]
    syy = test.S[iy, iy]
    return math.sqrt(sse / test.n), (1.0 - sse / syy if syy > 0 else float("nan"))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, test RMSE and test R2 of named candidate sets, refitted on common rows."""
    p = panel(spark, data_dir)
    train = _candidate_moments(spark, data_dir)
    test = spec_moments(p.test.where(P.CANDIDATES.complete()), P.CANDIDATES, p.means)
    names = P.CANDIDATES.names
    step_sel, _ = stepwise(train, names, P.TARGET)
    kept = [r["feature"] for r in vif_prune_rows(spark, data_dir) if r["kept"]]
    regions = [n for n in names if n.startswith("Region_")]
    sets = {
        "all": names,
        "stepwise": step_sel,
        "manual_drops": [n for n in names if n not in P.MANUAL_DROPS],
        "vif_pruned": kept,
        "vif_plus_regions": kept + [r for r in regions if r not in kept],
    }
    rows = []
    for set_name, feats in sets.items():
        fit = fit_ols(train, feats, P.TARGET)
        rmse, r2 = _test_r2(fit, test)
        rows.append((set_name, len(feats), fit.train_rmse, rmse, r2))
    return frame(spark, rows, "set_name string, n_features int, train_rmse double, test_rmse double, test_r2 double")


#: Columns that the workflow's hand-picked set leaves out, and regions that it adds back after pruning.
WORKFLOW_DROPS = ("Infant_deaths", "Diphtheria", "Thinness_five_nine_years")
REGIONS_BACK = ("Region_Asia", "Region_Middle East", "Region_North America", "Region_Rest of Europe")


def selection_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise selection, VIF pruning of the selected set and regions added back, with each set's errors.

    The stepwise trace and the features that pruning drops go to tables beside the result, in a new shared folder.
    """
    p, names = panel(spark, data_dir), P.CANDIDATES.names
    train = _candidate_moments(spark, data_dir)
    test = spec_moments(p.test.where(P.CANDIDATES.complete()), P.CANDIDATES, p.means)
    chosen, trace = stepwise(train, names, P.TARGET)
    pruned = vif_prune_loop(train, [n for n in names if n in chosen], 10.0, centred=True)
    kept = {r["feature"] for r in pruned if r["kept"]}
    sets = {"all": names, "stepwise": chosen, "manual_drops": set(names) - set(WORKFLOW_DROPS), "stepwise_vif": kept,
            "regions_back": kept | set(REGIONS_BACK)}
    rows = []
    for stage, (name, members) in enumerate(sets.items(), start=1):
        features = [n for n in names if n in members]
        fit = fit_ols(train, features, P.TARGET)
        rows.append((stage, name, features, len(features), fit.train_rmse, *_test_r2(fit, test)))
    path = new_shared_dir(spark, "selection")
    for table, found, schema in (
            ("sets", rows, "stage int, set_name string, features array<string>, n_features int, train_rmse double, test_rmse double, test_r2 double"),
            ("trace", [(i, *step) for i, step in enumerate(trace, start=1)], "step int, action string, feature string, p_value double"),
            ("dropped", [(r["drop_round"], r["feature"], r["vif"]) for r in pruned if not r["kept"]], "drop_round int, feature string, vif double")):
        frame(spark, found, schema).coalesce(1).write.parquet(f"{path}/{table}")
    return spark.read.parquet(f"{path}/sets")


def _standardise(m: Moments, cols: Sequence[str]) -> Moments:
    """Moments after (x - mean) / population sd of the named columns, using these rows' own statistics."""
    idx = m.index(cols)
    scale = np.ones(len(m.names))
    mean = m.mean.copy()
    for j in idx:
        sd = math.sqrt(m.S[j, j] / m.n) if m.n > 0 else 0.0
        scale[j] = 1.0 / sd if sd > 0 else 0.0
        mean[j] = 0.0
    S = m.S * np.outer(scale, scale)
    return Moments(m.names, m.n, mean, S)


RECIPE_INPUTS = TierSpec("recipe_inputs", P.TARGET, (
    Feature("Year", "raw", "Year"),
    Feature("Economy_status_Developing", "raw", "Economy_status_Developing"),
    Feature("Economy_status_Developed", "raw", "Economy_status_Developed"),
    Feature("Population_mln", "raw", "Population_mln"),
    Feature("GDP_per_capita_log", "log", "GDP_per_capita"),
    Feature("Schooling_log", "log", "Schooling"),
    Feature("Adult_mortality", "raw", "Adult_mortality"),
    Feature("Under_five_deaths", "raw", "Under_five_deaths"),
    Feature("Incidents_HIV", "raw", "Incidents_HIV"),
))


def compare_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test RMSE of five low-disclosure feature recipes on common rows."""
    p = panel(spark, data_dir)
    ok = RECIPE_INPUTS.complete()
    train_rows, test_rows = p.train.where(ok), p.test.where(ok)
    edges = learn_edges(train_rows, P.COARSE.banded)
    union = TierSpec("recipes", P.TARGET, tuple({f.name: f for f in (
        *P.BASIC_NO_CONST.features, *P.STEPWISE_LOW.features)}.values()))
    banded_cols = {f"band_{f.name}": P.COARSE.feature_expr(f, edges) for f in P.COARSE.features if f.kind == "band"}
    m_train = spec_moments(train_rows, union, p.means, extra=banded_cols)
    m_test = spec_moments(test_rows, union, p.means, extra=banded_cols)
    rows = []

    def add(name: str, feats: list[str], intercept: bool, tr: Moments = m_train, te: Moments = m_test):
        fit = fit_ols(tr, feats, P.TARGET, intercept=intercept)
        rows.append((name, len(feats), fit.train_rmse, math.sqrt(fit.heldout_sse(te) / te.n)))

    basic = P.BASIC_NO_CONST.names
    add("basic", basic, False)
    kept = [r["feature"] for r in vif_prune_uncentered_rows(spark, data_dir) if r["kept"]]
    add("basic_vif", kept, False)
    sel, _ = stepwise(m_train, P.STEPWISE_LOW.names, P.TARGET)
    add("stepwise", sel, True)
    coarse = [f"band_{f.name}" if f.kind == "band" else f.name for f in P.COARSE.features]
    add("banded", coarse, True)
    add("banded_std", coarse, True, _standardise(m_train, list(P.SCALED)), _standardise(m_test, list(P.SCALED)))
    return frame(spark, rows, "recipe string, n_features int, train_rmse double, test_rmse double")


def logo_designs(rows: DataFrame, group_col: str, spec: TierSpec, designs: Mapping[str, Sequence[str]],
                 means: Mapping[str, float]) -> DataFrame:
    """Leave-one-group-out (design, group, n_rows, sse) for several subsets of one spec's features."""
    exprs = dict(spec.design())
    exprs[spec.target] = finite(F.col(spec.target))
    names = list(exprs)
    shift = feature_shift(spec, means)
    sh = [float(shift.get(c, 0.0)) for c in names]
    total = block_moments(rows, {"t": (exprs, None)}, {"t": shift})["t"]
    groups = grouped_moments(rows, [group_col], exprs, shift)
    target = spec.target
    key_type = rows.schema[group_col].dataType
    design_items = list(designs.items())

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"design": [], group_col: [], "n_rows": [], "sse": []}
            for key, v in zip(pdf[group_col], pdf["v"]):
                g = from_vector(v, names, sh)
                rest = total.remove(g)
                for dname, feats in design_items:
                    # Without other rows there is no model and no error.
                    sse = fit_ols(rest, list(feats), target, condition=False).heldout_sse(g) if rest.n > 0 else None
                    out["design"].append(dname)
                    out[group_col].append(key)
                    out["n_rows"].append(int(g.n))
                    out["sse"].append(sse)
            yield pd.DataFrame(out).astype({"sse": float})

    schema = T.StructType([T.StructField("design", T.StringType()), T.StructField(group_col, key_type),
                           T.StructField("n_rows", T.LongType()), T.StructField("sse", T.DoubleType())])
    return groups.mapInPandas(solve, schema)


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and pooled unseen-country error using only a group of columns, and without it."""
    p = panel(spark, data_dir)
    rows = p.current.where(P.CANDIDATES.complete())
    names = P.CANDIDATES.names
    m = spec_moments(rows, P.CANDIDATES, p.means)
    designs = {}
    for gname, cols in P.ABLATION_GROUPS.items():
        designs[f"{gname}|only"] = list(cols)
        designs[f"{gname}|without"] = [n for n in names if n not in cols]
    per = logo_designs(rows.where(F.col("Country").isNotNull()), "Country", P.CANDIDATES, designs, p.means)
    pooled = {r["design"]: r["pooled"] for r in per.groupBy("design").agg(
        F.sqrt(F.sum("sse") / F.sum("n_rows")).alias("pooled")).collect()}
    out = []
    for dname, feats in designs.items():
        gname, variant = dname.split("|")
        out.append((gname, variant, len(feats), fit_ols(m, feats, P.TARGET).r2, pooled.get(dname)))
    return frame(spark, out, "group_name string, variant string, n_features int, r2 double, loco_pooled double")


def _ridge(m: Moments, features: Sequence[str], target: str, alpha: float):
    idx = m.index(features)
    iy = m.index([target])[0]
    Sxx = m.S[np.ix_(idx, idx)]
    Sxy = m.S[idx, iy]
    d = np.sqrt(np.maximum(np.diag(Sxx), 1e-300))
    A = Sxx / np.outer(d, d) + alpha * np.diag(1.0 / d ** 2)
    w, V = np.linalg.eigh((A + A.T) / 2)
    Ainv = (V / w) @ V.T
    Minv = Ainv / np.outer(d, d)
    b = Minv @ Sxy
    c = m.mean[iy] - m.mean[idx] @ b
    lev = (V / np.sqrt(w)).T / d[None, :]
    return b, float(c), lev, m.mean[idx]


def ridge_cv(spark: SparkSession, data_dir: str, alphas: Sequence[float] = (0.1, 1.0, 10.0)) -> DataFrame:
    """L2 fit of the minimal design, penalty chosen by exact leave-one-out error."""
    p = panel(spark, data_dir)
    t = p.trained["minimal"]
    spec = t.spec
    train_rows = p.train.where(spec.complete())
    m = spec_moments(train_rows, spec, p.means)
    design = spec.design()
    y = finite(F.col(spec.target))
    aggs, fits = [], {}
    for i, a in enumerate(alphas):
        b, c, lev, mu = _ridge(m, spec.names, spec.target, a)
        fits[a] = (b, c)
        pred = F.lit(c)
        for name, coef in zip(spec.names, b):
            pred = pred + F.lit(float(coef)) * design[name]
        h = F.lit(1.0 / m.n)
        for row in lev:
            lin = None
            for coef, name, mj in zip(row, spec.names, mu):
                term = F.lit(float(coef)) * (design[name] - F.lit(float(mj)))
                lin = term if lin is None else lin + term
            h = h + lin * lin
        aggs.append(F.avg(F.pow((y - pred) / (F.lit(1.0) - h), 2)).alias(f"loo{i}"))
    row = train_rows.agg(*aggs).first()
    loo = [(float(row[f"loo{i}"]), a) for i, a in enumerate(alphas)]
    best_mse, best_a = min(loo, key=lambda x: (x[0], x[1]))
    b, c = fits[best_a]
    test = spec_moments(p.test.where(spec.complete()), spec, p.means)
    idx = test.index(spec.names + [spec.target])
    v = np.concatenate([-b, [1.0]])
    mean_err = v @ test.mean[idx] - c
    sse = float(v @ test.S[np.ix_(idx, idx)] @ v + test.n * mean_err ** 2)
    test_rmse = math.sqrt(sse / test.n)
    out = [("const", c, best_a, best_mse, test_rmse)] + [
        (name, float(coef), best_a, best_mse, test_rmse) for name, coef in zip(spec.names, b)]
    return frame(spark, out, "term string, coefficient double, alpha double, loo_mse double, test_rmse double")


def lasso_path_fit(Sxx: np.ndarray, Sxy: np.ndarray, n: float, alphas: Sequence[float],
                   tol: float = 1e-12, max_sweeps: int = 20000) -> list[np.ndarray]:
    """Coordinate descent on centred moments for each penalty, warm-started along the path."""
    p = len(Sxy)
    b = np.zeros(p)
    out = []
    diag = np.diag(Sxx).copy()
    scale = np.sqrt(np.maximum(diag / n, 1e-300))
    for a in alphas:
        thr = n * a
        for _ in range(max_sweeps):
            max_change = 0.0
            for j in range(p):
                if diag[j] <= 0:
                    continue
                rho = Sxy[j] - Sxx[j] @ b + diag[j] * b[j]
                new = np.sign(rho) * max(abs(rho) - thr, 0.0) / diag[j]
                change = abs(new - b[j]) * scale[j]
                if change > max_change:
                    max_change = change
                b[j] = new
            if max_change < tol:
                break
        else:
            raise ArithmeticError(f"coordinate descent did not converge within {max_sweeps} sweeps at penalty {a}")
        out.append(b.copy())
    return out


def lasso_cv(spark: SparkSession, data_dir: str, n_alphas: int = 100, eps: float = 1e-3) -> DataFrame:
    """L1 fit of the minimal design, penalty chosen by five-fold CV over a geometric path."""
    p = panel(spark, data_dir)
    spec = p.trained["minimal"].spec
    rows = p.train.where(spec.complete())
    exprs = dict(spec.design())
    exprs[spec.target] = finite(F.col(spec.target))
    names = list(exprs)
    shift = feature_shift(spec, p.means)
    sh = [float(shift.get(c, 0.0)) for c in names]
    per = grouped_moments(rows, ["fold"], exprs, shift).collect()
    folds = {int(r["fold"]): from_vector(r["v"], names, sh) for r in per}
    total = None
    for g in folds.values():
        total = g if total is None else total.combine(g)
    idx = total.index(spec.names)
    iy = total.index([spec.target])[0]
    a_max = float(np.max(np.abs(total.S[idx, iy])) / total.n)
    alphas = list(a_max * np.geomspace(1.0, eps, n_alphas))
    mse = np.zeros(n_alphas)
    for f, g in folds.items():
        tr = total.remove(g)
        path = lasso_path_fit(tr.S[np.ix_(idx, idx)], tr.S[idx, iy], tr.n, alphas)
        for k, b in enumerate(path):
            c = tr.mean[iy] - tr.mean[idx] @ b
            v = np.concatenate([-b, [1.0]])
            gi = idx + [iy]
            mean_err = v @ g.mean[gi] - c
            sse = float(v @ g.S[np.ix_(gi, gi)] @ v + g.n * mean_err ** 2)
            mse[k] += sse / g.n / len(folds)
    best = min(range(n_alphas), key=lambda k: (mse[k], -alphas[k]))
    a = alphas[best]
    b = lasso_path_fit(total.S[np.ix_(idx, idx)], total.S[idx, iy], total.n, alphas[:best + 1])[-1]
    c = float(total.mean[iy] - total.mean[idx] @ b)
    test = spec_moments(p.test.where(spec.complete()), spec, p.means)
    ti = test.index(spec.names + [spec.target])
    v = np.concatenate([-b, [1.0]])
    mean_err = v @ test.mean[ti] - c
    test_rmse = math.sqrt(float(v @ test.S[np.ix_(ti, ti)] @ v + test.n * mean_err ** 2) / test.n)
    out = [("const", c, a, test_rmse)] + [(name, float(x) if x != 0 else 0.0, a, test_rmse)
                                          for name, x in zip(spec.names, b)]
    return frame(spark, out, "term string, coefficient double, alpha double, test_rmse double")


def select_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selection workflow in one table: each candidate's VIF, pruning fate, stepwise step and final set.

    Profiles the candidates (VIF), runs the stepwise search and the VIF pruning
    from one moments scan, and reports for every candidate whether the stepwise
    search and the pruning keep it, beside the set comparison's test errors.
    """
    m = _candidate_moments(spark, data_dir)
    names = P.CANDIDATES.names
    vifs = vif_from_moments(m, names, centred=True)
    prune = {r["feature"]: r for r in vif_prune_rows(spark, data_dir)}
    sel, trace = stepwise(m, names, P.TARGET)
    first_add = {}
    for i, (action, feat, _) in enumerate(trace, start=1):
        if action == "add" and feat not in first_add:
            first_add[feat] = i
    final = set(P.FULL.names)
    rows = [(f, i + 1, vifs[i], prune[f]["kept"], prune[f]["drop_round"], f in sel, first_add.get(f), f in final)
            for i, f in enumerate(names)]
    return frame(spark, rows, "feature string, position int, vif double, vif_kept boolean, vif_drop_round int, "
                              "stepwise_selected boolean, stepwise_step int, in_full_tier boolean")

