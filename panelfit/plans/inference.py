"""Inference and residual diagnostics of the trained models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelfit import presets as P
from panelfit.functions import distributions as dist
from panelfit.functions.columns import normal_quantile
from panelfit.operators.features import Feature, finite
from panelfit.operators.moments import block_moments
from panelfit.operators.ols import OLSFit, fit_ols
from panelfit.operators.quantiles import exact_quantiles
from panelfit.operators.ranks import global_row_number
from panelfit.plans.common import frame
from panelfit.plans.panel import feature_shift, fit_specs, panel

COEF_SCHEMA = ("term string, position int, coefficient double, std_error double, t_value double, "
               "p_value double, ci_lower double, ci_upper double")


def coefficient_frame(spark: SparkSession, fit: OLSFit) -> DataFrame:
    rows = [(r["term"], r["position"], r["coefficient"], r["std_error"], r["t_value"], r["p_value"],
             r["ci_lower"], r["ci_upper"]) for r in fit.coefficient_table()]
    return frame(spark, rows, COEF_SCHEMA)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full tier: estimates, standard errors, t, p and 95% intervals."""
    return coefficient_frame(spark, panel(spark, data_dir).trained["full"].fit)


def weakest_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-tier feature with the smallest |t| (largest p-value)."""
    rows = [r for r in panel(spark, data_dir).trained["full"].fit.coefficient_table() if r["term"] != "const"]
    best = min(rows, key=lambda r: (abs(r["t_value"]) if not math.isnan(r["t_value"]) else -1.0, r["term"]))
    return frame(spark, [(best["term"], best["t_value"], best["p_value"])],
                 "feature string, t_value double, p_value double")


def _basic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.train.where(P.MINIMAL.complete() & P.BASIC_NO_CONST.complete())


def basic_fit(spark: SparkSession, data_dir: str) -> OLSFit:
    p = panel(spark, data_dir)
    return fit_specs(_basic_rows(spark, data_dir), {"b": (P.BASIC_NO_CONST, None)}, p.means, intercept=False)["b"][0]


def ols_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit through the origin of the basic low-disclosure design, with uncentred R2."""
    fit = basic_fit(spark, data_dir)
    r2u = 1.0 - fit.ssr / fit.sst if fit.sst > 0 else None
    rows = [(r["term"], r["coefficient"], r["std_error"], r["t_value"], r["p_value"], r2u)
            for r in fit.coefficient_table()]
    return frame(spark, rows, "term string, coefficient double, std_error double, t_value double, "
                              "p_value double, r2_uncentred double")


def ols_rank_deficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-tier design plus the complementary economy flag: rank and minimum-norm coefficients."""
    p = panel(spark, data_dir)
    spec = P.FULL.replace(name="full_both_flags",
                          add=[Feature("Economy_status_Developed", "raw", "Economy_status_Developed")])
    rows = p.train.where(P.FULL.complete() & spec.complete())
    fit = fit_specs(rows, {"x": (spec, None)}, p.means)["x"][0]
    out = [(term, float(b), fit.rank, int(fit.df_resid)) for term, b in zip(fit.terms(), fit.params())]
    return frame(spark, out, "term string, coefficient double, rank int, df_resid bigint")


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-model statistics of the full tier fit."""
    fit = panel(spark, data_dir).trained["full"].fit
    n, p = fit.n, len(fit.features)
    df_resid = n - p - 1
    r2 = fit.r2
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid
    f = (r2 / p) / ((1.0 - r2) / df_resid) if r2 < 1 else float("inf")
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.ssr / n) + 1.0)
    row = (int(n), p, int(df_resid), r2, adj, f, dist.f_sf(f, p, df_resid), llf,
           -2 * llf + 2 * (p + 1), -2 * llf + math.log(n) * (p + 1), fit.cond_number, fit.train_rmse)
    return frame(spark, [row], "n_obs bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, "
                               "f_value double, f_pvalue double, log_likelihood double, aic double, bic double, "
                               "condition_number double, train_rmse double")


def _full_training(spark: SparkSession, data_dir: str):
    p = panel(spark, data_dir)
    t = p.trained["full"]
    return p, t, p.train.where(t.complete())


def residual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, t, rows = _full_training(spark, data_dir)
    s = math.sqrt(t.fit.s2)
    actual = finite(F.col(P.TARGET))
    fitted = t.predict_expr()
    return rows.select("area_id", "Year", actual.alias("actual"), fitted.alias("fitted"),
                       (actual - fitted).alias("resid"), ((actual - fitted) / F.lit(s)).alias("std_resid"))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value, residual and standardised residual of each full-tier training row."""
    return residual_rows(spark, data_dir)


def skewness_score(skew: float, n: float) -> float:
    """The skewness of n normal values as a standard normal score (D'Agostino 1970)."""
    spread = 6 * (n - 2) / ((n + 1) * (n + 3))
    tails = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    bend = math.sqrt(2 * tails - 2) - 1
    return math.asinh(skew * math.sqrt((bend - 1) / (2 * spread))) / math.sqrt(math.log(bend) / 2)


def kurtosis_score(kurtosis: float, n: float) -> float:
    """The kurtosis of n normal values as a standard normal score (Anscombe and Glynn 1983)."""
    spread = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / lean * (2 / lean + math.sqrt(1 + 4 / lean**2))
    away = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(spread)
    root = math.cbrt((1 - 2 / freedom) / (1 + away * math.sqrt(2 / (freedom - 4))))
    return (1 - 2 / (9 * freedom) - root) * math.sqrt(9 * freedom / 2)


def residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the full tier's training residuals by lag in years, within areas.

    An area has at most one row a year, so its residuals fit one list.
    """
    rows = residual_rows(spark, data_dir).select("area_id", F.struct("Year", "resid").alias("r"))
    pairs = (rows.groupBy("area_id").agg(F.collect_list("r").alias("all"))
             .select("all", F.explode("all").alias("a"))
             .select("a", F.explode(F.filter("all", lambda r: r["Year"] > F.col("a.Year"))).alias("b")))
    square = rows.agg(F.avg(F.col("r.resid") * F.col("r.resid"))).first()[0]
    return (pairs.groupBy((F.col("b.Year") - F.col("a.Year")).cast("int").alias("lag"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(F.col("a.resid") * F.col("b.resid")).alias("_product"))
            .select("lag", "n_pairs", F.when(F.lit(bool(square)), F.col("_product") / F.lit(square or 1.0)).alias("acf")))


def residual_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus K2 and Durbin-Watson within areas."""
    res = residual_rows(spark, data_dir)
    e = F.col("resid")
    # Consecutive training rows of an area, by Year; an area holds at most one row per year.
    w = Window.partitionBy("area_id").orderBy("Year")
    diffs = res.select(e, (e - F.lag(e).over(w)).alias("d"))
    row = diffs.agg(F.count(e).alias("n"), F.avg(e).alias("m"), F.sum(F.col("d") * F.col("d")).alias("dd"),
                    F.sum(e * e).alias("ee"), F.skewness(e).alias("sk"), F.kurtosis(e).alias("ku")).first()
    n = float(row["n"])
    skew = float(row["sk"])
    kurt = float(row["ku"]) + 3.0
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    k2 = skewness_score(skew, n) ** 2 + kurtosis_score(kurt, n) ** 2
    dw = float(row["dd"] or 0.0) / float(row["ee"])
    out = (int(n), skew, kurt, jb, dist.chi2_sf(jb, 2), k2, dist.chi2_sf(k2, 2), dw)
    return frame(spark, [out], "n_obs bigint, skew double, kurtosis double, jarque_bera double, jb_pvalue double, "
                               "omnibus double, omnibus_pvalue double, durbin_watson double")


def prediction_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% interval for the mean and for a new observation, per full-tier test row."""
    p = panel(spark, data_dir)
    t = p.trained["full"]
    fit = t.fit
    q = dist.t_ppf(0.975, fit.df_resid)
    s2 = fit.s2
    design = t.design()
    mean = fit.predict_expr(design)
    h = fit.leverage_expr(design)
    rows = p.test.where(t.complete()).select("area_id", "Year", mean.alias("mean"), h.alias("_h"))
    hm = F.lit(q) * F.sqrt(F.lit(s2) * F.col("_h"))
    ho = F.lit(q) * F.sqrt(F.lit(s2) * (F.lit(1.0) + F.col("_h")))
    return rows.select("area_id", "Year", "mean", (F.col("mean") - hm).alias("mean_ci_lower"),
                       (F.col("mean") + hm).alias("mean_ci_upper"), (F.col("mean") - ho).alias("obs_ci_lower"),
                       (F.col("mean") + ho).alias("obs_ci_upper"))


def interval_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean half-width of the full tier's 95% prediction interval over its test rows."""
    pi = prediction_interval(spark, data_dir)
    return pi.agg(F.count(F.lit(1)).alias("n_test"),
                  F.avg((F.col("obs_ci_upper") - F.col("obs_ci_lower")) / 2).alias("mean_half_width"))


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted standardised residuals against standard normal quantiles at i / (n + 1)."""
    res = residual_rows(spark, data_dir)
    st = res.agg(F.count("resid").alias("n"), F.avg("resid").alias("m"), F.stddev_pop("resid").alias("s")).first()
    n, m, s = int(st["n"]), float(st["m"]), float(st["s"])
    z = res.select(((F.col("resid") - F.lit(m)) / F.lit(s)).alias("sample"))
    ranked = global_row_number(z, "sample", "i")
    return ranked.select(F.col("i").cast("bigint"),
                         normal_quantile(F.col("i") / F.lit(float(n + 1))).alias("theoretical"), "sample")


def spread_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studentised Breusch-Pagan: n * R2 of squared residuals on the full-tier features."""
    p, t, rows = _full_training(spark, data_dir)
    design = t.design()
    e = finite(F.col(P.TARGET)) - t.fit.predict_expr(design)
    exprs = dict(design)
    exprs["_e2"] = e * e
    sh = feature_shift(t.spec, p.means)
    sh["_e2"] = t.fit.ssr / t.fit.n
    m = block_moments(rows, {"bp": (exprs, None)}, {"bp": sh})["bp"]
    aux = fit_ols(m, t.spec.names, "_e2")
    df = len(t.spec.names)
    lm = aux.n * aux.r2
    return frame(spark, [(int(aux.n), df, lm, dist.chi2_sf(lm, df))], "n_obs bigint, df int, lm double, lm_pvalue double")


def equal_width_histogram(values: DataFrame, col: str, bins: int | None = None) -> DataFrame:
    """Counts in equal-width bins over [min, max]; the last bin also holds the maximum.

    Without ``bins`` the width is the smaller of the Freedman-Diaconis and
    Sturges widths, the rule plotting libraries use by default.
    """
    spark = values.sparkSession
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    st = v.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(st["n"])
    if n == 0:
        return frame(spark, [], "bin int, lower double, upper double, n bigint")
    lo, hi = float(st["lo"]), float(st["hi"])
    rng = hi - lo
    if bins is None:
        quartiles = exact_quantiles(v.withColumn("column_name", F.lit(col)), ["column_name"], "v", [0.25, 0.75])
        lower, upper = (r["quantile"] for r in quartiles.orderBy("i").collect())
        iqr = upper - lower
        sturges = rng / (math.log2(n) + 1.0)
        width = min(2.0 * iqr * n ** (-1.0 / 3.0), sturges) if iqr > 0 else sturges
        bins = max(1, math.ceil(rng / width)) if width > 0 else 1
    width = rng / bins
    idx = (F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") if width > 0 else F.lit(0))
    # The division can round a value that lies on an edge into the bin beside it.
    idx = (idx - (F.col("v") < F.lit(lo) + idx * F.lit(width)).cast("int")
           + (F.col("v") >= F.lit(lo) + (idx + 1) * F.lit(width)).cast("int"))
    counts = v.select(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin")).groupBy("bin").count()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi))
                    .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bin counts of the full tier's training residuals."""
    return equal_width_histogram(residual_rows(spark, data_dir), "resid", 40)


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bin counts of the target over the current panel, bin count chosen automatically."""
    return equal_width_histogram(panel(spark, data_dir).current, P.TARGET)


def gaussian_density(values: DataFrame, col: str, points: int = 200) -> DataFrame:
    """``point, x, density``: kernel density of a column on an even grid from its minimum to its maximum.

    The bandwidth is Scott's. Equal values are counted first; each task then adds up the kernels of its distinct
    values at all grid points. Without a finite value there are no rows, and without any spread the density is null.
    """
    spark, schema = values.sparkSession, "point int, x double, density double"
    v = values.select(finite(F.col(col)).alias("v")).where("v is not null")
    n, s, lo, hi = v.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    if not n:
        return frame(spark, [], schema)
    grid = np.linspace(lo, hi, points)
    if not s:
        return frame(spark, [(i, float(x), None) for i, x in enumerate(grid)], schema)
    width = s * n ** -0.2

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            value, count = (c.to_numpy() for c in batch.columns)
            for at in range(0, len(value), 1000):
                total += count[at : at + 1000] @ np.exp(-(((grid - value[at : at + 1000, None]) / width) ** 2) / 2)
        yield pa.record_batch([pa.array(np.arange(points, dtype=np.int32)), pa.array(total)], ["point", "_sum"])

    sums = (v.groupBy("v").agg(F.count(F.lit(1)).alias("_n")).mapInArrow(kernels, "point int, _sum double")
            .groupBy("point").agg(F.sum("_sum").alias("_sum")))
    places = frame(spark, [(i, float(x)) for i, x in enumerate(grid)], "point int, x double")
    return sums.join(F.broadcast(places), "point").select(
        "point", "x", (F.col("_sum") / F.lit(n * width * math.sqrt(2 * math.pi))).alias("density"))


def target_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the target over the current panel."""
    return gaussian_density(panel(spark, data_dir).current, P.TARGET)
