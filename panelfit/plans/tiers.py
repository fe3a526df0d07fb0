"""Jobs on the three disclosure tiers: training, scoring, bands and comparisons."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit import presets as P
from panelfit.functions.columns import utc_date
from panelfit.functions.distributions import t_ppf, t_sf_two_sided
from panelfit.operators.clean import canonical_names
from panelfit.operators.clustered import clustered_covariances
from panelfit.operators.features import band_number, finite
from panelfit.operators.quantiles import approx_quantiles, exact_quantiles, to_long
from panelfit.plans.common import frame
from panelfit.plans.intake import CURRENT_PANEL_CTE as _CUR
from panelfit.plans.models import Models, save_models
from panelfit.plans.panel import DECILES, TrainedTier, panel
from panelfit.session import new_shared_dir

TIER_ORDER = ("minimal", "coarse", "full")


def _tier_rows(spark: SparkSession, data_dir: str, name: str, extra: list[Column] | None = None) -> DataFrame:
    p = panel(spark, data_dir)
    t = p.trained[name]
    rows = p.current.where(t.complete())
    return rows.select("area_id", "Year", "is_test", *(extra or []),
                       finite(F.col(P.TARGET)).alias("actual"), t.predict_expr().alias("predicted"))


def tier_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted values of every complete row under the minimal tier."""
    return _tier_rows(spark, data_dir, "minimal")


def tier_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted values of every complete row under the full tier."""
    return _tier_rows(spark, data_dir, "full")


def tier_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band numbers, actual and predicted values of every complete row under the coarse tier."""
    t = panel(spark, data_dir).trained["coarse"]
    bands = [band_number(F.col(c), t.edges[c]).cast("int").alias(f"{c}_band") for c in P.BAND_COLUMNS]
    return _tier_rows(spark, data_dir, "coarse", bands)


def train_tier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of each trained tier with its training and test sizes and test error.

    The learned state goes to tables in a new shared folder, see ``model_tables``.
    """
    write_model_tables(spark, data_dir)
    trained = panel(spark, data_dir).trained
    rows = []
    for name in TIER_ORDER:
        t = trained[name]
        for r in t.fit.coefficient_table():
            rows.append((name, r["term"], r["coefficient"], r["std_error"], r["t_value"], r["p_value"],
                         t.n_train, t.n_test, t.test_rmse))
    return frame(spark, rows, "tier string, term string, coefficient double, std_error double, t_value double, "
                              "p_value double, n_train bigint, n_test bigint, test_rmse double")


def clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's coefficients with errors that allow for dependence among the training rows of a country."""
    p = panel(spark, data_dir)
    models = {name: (t.fit, t.design(), F.when(t.complete(), finite(F.col(P.TARGET)))) for name, t in p.trained.items()}
    covariances = clustered_covariances(p.train, P.GROUP, models)
    rows = []
    for name in TIER_ORDER:
        groups, covariance = covariances[name]
        for r in p.trained[name].fit.coefficient_table():
            error = None if covariance is None else max(float(covariance[r["position"], r["position"]]), 0.0) ** 0.5
            chance = float(t_sf_two_sided(r["coefficient"] / error, groups - 1)) if error else None
            rows.append((name, r["term"], r["coefficient"], r["std_error"], error, chance, groups))
    return frame(spark, rows, "tier string, term string, coefficient double, std_error double, clustered_error double, "
                              "p_value double, n_groups bigint")


def model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The trained state as tables: model terms with covariance rows, edges, band medians, row counts."""
    trained = panel(spark, data_dir).trained
    terms = []
    counts = []
    for name in TIER_ORDER:
        t = trained[name]
        cov = t.fit.cov_params()
        for i, term in enumerate(t.fit.terms()):
            terms.append((name, i, term, float(t.fit.params()[i]), [float(x) for x in cov[i]],
                          float(t.fit.s2), float(t.fit.df_resid)))
        counts.append((name, t.n_train, t.n_test, t.n_left_out))
    return {
        "models": frame(spark, terms, "tier string, position int, term string, coefficient double, "
                                      "cov_row array<double>, s2 double, df_resid double"),
        "band_edges": quantile_edges(spark, data_dir),
        "band_medians": band_medians(spark, data_dir),
        "row_counts": frame(spark, counts, "tier string, n_train bigint, n_test bigint, n_left_out bigint"),
    }


def trained_models(spark: SparkSession, data_dir: str) -> Models:
    """The tiers trained on a folder's panel with all that scoring needs."""
    p = panel(spark, data_dir)
    return Models(p.trained, band_median_map(spark, data_dir), canonical_names(p.countries)[0])


def write_model_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the model tables below ``path`` (default: a new folder under the checkpoint root).

    ``states`` is the one that ``load_models`` reads; the others are for people.
    """
    path = path or new_shared_dir(spark, "models")
    models, tables = trained_models(spark, data_dir), model_tables(spark, data_dir)
    # Small tables: starting a job takes longer than writing one.
    with ThreadPoolExecutor(len(tables) + 1) as several:
        writes = [several.submit(save_models, spark, models, f"{path}/states")]
        writes += [several.submit(df.coalesce(1).write.parquet, f"{path}/{name}") for name, df in tables.items()]
        for write in writes:
            write.result()
    return path


def tier_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error and input count per tier, and the share of the gap the coarse tier recovers."""
    trained = panel(spark, data_dir).trained
    r = {k: trained[k].test_rmse for k in TIER_ORDER}
    denom = r["minimal"] - r["full"]
    gap = (r["minimal"] - r["coarse"]) / denom if denom != 0 else None
    rows = [(k, len(trained[k].spec.features), trained[k].n_test, trained[k].test_rmse, gap) for k in TIER_ORDER]
    return frame(spark, rows, "tier string, n_features int, n_test bigint, test_rmse double, gap_closed double")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of each tier over its complete test rows."""
    trained = panel(spark, data_dir).trained
    rows = [(k, trained[k].n_test, trained[k].test_rmse, trained[k].test_mae, trained[k].test_r2)
            for k in TIER_ORDER]
    return frame(spark, rows, "tier string, n bigint, rmse double, mae double, r2 double")


def _by_tier(spark: SparkSession, data_dir: str, columns: Callable[[TrainedTier], list[Column]]) -> DataFrame:
    """Columns of each tier for every current row whose inputs the tier can use.

    Each tier has its own small projection: one over all tiers would be too large to compile.
    """
    p = panel(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        p.current.where(p.trained[k].inputs_complete()).select("area_id", "Year", F.lit(k).alias("tier"), *columns(p.trained[k]))
        for k in TIER_ORDER])


def predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's prediction for every current row whose inputs it can use."""
    return _by_tier(spark, data_dir, lambda t: [t.predict_expr().alias("predicted")])


def tier_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design values each tier's model sees, in long form, for every row the tier can use."""
    def values(t: TrainedTier) -> list[Column]:
        return [F.inline(F.array(*[F.struct(F.lit(position).alias("position"), F.lit(name).alias("feature"), x.cast("double").alias("value"))
                                   for position, (name, x) in enumerate(t.design().items(), start=1)]))]

    return _by_tier(spark, data_dir, values)


def _coarse_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.train.where(P.COARSE.complete())


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile edges of the banded columns over the coarse tier's complete training rows."""
    edges = panel(spark, data_dir).coarse_edges
    rows = [(c, i, edges[c][i - 1]) for c in P.BAND_COLUMNS for i in range(1, len(DECILES) + 1)]
    return frame(spark, rows, "column_name string, i int, edge double")


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile edges from mergeable sketches, within 0.001 * n ranks of the exact ones."""
    long = to_long(_coarse_training_rows(spark, data_dir), P.BAND_COLUMNS)
    q = approx_quantiles(long, ["column_name"], "value", DECILES, rank_error=0.001)
    return q.select("column_name", "i", F.col("quantile").alias("edge"))


def _banded_long(rows: DataFrame, edges) -> DataFrame:
    long = to_long(rows, P.BAND_COLUMNS, ["area_id", "Year"])
    band = None
    for c in P.BAND_COLUMNS:
        expr = band_number(F.col("value"), edges[c])
        band = F.when(F.col("column_name") == c, expr) if band is None else band.when(F.col("column_name") == c, expr)
    return long.withColumn("band", band.cast("int"))


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band number of every present value of the banded columns under the learned edges."""
    p = panel(spark, data_dir)
    return _banded_long(p.current, p.coarse_edges).select("area_id", "Year", "column_name", "value", "band")


def _band_median_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Column, band, row count and median, learned once per panel: ten bands of three columns."""
    p = panel(spark, data_dir)
    cache = p.__dict__.setdefault("_learned", {})
    if "band_medians" not in cache:
        long = _banded_long(_coarse_training_rows(spark, data_dir), p.coarse_edges)
        med = exact_quantiles(long, ["column_name", "band"], "value", [0.5])
        counts = long.groupBy("column_name", "band").agg(F.count(F.lit(1)).alias("n_rows"))
        found = counts.join(F.broadcast(med), ["column_name", "band"]).select("column_name", "band", "n_rows", "quantile")
        cache["band_medians"] = [tuple(r) for r in found.collect()]
    return cache["band_medians"]


def band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact median of each non-empty band over the coarse training rows."""
    return frame(spark, _band_median_rows(spark, data_dir), "column_name string, band int, n_rows bigint, median double")


def band_median_map(spark: SparkSession, data_dir: str) -> dict[str, dict[int, float]]:
    """Training median of every non-empty band, by column and band."""
    out: dict[str, dict[int, float]] = {c: {} for c in P.BAND_COLUMNS}
    for column, band, _, median in _band_median_rows(spark, data_dir):
        out[column][band] = median
    return out


def _format_edge(x: float, decimals: int) -> str:
    return f"{x:,.{decimals}f}"


def band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labels of the ten bands of each banded column."""
    edges = panel(spark, data_dir).coarse_edges
    rows = []
    for c in P.BAND_COLUMNS:
        e = edges[c]
        dec = 2 if e[-1] < 10 else 0
        fmt = [_format_edge(x, dec) for x in e]
        rows.append((c, 1, f"Lowest 10th (under {fmt[0]})", None, e[0]))
        for k in range(2, P.N_BANDS):
            rows.append((c, k, f"{fmt[k - 2]} to {fmt[k - 1]}", e[k - 2], e[k - 1]))
        rows.append((c, P.N_BANDS, f"Highest 10th (over {fmt[-1]})", e[-1], None))
    return frame(spark, rows, "column_name string, choice int, label string, lower double, upper double")


def parity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted value for each complete full-tier test row."""
    return tier_full(spark, data_dir).where(F.col("is_test")).select("area_id", "Year", "actual", "predicted")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's actual value beside all three tiers' predictions (null where incomplete)."""
    p = panel(spark, data_dir)
    trained = p.trained
    preds = {k: F.when(trained[k].complete(), trained[k].predict_expr()) for k in TIER_ORDER}
    any_complete = trained["minimal"].complete() | trained["coarse"].complete() | trained["full"].complete()
    return p.test.where(any_complete).select(
        "area_id", "Year", finite(F.col(P.TARGET)).alias("actual"),
        *[preds[k].alias(f"pred_{k}") for k in TIER_ORDER])


def example_report(spark: SparkSession, data_dir: str, year: int = 2015,
                   area_ids: list[int] | None = None) -> DataFrame:
    """Rounded actual value and full and minimal predictions for chosen areas in one year."""
    p = panel(spark, data_dir)
    full, minimal = p.trained["full"], p.trained["minimal"]
    rows = p.test.where((F.col("Year") == year) & full.complete() & minimal.complete())
    if area_ids is None:
        rows = rows.orderBy("area_id").limit(3)
    else:
        rows = rows.where(F.col("area_id").isin(list(area_ids)))
    r = rows.select(
        "area_id",
        F.bround(finite(F.col(P.TARGET)), 1).alias("actual"),
        F.bround(full.predict_expr(), 1).alias("full"),
        F.bround(minimal.predict_expr(), 1).alias("minimal"))
    r = r.withColumn("miss_full", F.bround(F.abs(F.col("full") - F.col("actual")), 1)) \
         .withColumn("miss_minimal", F.bround(F.abs(F.col("minimal") - F.col("actual")), 1))
    worst = r.orderBy(F.desc("miss_full"), "area_id").limit(1).select(F.col("area_id").alias("_worst"))
    return (r.join(F.broadcast(worst), F.col("area_id") == F.col("_worst"), "left")
            .withColumn("is_worst", F.col("_worst").isNotNull()).drop("_worst")
            .orderBy(F.desc("actual"), "area_id"))


def country_mean_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training target per canonical country."""
    p = panel(spark, data_dir)
    y = finite(F.col(P.TARGET))
    return (p.train.where(y.isNotNull() & F.col("Country").isNotNull())
            .groupBy("Country").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(y).alias("mean_target")))


def group_mean_baseline_figures(spark: SparkSession, data_dir: str) -> dict:
    p = panel(spark, data_dir)
    y = finite(F.col(P.TARGET))
    means = country_mean_target(spark, data_dir).select("Country", "mean_target")
    test = p.test.where(y.isNotNull()).select("Country", y.alias("y"))
    # Countries are a fixed list, so the means side is small.
    joined = test.join(F.broadcast(means), "Country", "left")
    e = F.col("y") - F.col("mean_target")
    row = joined.agg(F.count(e).alias("n"), F.sum(e * e).alias("sse"),
                     F.count_if(F.col("mean_target").isNull()).alias("nu")).first()
    n = int(row["n"] or 0)
    return {"rmse": (float(row["sse"]) / n) ** 0.5 if n else None, "n_matched": n,
            "n_unmatched": int(row["nu"] or 0)}


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting each test row by its country's mean training target."""
    f = group_mean_baseline_figures(spark, data_dir)
    return frame(spark, [(f["rmse"], f["n_matched"], f["n_unmatched"])],
                 "rmse double, n_matched bigint, n_unmatched bigint")


def benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full tier's test error beside the country-mean baseline and an outside target."""
    model = panel(spark, data_dir).trained["full"].test_rmse
    base = group_mean_baseline_figures(spark, data_dir)["rmse"]
    tgt = P.OUTSIDE_TARGET_RMSE
    rows = [(name, v, (tgt - v) / tgt if v is not None else None)
            for name, v in (("model", model), ("country_mean_baseline", base), ("target", tgt))]
    return frame(spark, rows, "name string, rmse double, margin double")


def tier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of each tier by the month in which a row's current record arrived."""
    parts = [_tier_rows(spark, data_dir, name, [F.trunc(utc_date(F.col("received_at")), "month").alias("month")]).where("is_test")
             .select(F.lit(name).alias("tier"), "month", (F.col("actual") - F.col("predicted")).alias("e")) for name in TIER_ORDER]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("tier", "month").agg(
        F.count("e").alias("n_test"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg("e").alias("mean_error"))


def best_estimate(trained: Mapping[str, TrainedTier]) -> Column:
    """``tier, estimate, half_width`` of the first of full, coarse and minimal whose inputs a row has; null if it has none's.

    ``half_width`` is half the 95% prediction interval of a new observation.
    """
    options = []
    for name in ("full", "coarse", "minimal"):
        t = trained[name]
        design = t.design()
        half = F.lit(t_ppf(0.975, t.fit.df_resid)) * F.sqrt(F.lit(t.fit.s2) * (1 + t.fit.leverage_expr(design)))
        options.append(F.when(t.inputs_complete(), F.struct(F.lit(name).alias("tier"), t.fit.predict_expr(design).alias("estimate"),
                                                            half.alias("half_width"))))
    return F.coalesce(*options)


def estimate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for rows without a life expectancy, each by the most accurate tier whose inputs the row has."""
    p = panel(spark, data_dir)
    rows = p.current.where(finite(F.col(P.TARGET)).isNull())
    return rows.select("area_id", "Year", best_estimate(p.trained).alias("e")).select("area_id", "Year", "e.*")


# ---- Expected results as DuckDB SQL, used by the tests ----

_COARSE_COMPLETE = ("Life_expectancy IS NOT NULL AND Year IS NOT NULL AND Population_mln IS NOT NULL "
                    "AND Schooling IS NOT NULL AND GDP_per_capita > 0 AND Adult_mortality IS NOT NULL "
                    "AND Under_five_deaths IS NOT NULL AND Incidents_HIV IS NOT NULL")

COUNTRY_MEAN_TARGET_SQL = f"""WITH {_CUR}
SELECT Country, count(*) AS n_rows, avg(Life_expectancy) AS mean_target
FROM cur WHERE h % 5 <> 0 AND Life_expectancy IS NOT NULL AND Country IS NOT NULL GROUP BY Country"""

GROUP_MEAN_BASELINE_SQL = f"""WITH {_CUR},
m AS (SELECT Country, avg(Life_expectancy) AS mt FROM cur
      WHERE h % 5 <> 0 AND Life_expectancy IS NOT NULL AND Country IS NOT NULL GROUP BY Country),
t AS (SELECT c.Life_expectancy AS y, m.mt FROM cur c LEFT JOIN m USING (Country)
      WHERE c.h % 5 = 0 AND c.Life_expectancy IS NOT NULL)
SELECT sqrt(avg(CASE WHEN mt IS NOT NULL THEN (y - mt) * (y - mt) END)) AS rmse,
       count(mt) AS n_matched, count(*) - count(mt) AS n_unmatched FROM t"""

QUANTILE_EDGES_SQL = f"""WITH {_CUR},
tr AS (SELECT * FROM cur WHERE h % 5 <> 0 AND {_COARSE_COMPLETE}),
q AS (SELECT 'Adult_mortality' AS column_name, quantile_cont(Adult_mortality, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS e FROM tr
      UNION ALL SELECT 'Under_five_deaths', quantile_cont(Under_five_deaths, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) FROM tr
      UNION ALL SELECT 'Incidents_HIV', quantile_cont(Incidents_HIV, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) FROM tr)
SELECT column_name, CAST(i AS INTEGER) AS i, CAST(e[i] AS DOUBLE) AS edge FROM q, range(1, 10) r(i)"""

_EDGES_CTE = f"""WITH {_CUR},
tr AS (SELECT * FROM cur WHERE h % 5 <> 0 AND {_COARSE_COMPLETE}),
edges AS (SELECT quantile_cont(Adult_mortality, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS am,
                 quantile_cont(Under_five_deaths, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS u5,
                 quantile_cont(Incidents_HIV, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS hiv FROM tr)"""


def _banded_sql(source: str) -> str:
    cols = (("Adult_mortality", "am"), ("Under_five_deaths", "u5"), ("Incidents_HIV", "hiv"))
    return "\nUNION ALL ".join(
        f"SELECT area_id, Year, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, "
        f"CAST(len(list_filter({e}, lambda x: x < {c})) AS INTEGER) AS band FROM {source}, edges WHERE {c} IS NOT NULL"
        for c, e in cols)


ASSIGN_BANDS_SQL = f"""{_EDGES_CTE}
{_banded_sql("cur")}"""

BAND_MEDIANS_SQL = f"""{_EDGES_CTE},
b AS ({_banded_sql("tr")})
SELECT column_name, band, count(*) AS n_rows, CAST(median(value) AS DOUBLE) AS median FROM b GROUP BY column_name, band"""
