"""Profiles of the current panel: summaries, ranges, correlations, skew, modes, densities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelfit import presets as P
from panelfit.operators.moments import pair_histograms, pairwise_correlations
from panelfit.operators.quantiles import approx_quantiles, exact_quantiles, to_long
from panelfit.plans.common import frame
from panelfit.plans.intake import CURRENT_PANEL_CTE as _CUR
from panelfit.plans.panel import panel

NUMERIC = list(P.NUMERIC_COLUMNS)


def _long(spark: SparkSession, data_dir: str, cols=NUMERIC, keys=()) -> DataFrame:
    return to_long(panel(spark, data_dir).current, cols, keys)


def _every(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per column, so that a column without values still has a result."""
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per column."""
    long = _long(spark, data_dir)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").pivot("i", [1, 2, 3]).agg(F.first("quantile"))
    qw = qw.select("column_name", F.col("1").alias("q25"), F.col("2").alias("q50"), F.col("3").alias("q75"))
    return _every(spark, NUMERIC).join(stats, "column_name", "left").join(qw, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def _ranges(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    long = _long(spark, data_dir)
    mm = long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    if approximate:
        med = approx_quantiles(long, ["column_name"], "value", [0.5], rank_error=0.001)
    else:
        med = exact_quantiles(long, ["column_name"], "value", [0.5])
    return (_every(spark, NUMERIC).join(mm, "column_name", "left").join(med.select("column_name", F.col("quantile").alias("median")),
                                                       "column_name", "left")
            .select("column_name", "median", "min", "max"))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, minimum and maximum of every numeric column (the request defaults and bounds)."""
    return _ranges(spark, data_dir, approximate=False)


def approx_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median within a bounded rank error, exact minimum and maximum, for very large panels."""
    return _ranges(spark, data_dir, approximate=True)


def approx_distinct_entities(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct areas, area-years and records, and the exact row count.

    Mergeable sketches with 2^16 buckets (relative standard error about 0.4%)
    are built per task and merged; their buffers are compact binaries, so three
    of them in one aggregate stay small.  An area-year is sketched through a
    64-bit hash of its two parts.
    """
    rec = panel(spark, data_dir).records
    area_year = F.when(F.col("Year").isNotNull(), F.xxhash64("area_id", "Year"))
    sketches = rec.agg(
        F.hll_sketch_agg(F.col("area_id"), lg_config_k).alias("a"),
        F.hll_sketch_agg(area_year, lg_config_k).alias("ay"),
        F.hll_sketch_agg(F.col("record_id"), lg_config_k).alias("r"),
        F.count(F.lit(1)).alias("n_rows"))
    return sketches.select(
        F.hll_sketch_estimate("a").alias("n_areas"), F.hll_sketch_estimate("ay").alias("n_area_years"),
        F.hll_sketch_estimate("r").alias("n_records"), "n_rows")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over pairwise-complete rows.

    One pass: each task forms the pairwise-complete counts, sums and
    cross-products with matrix products over its batches; only k x k partial
    matrices are shuffled.
    """
    p = panel(spark, data_dir)
    cols = NUMERIC
    n, r = pairwise_correlations(p.current, cols, p.means)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            rv = None if np.isnan(r[i, j]) else (1.0 if i == j else float(r[i, j]))
            rows.append((a, b, int(n[i, j]), rv))
    return frame(spark, rows, "col_a string, col_b string, n_pairs bigint, r double")


def transformed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation with the target of raw, square-root, cube-root and log forms of skewed inputs."""
    cur = panel(spark, data_dir).current
    y = F.col(P.TARGET)
    items = []
    for c in P.SKEWED:
        x = F.col(c).cast("double")
        ok = (x > 0) & y.isNotNull()
        for name, t in (("raw", x), ("sqrt", F.sqrt(x)), ("cbrt", F.cbrt(x)), ("log", F.ln(x))):
            items.append(F.when(ok, F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("transform"),
                                             t.alias("x"), y.alias("y"))))
    long = cur.select(F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("p")).select("p.*")
    st = long.groupBy("column_name", "transform").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"))
    forms = _every(spark, list(P.SKEWED)).withColumn("transform", F.explode(F.array(*map(F.lit, ("raw", "sqrt", "cbrt", "log")))))
    return forms.join(st, ["column_name", "transform"], "left").select(
                     "column_name", "transform", F.coalesce("n", F.lit(0)).alias("n"),
                     F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                            F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("r"))


def target_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns ranked by signed correlation with the target, largest first."""
    cm = correlation_matrix(spark, data_dir).where((F.col("col_b") == P.TARGET) & F.col("r").isNotNull())
    # One row per numeric column: a small, fixed-size ranking.
    w = Window.orderBy(F.desc("r"), F.asc("col_a"))
    return cm.select(F.col("col_a").alias("column_name"), "r", F.row_number().over(w).cast("int").alias("rank"))


def collinear_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of candidate inputs whose absolute correlation reaches ``threshold``."""
    cm = correlation_matrix(spark, data_dir)
    return cm.where((F.col("col_a") < F.col("col_b")) & (F.col("col_a") != P.TARGET) &
                    (F.col("col_b") != P.TARGET) & (F.abs(F.col("r")) >= threshold)).select(
        "col_a", "col_b", "r", "n_pairs")


def skew_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-adjusted skewness of positive inputs before and after a natural log."""
    long = _long(spark, data_dir, list(P.SKEW_SCREEN)).where(F.col("value") > 0)
    st = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.skewness("value").alias("g_raw"), F.skewness(F.ln("value")).alias("g_log"),
        F.var_pop("value").alias("v_raw"), F.var_pop(F.ln("value")).alias("v_log"))
    n = F.col("n").cast("double")
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    return _every(spark, list(P.SKEW_SCREEN)).join(st, "column_name", "left").select(
                     "column_name", F.coalesce("n", F.lit(0)).alias("n"),
                     F.when((F.col("n") >= 3) & (F.col("v_raw") > 0), F.col("g_raw") * adj).alias("skew_raw"),
                     F.when((F.col("n") >= 3) & (F.col("v_log") > 0), F.col("g_log") * adj).alias("skew_log"))


def modal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each numeric column (ties to the smaller) and its share of values."""
    long = _long(spark, data_dir)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("column_name").agg(
        F.max(F.struct(F.col("c"), (-F.col("value")).alias("neg"))).alias("m"), F.sum("c").alias("total"))
    return best.select("column_name", (-F.col("m.neg")).alias("mode"), F.col("m.c").alias("n_mode"),
                       (F.col("m.c") / F.col("total")).alias("share"))


def pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts of every pair of numeric columns over rows where both are present."""
    cur = panel(spark, data_dir).current
    return pair_histograms(cur, sorted(NUMERIC), bins)


# ---- Expected results as DuckDB SQL, used by the tests ----


def _per_column(template: str, cols=NUMERIC) -> str:
    return "\nUNION ALL ".join(template.format(c=c) for c in cols)


DESCRIBE_COLUMNS_SQL = f"""WITH {_CUR}
""" + _per_column(
    "SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    "CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    "quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    "CAST(max({c}) AS DOUBLE) AS max FROM cur")

COLUMN_RANGES_SQL = f"""WITH {_CUR}
""" + _per_column(
    "SELECT '{c}' AS column_name, CAST(median({c}) AS DOUBLE) AS median, CAST(min({c}) AS DOUBLE) AS min, "
    "CAST(max({c}) AS DOUBLE) AS max FROM cur")

SKEW_SCREEN_SQL = f"""WITH {_CUR}
""" + _per_column(
    "SELECT '{c}' AS column_name, count({c}) AS n, skewness({c}) AS skew_raw, skewness(ln({c})) AS skew_log "
    "FROM cur WHERE {c} > 0", P.SKEW_SCREEN)

MODAL_SHARE_SQL = f"""WITH {_CUR},
long AS (""" + _per_column("SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM cur WHERE {c} IS NOT NULL") + """),
counts AS (SELECT column_name, v, count(*) AS c FROM long GROUP BY column_name, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v ASC) AS rn,
                  sum(c) OVER (PARTITION BY column_name) AS total FROM counts)
SELECT column_name, v AS mode, c AS n_mode, c / total AS share FROM ranked WHERE rn = 1"""

TRANSFORMED_CORRELATION_SQL = f"""WITH {_CUR}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS transform, count(*) AS n, corr({e}, Life_expectancy) AS r "
    f"FROM cur WHERE {c} > 0 AND Life_expectancy IS NOT NULL"
    for c in P.SKEWED for t, e in (("raw", c), ("sqrt", f"sqrt({c})"), ("cbrt", f"cbrt({c})"), ("log", f"ln({c})")))

CORRELATION_MATRIX_SQL = f"""WITH {_CUR}
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) AS n_pairs, "
    f"CASE WHEN '{a}' = '{b}' AND corr({a}, {b}) IS NOT NULL THEN 1.0 ELSE corr({a}, {b}) END AS r FROM cur"
    for a in NUMERIC for b in NUMERIC)

TARGET_CORRELATION_RANK_SQL = f"""WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS column_name, r, CAST(row_number() OVER (ORDER BY r DESC, col_a) AS INTEGER) AS rank
FROM m WHERE col_b = '{P.TARGET}' AND r IS NOT NULL"""

COLLINEAR_PAIRS_SQL = f"""WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a, col_b, r, n_pairs FROM m
WHERE col_a < col_b AND col_a <> '{P.TARGET}' AND col_b <> '{P.TARGET}' AND abs(r) >= 0.9"""
