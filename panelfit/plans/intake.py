"""Jobs on received records: the current panel, its splits, profiles of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfit import presets as P
from panelfit.functions.text import trim_space
from panelfit.operators.clean import canonical_names, literal_map, value_checks
from panelfit.operators.features import guarded_log, guarded_sqrt, one_hot_levels
from panelfit.operators.revisions import figure_changes
from panelfit.operators.splits import is_test as split_is_test
from panelfit.operators.splits import key_hash
from panelfit.plans.panel import panel, received_by
from panelfit.session import new_shared_dir
from panelfit.sources.tables import read_csv


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, validated row per (area_id, Year), as written to the panel table.

    Exact repeats count once, the latest revision wins (ties to the larger
    record id), null-Year records go to quarantine, out-of-domain figures become
    null with an issue, and names are matched to the canonical list.
    """
    return spark.read.parquet(f"{write_current_panel(spark, data_dir)}/current")


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """A panel kept as CSV files with raw headers: one row for each area and year, as the files have them."""
    kinds = ["area_id long", "Year int", "Area string", "Country string", "Region string",
             *(f"{c} {'int' if c in P.INT_FIGURES else 'double'}" for c in P.FIGURES)]
    return read_csv(spark, path, StructType.fromDDL(", ".join(kinds)))


def write_current_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the current panel and its quarantine below ``path`` (default: a new shared folder)."""
    path, p = path or new_shared_dir(spark, "panel"), panel(spark, data_dir)
    p.clean_table().write.parquet(f"{path}/current")
    p.quarantine.write.parquet(f"{path}/quarantine")
    return path


def panel_as_of(spark: SparkSession, data_dir: str, month: str = "2010-12") -> DataFrame:
    """The current panel as it stood at the end of a calendar month of arrival, written yyyy-mm, in UTC.

    Only records that had arrived by then take part, so records that came later never change the result.
    """
    return received_by(panel(spark, data_dir), month).clean_table()


def panel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's change log: every figure that a later record revised, with its value before and after.

    A key's first record with its changes applied in order has the figures of the current panel.
    """
    figures, _ = value_checks(P.FIGURES, P.INT_FIGURES, P.ZERO_INVALID)
    return figure_changes(panel(spark, data_dir).records.where("Year is not null"), P.KEY, "received_at", "record_id", figures)


def country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year, as written to its table: summed population, and means weighted by population.

    A figure's mean covers the areas that have both the figure and a population. Areas whose country
    isn't in the list of countries are left out.
    """
    p = panel(spark, data_dir)
    flags, weight = list(P.INT_FIGURES), F.col("Population_mln")
    means = [F.try_divide(F.sum(F.col(c) * weight), F.sum(F.when(F.col(c).isNotNull(), weight))).alias(c)
             for c in P.FIGURES if c not in (*flags, "Population_mln")]
    rolled = (p.current.where("Country is not null").groupBy("Country", "Year")
              .agg(F.count(F.lit(1)).alias("n_areas"), F.sum(weight).alias("Population_mln"), *means))
    known = p.countries.select("Country", "Region", F.col(flags[0]).cast("int").alias(flags[0]))
    path = new_shared_dir(spark, "country_panel")
    (rolled.join(F.broadcast(known), "Country").withColumn(flags[1], 1 - F.col(flags[0]))  # countries are a fixed list
     .select("Country", "Year", "Region", "n_areas", *P.FIGURES).write.parquet(path))
    return spark.read.parquet(path)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the current rows by a hash of the key."""
    return panel(spark, data_dir).current.select("area_id", "Year", "h", "is_test")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds over the training rows from a second, salted hash of the key."""
    return panel(spark, data_dir).train.select("area_id", "Year", "fold")


def group_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = panel(spark, data_dir).current.where(F.col("Country").isNotNull())
    return cur.select("area_id", "Year", "Country",
                      split_is_test(key_hash([F.col("Country")])).alias("is_test"))


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out split by country: every row of a country lies on one side."""
    return group_split_rows(spark, data_dir)


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries seen on both sides of the row split and of the country split."""
    cur = panel(spark, data_dir).current.where(F.col("Country").isNotNull())
    by_row = cur.select("Country", F.col("is_test").alias("t_row"))
    both = by_row.withColumn("t_group", split_is_test(key_hash([F.col("Country")])))
    per = both.groupBy("Country").agg(
        F.max(F.col("t_row").cast("int")).alias("row_test"), F.min(F.col("t_row").cast("int")).alias("row_min"),
        F.max(F.col("t_group").cast("int")).alias("grp_test"), F.min(F.col("t_group").cast("int")).alias("grp_min"))
    out = per.agg(
        F.count_if(F.col("row_min") == 0).alias("rt"), F.count_if(F.col("row_test") == 1).alias("rs"),
        F.count_if((F.col("row_min") == 0) & (F.col("row_test") == 1)).alias("ro"),
        F.count_if(F.col("grp_min") == 0).alias("gt"), F.count_if(F.col("grp_test") == 1).alias("gs"),
        F.count_if((F.col("grp_min") == 0) & (F.col("grp_test") == 1)).alias("go"))
    return out.select(F.explode(F.array(
        F.struct(F.lit("row").alias("split"), F.col("rt").cast("bigint").alias("n_train_countries"),
                 F.col("rs").cast("bigint").alias("n_test_countries"), F.col("ro").cast("bigint").alias("n_overlap")),
        F.struct(F.lit("group").alias("split"), F.col("gt").cast("bigint").alias("n_train_countries"),
                 F.col("gs").cast("bigint").alias("n_test_countries"), F.col("go").cast("bigint").alias("n_overlap")),
    )).alias("r")).select("r.*")


def region_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored region spellings, their row counts and the canonical region each matches."""
    p = panel(spark, data_dir)
    regions, _ = canonical_names(p.countries)
    counts = p.records.groupBy("Region").agg(F.count(F.lit(1)).alias("n_rows"))
    canon = literal_map(regions)[F.lower(trim_space(F.col("Region")))]
    return counts.select(F.col("Region").alias("region"), canon.alias("canonical"), "n_rows")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct areas and countries, and the year range of the current panel."""
    p = panel(spark, data_dir)
    n_cols = len(p.records.columns)
    return p.current.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"),
        F.count_distinct("area_id").alias("n_areas"), F.count_distinct("Country").alias("n_countries"),
        F.min("Year").cast("int").alias("year_min"), F.max("Year").cast("int").alias("year_max"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows in key order (a top-k, not a full sort)."""
    return panel(spark, data_dir).clean_table().orderBy("area_id", "Year").limit(n)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw records (NaN counts as missing), largest first."""
    rec = panel(spark, data_dir).records
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in rec.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = rec.agg(*aggs)
    long = wide.unpivot(["_n"], [f.name for f in rec.schema.fields], "column_name", "n_missing")
    return (long.where(F.col("n_missing") > 0)
            .select("column_name", F.col("n_missing").cast("bigint"),
                    (F.col("n_missing") / F.col("_n")).alias("share"))
            .orderBy(F.desc("n_missing"), "column_name"))


def log_sqrt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded logs and square root of the skewed inputs for every stored record."""
    rec = panel(spark, data_dir).records
    return rec.select(
        "record_id",
        guarded_log(F.col("GDP_per_capita")).alias("GDP_per_capita_log"),
        guarded_log(F.col("Infant_deaths")).alias("Infant_deaths_log"),
        guarded_log(F.col("Population_mln")).alias("Population_mln_log"),
        guarded_sqrt(F.col("Adult_mortality")).alias("Adult_mortality_sqrt"))


def one_hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dummies in long form; levels are sorted, the first is the baseline."""
    cur = panel(spark, data_dir).current
    levels = one_hot_levels(cur, "Region_level")
    # One literal, however many levels were stored.
    each = cur.select("area_id", "Year", "Region_level", F.explode(F.lit(levels[1:]).cast("array<string>")).alias("_level"))
    return each.select("area_id", "Year", F.concat(F.lit("Region_"), "_level").alias("dummy"),
                       F.when(F.col("Region_level") == F.col("_level"), 1.0).otherwise(0.0).alias("value"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of population and schooling, each side of the split by its own statistics."""
    cur = panel(spark, data_dir).current
    stats = cur.groupBy("is_test").agg(*[e for c in P.SCALED for e in (
        F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd"))])
    joined = cur.join(F.broadcast(stats), "is_test")
    zs = [F.when(F.col(f"{c}_sd") != 0, (F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_sd")).alias(f"{c}_z")
          for c in P.SCALED]
    return joined.select("area_id", "Year", "is_test", *zs)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and schooling scaled to [0, 1] over the current panel.

    One small aggregate finds the ranges; they enter the projection as literals.
    """
    cur = panel(spark, data_dir).current
    st = cur.agg(*[e for c in P.SCALED for e in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))]).first()
    cols = []
    for c in P.SCALED:
        lo, hi = st[f"{c}_min"], st[f"{c}_max"]
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(None).cast("double").alias(f"{c}_scaled"))
        else:
            cols.append(((F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(f"{c}_scaled"))
    return cur.select("area_id", "Year", *cols)


# ---- Expected results as DuckDB SQL, used by the tests ----

def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _clean_figure_sql(c: str) -> tuple[str, str]:
    if c in P.INT_FIGURES:
        return f"CASE WHEN w.{c} < 0 THEN NULL ELSE w.{c} END AS {c}", f"CASE WHEN w.{c} < 0 THEN 'bad_value:{c}' END"
    bad = f"(w.{c} < 0 OR isinf(w.{c})" + (f" OR w.{c} = 0)" if c in P.ZERO_INVALID else ")")
    return (f"CASE WHEN isnan(w.{c}) OR {bad} THEN NULL ELSE w.{c} END AS {c}",
            f"CASE WHEN NOT isnan(w.{c}) AND {bad} THEN 'bad_value:{c}' END")


_FIG_SQL = [_clean_figure_sql(c) for c in P.FIGURES]

# Current panel rows: latest record per key, cleaned values, canonical names.
CURRENT_PANEL_CTE = f"""
canon_region AS (SELECT DISTINCT Region AS canonical FROM countries),
canon_country AS (SELECT Country AS canonical, lower(nfc_normalize({_trim_sql('Country')})) AS ckey FROM countries),
valid AS (SELECT * FROM area_years WHERE Year IS NOT NULL),
nrec AS (SELECT area_id, Year, count(DISTINCT record_id) AS n_records FROM valid GROUP BY area_id, Year),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_id, Year
                                                  ORDER BY received_at DESC, record_id DESC) AS rn
                       FROM valid) WHERE rn = 1),
cur AS (
  SELECT w.area_id, w.Year, w.record_id, w.Area, cc.canonical AS Country, cr.canonical AS Region,
         {', '.join(f for f, _ in _FIG_SQL)},
         w.received_at, CAST(n.n_records AS INTEGER) AS n_records,
         list_sort(list_distinct(list_filter([{', '.join(i for _, i in _FIG_SQL)},
             CASE WHEN cr.canonical IS NULL THEN 'unknown_region' END,
             CASE WHEN cc.canonical IS NULL THEN 'unknown_country' END], lambda x: x IS NOT NULL))) AS issues,
         coalesce(cr.canonical, {_trim_sql('w.Region')}) AS Region_level,
         CAST(('0x' || substr(md5(concat_ws('|', '42', w.area_id, w.Year)), 1, 8)) AS BIGINT) AS h
  FROM win w JOIN nrec n USING (area_id, Year)
  LEFT JOIN canon_region cr ON lower({_trim_sql('w.Region')}) = lower(cr.canonical)
  LEFT JOIN canon_country cc ON lower(nfc_normalize({_trim_sql('w.Country')})) = cc.ckey
)"""

CLEAN_PANEL_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT area_id, Year, record_id, Area, Country, Region, {', '.join(P.FIGURES)},
       CAST(received_at AS TIMESTAMP) AS received_at, n_records, issues
FROM cur"""

HOLDOUT_SPLIT_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT area_id, Year, h, (h % 5 = 0) AS is_test FROM cur"""

KFOLD_ASSIGN_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT area_id, Year,
       CAST(CAST(('0x' || substr(md5(concat_ws('|', '42', 'fold', area_id, Year)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM cur WHERE h % 5 <> 0"""

GROUP_SPLIT_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT area_id, Year, Country,
       (CAST(('0x' || substr(md5(concat_ws('|', '42', Country)), 1, 8)) AS BIGINT) % 5 = 0) AS is_test
FROM cur WHERE Country IS NOT NULL"""

TABLE_OVERVIEW_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT count(*) AS n_rows, 26 AS n_columns, count(DISTINCT area_id) AS n_areas,
       count(DISTINCT Country) AS n_countries, CAST(min(Year) AS INTEGER) AS year_min,
       CAST(max(Year) AS INTEGER) AS year_max
FROM cur"""

REGION_LEVELS_SQL = f"""WITH canon AS (SELECT DISTINCT Region AS canonical FROM countries)
SELECT a.Region AS region, c.canonical, count(*) AS n_rows
FROM area_years a LEFT JOIN canon c ON lower({_trim_sql('a.Region')}) = lower(c.canonical)
GROUP BY a.Region, c.canonical"""

LOG_SQRT_FEATURES_SQL = """
SELECT record_id,
  CASE WHEN GDP_per_capita > 0 AND NOT isinf(GDP_per_capita) AND NOT isnan(GDP_per_capita) THEN ln(GDP_per_capita) END AS GDP_per_capita_log,
  CASE WHEN Infant_deaths > 0 AND NOT isinf(Infant_deaths) AND NOT isnan(Infant_deaths) THEN ln(Infant_deaths) END AS Infant_deaths_log,
  CASE WHEN Population_mln > 0 AND NOT isinf(Population_mln) AND NOT isnan(Population_mln) THEN ln(Population_mln) END AS Population_mln_log,
  CASE WHEN Adult_mortality >= 0 AND NOT isinf(Adult_mortality) AND NOT isnan(Adult_mortality) THEN sqrt(Adult_mortality) END AS Adult_mortality_sqrt
FROM area_years"""

MIN_MAX_SCALE_SQL = f"""WITH {CURRENT_PANEL_CTE},
st AS (SELECT min(Population_mln) AS p0, max(Population_mln) AS p1, min(Schooling) AS s0, max(Schooling) AS s1 FROM cur)
SELECT area_id, Year,
  CASE WHEN p1 <> p0 THEN (Population_mln - p0) / (p1 - p0) END AS Population_mln_scaled,
  CASE WHEN s1 <> s0 THEN (Schooling - s0) / (s1 - s0) END AS Schooling_scaled
FROM cur, st"""

STANDARDIZE_FEATURES_SQL = f"""WITH {CURRENT_PANEL_CTE},
sp AS (SELECT *, (h % 5 = 0) AS is_test FROM cur),
st AS (SELECT is_test, avg(Population_mln) AS pm, stddev_pop(Population_mln) AS ps,
              avg(Schooling) AS sm, stddev_pop(Schooling) AS ss FROM sp GROUP BY is_test)
SELECT area_id, Year, sp.is_test,
  CASE WHEN ps <> 0 THEN (Population_mln - pm) / ps END AS Population_mln_z,
  CASE WHEN ss <> 0 THEN (Schooling - sm) / ss END AS Schooling_z
FROM sp JOIN st USING (is_test)"""

_RAW_COLUMNS = ("record_id", "area_id", "Area", "Country", "Region", "Year", *P.FIGURES, "source", "received_at")

NULL_COUNTS_SQL = "WITH t AS (SELECT count(*) AS n FROM area_years),\nm AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in P.FIGURES and c not in P.INT_FIGURES else "") + ") AS n_missing FROM area_years"
    for c in _RAW_COLUMNS) + ")\nSELECT column_name, n_missing, n_missing / n AS share FROM m, t WHERE n_missing > 0"

ONE_HOT_REGIONS_SQL = f"""WITH {CURRENT_PANEL_CTE},
lv AS (SELECT DISTINCT Region_level AS lv FROM cur WHERE Region_level IS NOT NULL),
nb AS (SELECT lv FROM lv WHERE lv <> (SELECT min(lv) FROM lv))
SELECT area_id, Year, 'Region_' || lv AS dummy, CASE WHEN Region_level = lv THEN 1.0 ELSE 0.0 END AS value
FROM cur, nb"""

PREVIEW_ROWS_SQL = CLEAN_PANEL_SQL + "\nORDER BY area_id, Year LIMIT 5"

_CHANGED_SQL = " UNION ALL ".join(
    f"SELECT area_id, Year, record_id, old.record_id AS old_record_id, received_at, '{c}' AS column_name, "
    f"CAST(old.{c} AS DOUBLE) AS old_value, CAST({c} AS DOUBLE) AS new_value FROM revised WHERE old.{c} IS DISTINCT FROM {c}" for c in P.FIGURES)

PANEL_CHANGES_SQL = f"""WITH kept AS (SELECT DISTINCT w.area_id, w.Year, w.record_id, w.received_at, {', '.join(f for f, _ in _FIG_SQL)}
  FROM area_years w WHERE w.Year IS NOT NULL),
revised AS (SELECT * FROM (SELECT *, lag(kept) OVER (PARTITION BY area_id, Year ORDER BY received_at, record_id) AS old FROM kept)
  WHERE old IS NOT NULL)
{_CHANGED_SQL}"""
