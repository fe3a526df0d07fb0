"""Scoring requests: routing by consent, validation, band decoding, defaults and scores.

Checks, routing and band decoding are one projection over the request rows, with
band medians and panel ranges as literals; each request's design row then meets
the coefficients of its own tier. So scoring a request table needs no join and no
shuffle beyond dropping repeated requests.
"""

from __future__ import annotations


from collections.abc import Iterator
from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit import presets as P
from panelfit.functions import distributions as dist
from panelfit.functions.columns import stage, texts_where, utc_date
from panelfit.functions.text import answer_valid, means_yes, strict_number, trim_space
from panelfit.operators.clean import literal_map, canonical_names
from panelfit.operators.distances import distribution_distances
from panelfit.operators.quantiles import to_long
from panelfit.plans.models import Models
from panelfit.plans.panel import panel
from panelfit.plans.profile import column_ranges
from panelfit.plans.tiers import band_median_map, trained_models
from panelfit.session import new_shared_dir
from panelfit.sources.tables import read_table

BAND_PATTERN = r"^(10|[1-9])$"


def route(consent: Column, share_ranges: Column) -> Column:
    """'full' with consent, else 'coarse' when ranges may be shared, else 'minimal'."""
    return (F.when(means_yes(consent), F.lit("full"))
            .when(means_yes(share_ranges), F.lit("coarse"))
            .otherwise(F.lit("minimal")))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (a request sent twice arrives as identical rows)."""
    return requests.dropDuplicates(["request_id"])


def route_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier each request's consent answers allow."""
    req = distinct_requests(read_table(spark, data_dir, "score_requests"))
    return req.select("request_id", route(F.col("consent"), F.col("share_ranges")).alias("tier"))


VALID_COLUMNS = ["request_id", "tier", "Region", *P.REQUEST_NUMBERS, *P.REQUEST_BANDS, "valid", "reasons"]


def _asked(tier: Column, column: str) -> Column:
    tiers = [t for t, cols in P.TIER_INPUTS.items() if column in cols]
    return tier.isin(*tiers)


def validated(requests: DataFrame, regions: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Parsed, canonical inputs of each request with its tier, validity and sorted reasons, and the columns to ``keep``."""
    req = distinct_requests(requests)
    # Parse once into plain columns; the checks below read those columns.
    parsed = req.select(
        "request_id", *keep, route(F.col("consent"), F.col("share_ranges")).alias("tier"),
        answer_valid(F.col("consent")).alias("_consent_ok"),
        answer_valid(F.col("share_ranges")).alias("_share_ok"),
        literal_map(regions)[F.lower(trim_space(F.col("Region")))].alias("Region"),
        *[strict_number(F.col(c)).alias(f"_n_{c}") for c in P.REQUEST_NUMBERS],
        *[trim_space(F.col(f"{c}_band")).alias(f"_b_{c}") for c in P.BAND_COLUMNS])
    t = F.col("tier")
    reasons = {"bad_consent": ~F.col("_consent_ok"), "bad_share_ranges": ~F.col("_share_ok"), "bad_region": F.col("Region").isNull()}
    out = {"request_id": F.col("request_id"), "tier": t, "Region": F.col("Region")}
    for c in P.REQUEST_NUMBERS:
        asked = _asked(t, c)
        v = F.col(f"_n_{c}")
        out[c] = F.when(asked, v)
        reasons[f"bad_number:{c}"] = asked & v.isNull()
        bad = None
        if c in P.REQUEST_POSITIVE:
            bad = v <= 0
        elif c in P.REQUEST_NONNEGATIVE:
            bad = v < 0
        elif c in P.REQUEST_FLAGS:
            bad = ~v.isin(0.0, 1.0)
        if bad is not None:
            reasons[f"out_of_domain:{c}"] = asked & v.isNotNull() & bad
    for c in P.BAND_COLUMNS:
        col = f"{c}_band"
        asked = t == "coarse"
        txt = F.col(f"_b_{c}")
        n = F.when(txt.rlike(BAND_PATTERN), txt.cast("int"))
        ok = F.coalesce(n.between(1, P.N_BANDS), F.lit(False))
        out[col] = F.when(asked & ok, n)
        reasons[f"bad_band:{col}"] = asked & ~ok
    staged = parsed.select(*keep, *[v.alias(k) for k, v in out.items()], texts_where(reasons).alias("reasons"))
    return staged.withColumn("valid", F.size("reasons") == 0).select(*VALID_COLUMNS, *keep)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and check raw scoring requests; invalid ones carry every reason."""
    p = panel(spark, data_dir)
    regions, _ = canonical_names(p.countries)
    v = validated(read_table(spark, data_dir, "score_requests"), regions)
    return v.select(*VALID_COLUMNS)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the figures of each month's valid requests lie from those of the panel, by month of arrival in UTC."""
    p = panel(spark, data_dir)
    figures = [c for c in P.REQUEST_NUMBERS if c not in ("Year", *P.REQUEST_FLAGS)]
    valid = validated(read_table(spark, data_dir, "score_requests"), canonical_names(p.countries)[0], ["received_at"]).where("valid")
    asked = to_long(valid.withColumn("month", F.trunc(utc_date(F.col("received_at")), "month")), figures, ["month"])
    return distribution_distances(asked, to_long(p.current, figures), "month").withColumnRenamed("n", "n_requests")


def _median_lookup(meds: Mapping[int, float], band: Column) -> Column:
    expr = None
    for b, v in sorted(meds.items()):
        expr = F.when(band == b, F.lit(v)) if expr is None else expr.when(band == b, F.lit(v))
    return expr if expr is not None else F.lit(None).cast("double")


def decode_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median of the chosen band for each valid band choice of each coarse request."""
    p = panel(spark, data_dir)
    regions, _ = canonical_names(p.countries)
    v = validated(read_table(spark, data_dir, "score_requests"), regions).where(F.col("tier") == "coarse")
    meds = band_median_map(spark, data_dir)
    items = []
    for c in P.BAND_COLUMNS:
        choice = F.col(f"{c}_band")
        band = choice - 1
        value = _median_lookup(meds[c], band)
        items.append(F.when(choice.isNotNull(), F.struct(
            F.lit(c).alias("column_name"), choice.cast("int").alias("choice"), band.cast("int").alias("band"),
            value.alias("value"), value.isNull().alias("empty_band"))))
    return v.select("request_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d")).select(
        "request_id", "d.column_name", "d.choice", "d.band", "d.value", "d.empty_band")


def fill_and_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing inputs take the panel median; every input is clamped to the panel's range."""
    ranges = {r["column_name"]: r for r in column_ranges(spark, data_dir).collect()}
    req = distinct_requests(read_table(spark, data_dir, "score_requests"))
    t = route(F.col("consent"), F.col("share_ranges"))
    items = []
    for c in P.REQUEST_NUMBERS:
        r = ranges[c]
        med, lo, hi = r["median"], r["min"], r["max"]
        v = strict_number(F.col(c))
        filled = F.coalesce(v, F.lit(med))
        clamped = F.least(F.greatest(filled, F.lit(lo)), F.lit(hi))
        items.append(F.when(_asked(t, c), F.struct(
            F.lit(c).alias("column_name"), clamped.alias("value"), v.isNull().alias("filled"),
            (clamped != filled).alias("clamped"))))
    return req.select("request_id", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("d")).select(
        "request_id", "d.column_name", "d.value", "d.filled", "d.clamped")


def _scorer(models: Models):
    """Task function: estimate, half-width and test error of each request from the design row of its own tier.

    Every row is summed on its own, so its result doesn't depend on the rows that come with it.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiers = np.array(batch["tier"].to_pylist(), object)
            estimate, half, rmse = (np.full(len(batch), np.nan) for _ in range(3))
            valid = batch["_x"].is_valid().to_numpy(zero_copy_only=False)
            for name, t in models.tiers.items():
                own = np.flatnonzero(valid & (tiers == name))
                x = batch["_x"].take(pa.array(own)).flatten().to_numpy().reshape(len(own), len(t.fit.coef))
                estimate[own] = t.fit.const + (x * t.fit.coef).sum(1)
                away = x - t.fit.mean_x
                leverage = 1 / t.fit.n + sum(((away * row).sum(1) ** 2 for row in t.fit.lev_rows), np.zeros(len(own)))
                if t.fit.df_resid > 0:
                    half[own] = dist.t_ppf(0.975, t.fit.df_resid) * np.sqrt(t.fit.s2 * (1 + leverage))
                if t.n_test:
                    rmse[own] = t.test_rmse
            numbers = [pa.array(v, from_pandas=True) for v in (estimate, half, rmse)]
            outcome = pa.array(np.where(valid, "scored", "rejected").tolist(), pa.string())
            yield pa.record_batch([batch["request_id"], batch["tier"], *numbers, batch["reasons"], outcome],
                                  ["request_id", "tier", "estimate", "half_width", "tier_rmse", "reasons", "outcome"])

    return score


def score_frame(models: Models, valid_rows: DataFrame) -> DataFrame:
    """``OUTCOMES`` for validated requests, one row each; a request passes through its own tier only."""
    empty, decoded = {}, []
    for c in P.BAND_COLUMNS:
        value = _median_lookup(models.medians[c], F.col(f"{c}_band") - 1)
        decoded.append(value.alias(f"_dec_{c}"))
        empty[f"empty_band:{c}"] = (F.col("tier") == "coarse") & F.col(f"{c}_band").isNotNull() & value.isNull()
    staged = stage(valid_rows.select("*", *decoded, F.sort_array(F.concat("reasons", texts_where(empty))).alias("_reasons")))
    row = F.lit(None).cast("array<double>")
    for name, t in models.tiers.items():
        cols = {c: F.col(c) for c in (*P.REQUEST_NUMBERS, "Region")}
        if t.spec.banded:
            cols.update({c: F.col(f"_dec_{c}") for c in P.BAND_COLUMNS})
        row = F.when(F.col("tier") == name, F.array(*[x.cast("double") for x in t.design(cols).values()])).otherwise(row)
    return (staged.select("request_id", "tier", F.col("_reasons").alias("reasons"), F.when(F.size("_reasons") == 0, row).alias("_x"))
            .mapInArrow(_scorer(models), OUTCOMES))


OUTCOMES = ("request_id long, tier string, estimate double, half_width double, tier_rmse double, reasons array<string>, outcome string")


def write_outcomes(models: Models, requests: DataFrame, path: str, mode: str = "error") -> None:
    """Check and score requests in one pass; scored and rejected ones go to partitions of the table at ``path``."""
    score_frame(models, validated(requests, models.regions)).write.mode(mode).partitionBy("outcome").parquet(path)


def scored_in(spark: SparkSession, path: str) -> DataFrame:
    """The scored requests of a table of outcomes."""
    return (spark.read.schema(OUTCOMES).parquet(path).where("outcome = 'scored'")
            .select("request_id", "tier", "estimate", "half_width", "tier_rmse"))


def rejected_in(spark: SparkSession, path: str) -> DataFrame:
    """The rejected requests of a table of outcomes, with every reason."""
    return spark.read.schema(OUTCOMES).parquet(path).where("outcome = 'rejected'").select("request_id", "tier", "reasons")


def write_scored_requests(spark: SparkSession, data_dir: str, path: str | None = None, models: Models | None = None) -> str:
    """Write the outcome of every request at ``path`` (default: a new shared folder).

    Without ``models``, such as ``load_models`` gives, those trained on the folder's panel are used.
    """
    path = path or new_shared_dir(spark, "scores")
    write_outcomes(models or trained_models(spark, data_dir), read_table(spark, data_dir, "score_requests"), path)
    return path


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, 95% prediction half-width and tier test error for each valid request, as written to the score table."""
    return scored_in(spark, write_scored_requests(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, with every reason, as written to the score table."""
    return rejected_in(spark, write_scored_requests(spark, data_dir))


# ---- Expected results as DuckDB SQL, used by the tests ----
ROUTE_TIER_SQL = """
SELECT DISTINCT request_id,
  CASE WHEN lower(regexp_replace(consent, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes') THEN 'full'
       WHEN lower(regexp_replace(share_ranges, '^\\s+|\\s+$', '', 'g')) IN ('y', 'yes') THEN 'coarse'
       ELSE 'minimal' END AS tier
FROM score_requests"""
