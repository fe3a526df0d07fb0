"""The current panel of a data folder and the three trained tier models.

:class:`Panel` resolves received records into one current row
per (area_id, Year), attaches the hash splits and persists the result, since
nearly every job starts from it.  ``trained`` fits the three disclosure tiers:
one exact-quantile job for the coarse edges, one moments aggregate for all
three tiers together, and one aggregate that scores all tiers on the test rows.
Instances are reused per session and folder, so a series of jobs pays for the
clean-up and the fits once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit import presets as P
from panelfit.operators.clean import clean_records
from panelfit.operators.features import BatchDesigns, TierSpec, design_inputs
from panelfit.operators.moments import Moments, design_moments
from panelfit.operators.ols import OLSFit, fit_ols
from panelfit.operators.quantiles import exact_quantiles, to_long
from panelfit.operators.splits import fold_of, is_test, key_hash
from panelfit.sources.files import stamp
from panelfit.sources.tables import read_table

DECILES = [i / P.N_BANDS for i in range(1, P.N_BANDS)]
CURRENT_COLUMNS = [
    "area_id", "Year", "record_id", "Area", "Country", "Region", *P.FIGURES, "received_at",
    "n_records", "issues",
]


@dataclass(frozen=True)
class TrainedTier:
    """A tier's learned state, its fitted model and its hold-out figures."""

    spec: TierSpec
    edges: Mapping[str, Sequence[float]] | None
    fit: OLSFit
    n_train: int
    n_test: int
    test_rmse: float
    test_mae: float
    test_r2: float
    n_left_out: int

    def design(self, cols: Mapping[str, Column] | None = None) -> dict[str, Column]:
        return self.spec.design(self.edges, cols)

    def complete(self, cols: Mapping[str, Column] | None = None) -> Column:
        return self.spec.complete(cols)

    def inputs_complete(self, cols: Mapping[str, Column] | None = None) -> Column:
        return self.spec.inputs_complete(cols)

    def predict_expr(self, cols: Mapping[str, Column] | None = None) -> Column:
        return self.fit.predict_expr(self.design(cols))


def feature_shift(spec: TierSpec, means: Mapping[str, float]) -> dict[str, float]:
    """A constant near each design column's mean, used to centre the moment sums."""
    out = {}
    for f in spec.features:
        m = means.get(f.source, 0.0) or 0.0
        if f.kind == "raw":
            out[f.name] = m
        elif f.kind == "log":
            out[f.name] = math.log(m) if m > 0 else 0.0
        elif f.kind == "sqrt":
            out[f.name] = math.sqrt(m) if m > 0 else 0.0
        elif f.kind == "band":
            out[f.name] = (P.N_BANDS - 1) / 2.0
        else:
            out[f.name] = 0.0
    out[spec.target] = means.get(spec.target, 0.0) or 0.0
    return out


def learn_edges(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Decile edges of each banded column from the given rows (exact, interpolated)."""
    if not columns:
        return {}
    q = exact_quantiles(to_long(rows, columns), ["column_name"], "value", DECILES).collect()
    edges: dict[str, list[float]] = {c: [float("nan")] * len(DECILES) for c in columns}
    for r in q:
        edges[r["column_name"]][r["i"] - 1] = float(r["quantile"])
    return edges


def fit_specs(rows: DataFrame, specs: Mapping[str, tuple[TierSpec, object]],
              means: Mapping[str, float], intercept: bool = True) -> dict[str, tuple[OLSFit, Moments]]:
    """Fit several designs, each over its complete rows, from one moments job."""
    ms = design_moments(rows, specs, {name: feature_shift(spec, means) for name, (spec, _) in specs.items()})
    return {name: (fit_ols(ms[name], spec.names, spec.target, intercept=intercept), ms[name])
            for name, (spec, _) in specs.items()}


def score_metrics(rows: DataFrame, models: Mapping[str, tuple[TierSpec, object, OLSFit]],
                  test_col: str | None = None):
    """n, RMSE, MAE and R2 (mean over the scored rows) of several models in one aggregate.

    With ``test_col`` only rows where it is true are scored, and the same pass
    also counts, per model, the rows left out for being incomplete.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), 6))
        for batch in batches:
            known = BatchDesigns(batch)
            scored = batch["_scored"].to_numpy(zero_copy_only=False)
            for own, (spec, edges, fit) in zip(total, models.values()):
                x = known.matrix(spec, edges)
                used = fit.coef != 0
                e = x[:, -1] - fit.const - x[:, :-1][:, used] @ fit.coef[used]
                missing = np.isnan(e)
                e, y = e[scored & ~missing], x[scored & ~missing, -1] - fit.mean_y
                own += missing.sum(), len(e), e @ e, np.abs(e).sum(), y.sum(), y @ y
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["_place", "_v"])

    test = F.lit(True) if test_col is None else F.coalesce(F.col(test_col), F.lit(False))
    found = (rows.select(*design_inputs([spec for spec, _, _ in models.values()]), test.alias("_scored"))
             .mapInArrow(sums, "_place long, _v double").groupBy("_place").agg(F.sum("_v").alias("_v")).collect())
    total = np.zeros(len(models) * 6)
    for r in found:
        total[r["_place"]] = r["_v"]
    out, left = {}, {}
    for name, (missing, n, sse, sae, y, yy) in zip(models, total.reshape(-1, 6).tolist()):
        spread = yy - y * y / n if n else 0.0
        spread = spread if spread > 1e-13 * yy else 0.0  # equal targets, but for rounding
        out[name] = {
            "n": int(n),
            "sse": sse,
            "rmse": math.sqrt(sse / n) if n else float("nan"),
            "mae": sae / n if n else float("nan"),
            "r2": 1.0 - sse / spread if spread else float("nan"),
        }
        left[name] = int(missing)
    return out if test_col is None else (out, left)


class Panel:
    """Current panel rows of some received records, with splits, and the tiers trained on them."""

    def __init__(self, records: DataFrame, countries: DataFrame):
        self.records = records
        self.countries = countries

    @cached_property
    def _cleaned(self) -> tuple[DataFrame, DataFrame]:
        current, quarantine = clean_records(
            self.records, self.countries, keys=P.KEY, order=("received_at", "record_id"),
            record_id="record_id", figures=P.FIGURES, int_figures=P.INT_FIGURES,
            zero_invalid=P.ZERO_INVALID, text_cols=("Area", "Country", "Region"), period="Year")
        fold_hash = key_hash(["area_id", "Year"], salt="fold")
        current = (current
                   .withColumn("h", key_hash(["area_id", "Year"]))
                   .withColumn("is_test", is_test(F.col("h")))
                   .withColumn("fold", F.when(~F.col("is_test"), fold_of(fold_hash))))
        current = current.persist(StorageLevel.MEMORY_AND_DISK)
        return current, quarantine

    def release(self) -> None:
        """Free the memory that the current rows take; they are computed again when asked for."""
        if "_cleaned" in self.__dict__:
            self.current.unpersist()

    @property
    def current(self) -> DataFrame:
        """Current rows with internal columns h, is_test, fold and Region_level."""
        return self._cleaned[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._cleaned[1]

    def clean_table(self) -> DataFrame:
        return self.current.select(*CURRENT_COLUMNS)

    @property
    def train(self) -> DataFrame:
        return self.current.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.current.where(F.col("is_test"))

    @cached_property
    def _column_means(self) -> tuple[dict[str, float], int]:
        cols = ["Year", *P.FIGURES]
        row = self.current.agg(F.count(F.lit(1)).alias("_n"),
                               *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        return {c: float(row[c]) if row[c] is not None else 0.0 for c in cols}, int(row["_n"])

    @property
    def means(self) -> dict[str, float]:
        return self._column_means[0]

    @property
    def n_rows(self) -> int:
        return self._column_means[1]

    # ---- models ------------------------------------------------------------
    @cached_property
    def coarse_edges(self) -> dict[str, list[float]]:
        rows = self.train.where(P.COARSE.complete())
        return learn_edges(rows, P.COARSE.banded)

    @cached_property
    def trained(self) -> dict[str, TrainedTier]:
        specs = {name: (spec, self.coarse_edges if spec.banded else None) for name, spec in P.TIERS.items()}
        fits = fit_specs(self.train, specs, self.means)
        models = {name: (spec, edges, fits[name][0]) for name, (spec, edges) in specs.items()}
        metrics, left = score_metrics(self.current, models, test_col="is_test")
        out = {}
        for name, (spec, edges, fit) in models.items():
            m = metrics[name]
            out[name] = TrainedTier(spec, edges, fit, int(fit.n), m["n"], m["rmse"], m["mae"], m["r2"],
                                    int(left[name] or 0))
        return out

    def tier_moments(self, name: str) -> Moments:
        spec = P.TIERS[name]
        edges = self.coarse_edges if spec.banded else None
        return fit_specs(self.train, {name: (spec, edges)}, self.means)[name][1]


def received_by(p: Panel, month: str) -> Panel:
    """The panel over those records only that had arrived by the end of a month (yyyy-mm, UTC)."""
    year, number = map(int, month.split("-"))
    end = datetime(year + number // 12, number % 12 + 1, 1, tzinfo=timezone.utc)
    return Panel(p.records.where(F.col("received_at") < F.timestamp_seconds(F.lit(int(end.timestamp())))), p.countries)


_PANELS: dict[tuple[str, str], tuple[tuple[str, ...], Panel]] = {}


def panel(spark: SparkSession, data_dir: str) -> Panel:
    """The shared :class:`Panel` of a folder for this session, made anew when a file of its tables has changed."""
    folder = data_dir.rstrip("/")
    stamps = tuple(stamp(spark, f"{folder}/{name}.parquet") for name in ("area_years", "countries"))
    key = (spark.sparkContext.applicationId, folder)
    known = _PANELS.get(key)
    if known is None or known[0] != stamps:
        if known is not None:
            known[1].release()
        _PANELS[key] = known = stamps, Panel(read_table(spark, folder, "area_years"), read_table(spark, folder, "countries"))
    return known[1]
