"""Trained tiers as a table: stored once, then loaded to score without training again."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Mapping

import numpy as np
from pyspark.sql import SparkSession

from panelfit.operators.features import Feature, TierSpec
from panelfit.operators.ols import OLSFit
from panelfit.plans.panel import TrainedTier
from panelfit.sources.files import exists, list_names

SCHEMA = """tier string, target string, features array<struct<name: string, kind: string, source: string, level: string>>,
edges map<string, array<double>>, intercept boolean, const double, coef array<double>, n double, rank int, df_resid double,
ssr double, sst double, mean_x array<double>, mean_y double, xtx_pinv array<array<double>>, lev_rows array<array<double>>,
cond_number double, n_train long, n_test long, test_rmse double, test_mae double, test_r2 double, n_left_out long,
medians map<string, map<int, double>>, regions map<string, string>"""
FIT_NUMBERS = ("intercept", "const", "n", "rank", "df_resid", "ssr", "sst", "mean_y", "cond_number")
FIT_ARRAYS = ("coef", "mean_x", "xtx_pinv", "lev_rows")
TIER_NUMBERS = ("n_train", "n_test", "test_rmse", "test_mae", "test_r2", "n_left_out")


@dataclass(frozen=True)
class Models:
    """All that scoring needs: the trained tiers, the median of each band, and the canonical name of each region key."""

    tiers: Mapping[str, TrainedTier]
    medians: Mapping[str, Mapping[int, float]]
    regions: Mapping[str, str]


def save_models(spark: SparkSession, models: Models, path: str) -> None:
    """Write the models as a new table with one row for each tier; every number keeps all its bits."""
    rows = []
    for name, t in models.tiers.items():
        row = {"tier": name, "target": t.spec.target, "features": [(f.name, f.kind, f.source, f.level) for f in t.spec.features],
               "edges": {c: [float(x) for x in e] for c, e in (t.edges or {}).items()},
               "medians": {c: dict(m) for c, m in models.medians.items()}, "regions": dict(models.regions)}
        row |= {k: getattr(t.fit, k) for k in FIT_NUMBERS} | {k: getattr(t.fit, k).tolist() for k in FIT_ARRAYS}
        rows.append(row | {k: getattr(t, k) for k in TIER_NUMBERS})
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def load_models(spark: SparkSession, path: str) -> Models:
    """The models that ``save_models`` wrote at ``path``."""
    tiers, medians, regions = {}, {}, {}
    for row in spark.read.schema(SCHEMA).parquet(path).collect():
        r = row.asDict(recursive=True)
        spec = TierSpec(r["tier"], r["target"], tuple(Feature(**f) for f in r["features"]))
        arrays = {k: np.array(r[k], float) for k in FIT_ARRAYS}
        # A matrix without rows has lost its width.
        arrays["lev_rows"] = arrays["lev_rows"].reshape(-1, len(spec.features))
        fit = OLSFit(features=tuple(spec.names), target=spec.target, **{k: r[k] for k in FIT_NUMBERS}, **arrays)
        tiers[r["tier"]] = TrainedTier(spec, r["edges"] or None, fit, **{k: r[k] for k in TIER_NUMBERS})
        medians, regions = r["medians"], r["regions"]
    return Models(tiers, medians, regions)


def models_kept_in(spark: SparkSession, folder: str, train) -> Models:
    """The models kept in a folder of their own; ``train()`` gives those to keep where there are none yet.

    A write that was cut off leaves no finished table, so the next run trains and writes again.
    """
    def finished() -> list[str]:
        return [n for n in sorted(list_names(spark, folder)) if exists(spark, f"{folder}/{n}/_SUCCESS")]

    if not finished():
        save_models(spark, train(), f"{folder}/{uuid.uuid4().hex}")
    return load_models(spark, f"{folder}/{finished()[0]}")
