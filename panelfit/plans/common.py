"""Small helpers shared by the jobs: building result frames from driver-side figures."""

from __future__ import annotations

import math
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def clean_float(x):
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of a few result rows computed from Spark aggregates (NaN becomes null)."""
    out = []
    for r in rows:
        out.append(tuple(clean_float(v) if isinstance(v, float) else v for v in r))
    return spark.createDataFrame(out, schema)
