"""Numeric Column expressions that Spark SQL lacks."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of the rational approximation to the standard normal quantile
# (P. J. Acklam), relative error below 1.2e-9 over (0, 1).
_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00)
_P_LOW = 0.02425


def texts_where(conditions: Mapping[str, Column]) -> Column:
    """The texts whose conditions hold, sorted, as an array. Texts hold no commas.

    Filtering or sorting an array by a lambda would keep the whole projection from being compiled.
    """
    joined = F.concat_ws(",", *[F.when(condition, F.lit(text)) for text, condition in sorted(conditions.items())])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def utc_date(c: Column) -> Column:
    """The calendar date of a moment in UTC, whatever the session's time zone."""
    day, micros = F.lit(86_400_000_000), F.unix_micros(c)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def _poly(coefs, x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability column (null outside (0, 1))."""
    q = p - F.lit(0.5)
    r = q * q
    central = q * _poly(_A, r) / (_poly(_B, r) * r + F.lit(1.0))
    ql = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(_C, ql) / (_poly(_D, ql) * ql + F.lit(1.0))
    qu = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(_C, qu) / (_poly(_D, qu) * qu + F.lit(1.0))
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(p < _P_LOW, low)
            .when(p > 1 - _P_LOW, high)
            .otherwise(central))


def stage(df: DataFrame) -> DataFrame:
    """The same rows with their columns computed once.

    A one-row generator stands between this projection and the next, so the
    optimizer cannot inline the columns' expressions into every later
    expression that reads them; wide designs and quadratic forms otherwise grow
    past the size that code generation can compile.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_staged")).select("_staged.*")
