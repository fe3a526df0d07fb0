"""Feature engineering as Column expressions: guarded logs and roots, dummies, bands.

A :class:`TierSpec` is an ordered design.  ``design(...)`` turns it into named
Column expressions over a panel row plus learned state (band edges), so
applying a spec is a single projection that Catalyst fuses with the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """c when it is a finite number, else null (NaN and infinities become null)."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def guarded_log(c: Column) -> Column:
    """Natural log, null when the input is null, NaN, infinite or at most 0."""
    d = finite(c)
    return F.when(d > 0, F.ln(d))


def guarded_sqrt(c: Column) -> Column:
    """Square root, null when the input is null, NaN, infinite or below 0."""
    d = finite(c)
    return F.when(d >= 0, F.sqrt(d))


def band_number(c: Column, edges: Sequence[float]) -> Column:
    """Zero-based number of the right-closed band: the count of interior edges below the value.

    Null and NaN stay null, so a missing value never lands in band 0.
    """
    d = finite(c)
    count = F.lit(0)
    for e in edges:
        count = count + (d > F.lit(float(e))).cast("int")
    return F.when(d.isNotNull(), count)


def dummy(c: Column, level: str) -> Column:
    """1.0 when the value equals ``level``, else 0.0 (a null gives 0.0)."""
    return F.when(c.eqNullSafe(F.lit(level)), F.lit(1.0)).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Feature:
    """One design column: ``kind`` is raw, log, sqrt, band or dummy of ``source``."""

    name: str
    kind: str
    source: str
    level: str | None = None


@dataclass(frozen=True)
class TierSpec:
    """An ordered regression design over panel columns, with its target."""

    name: str
    target: str
    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def banded(self) -> list[str]:
        return [f.source for f in self.features if f.kind == "band"]

    def sources(self) -> list[str]:
        """Source columns that must be present (dummies are never missing)."""
        out: list[str] = []
        for f in self.features:
            if f.kind != "dummy" and f.source not in out:
                out.append(f.source)
        return out

    def feature_expr(self, f: Feature, edges: Mapping[str, Sequence[float]] | None = None,
                     cols: Mapping[str, Column] | None = None) -> Column:
        src = cols[f.source] if cols is not None and f.source in cols else F.col(f.source)
        if f.kind == "raw":
            return finite(src)
        if f.kind == "log":
            return guarded_log(src)
        if f.kind == "sqrt":
            return guarded_sqrt(src)
        if f.kind == "dummy":
            return dummy(src, f.level)
        if f.kind == "band":
            if edges is None or f.source not in edges:
                raise ValueError(f"band edges for {f.source} are not learned")
            return band_number(src, edges[f.source]).cast("double")
        raise ValueError(f"unknown feature kind {f.kind}")

    def design(self, edges: Mapping[str, Sequence[float]] | None = None,
               cols: Mapping[str, Column] | None = None) -> dict[str, Column]:
        return {f.name: self.feature_expr(f, edges, cols) for f in self.features}

    def inputs_complete(self, cols: Mapping[str, Column] | None = None) -> Column:
        """True when every input is present and inside the domain of its transform."""
        cond = F.lit(True)
        for f in self.features:
            if f.kind == "dummy":
                continue
            src = cols[f.source] if cols is not None and f.source in cols else F.col(f.source)
            if f.kind == "log":
                ok = guarded_log(src).isNotNull()
            elif f.kind == "sqrt":
                ok = guarded_sqrt(src).isNotNull()
            else:
                ok = finite(src).isNotNull()
            cond = cond & ok
        return cond

    def complete(self, cols: Mapping[str, Column] | None = None) -> Column:
        """Inputs complete and the target present."""
        tgt = cols[self.target] if cols is not None and self.target in cols else F.col(self.target)
        return self.inputs_complete(cols) & finite(tgt).isNotNull()

    def replace(self, name: str | None = None, drop: Sequence[str] = (),
                add: Sequence[Feature] = ()) -> "TierSpec":
        kept = tuple(f for f in self.features if f.name not in set(drop))
        have = {f.name for f in kept}
        extra = tuple(f for f in add if f.name not in have)
        return TierSpec(name or self.name, self.target, kept + extra)

    def select(self, names: Sequence[str], name: str | None = None) -> "TierSpec":
        by_name = {f.name: f for f in self.features}
        return TierSpec(name or self.name, self.target, tuple(by_name[n] for n in names))


def design_inputs(specs: Sequence[TierSpec]) -> list[Column]:
    """The columns that :class:`BatchDesigns` reads: levels as texts and all figures as doubles."""
    levels = {f.source for spec in specs for f in spec.features if f.kind == "dummy"}
    figures = {f.source for spec in specs for f in spec.features if f.kind != "dummy"} | {spec.target for spec in specs}
    return [*[F.col(c).cast("string").alias(f"level:{c}") for c in sorted(levels)],
            *[F.col(c).cast("double").alias(f"figure:{c}") for c in sorted(figures)]]


class BatchDesigns:
    """The design columns of a batch of rows in NumPy, equal to ``TierSpec.design``, with NaN for a missing one.

    A column that several designs hold is worked out once.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        self.known: dict[tuple, np.ndarray] = {}

    def matrix(self, spec: TierSpec, edges: Mapping[str, Sequence[float]] | None = None) -> np.ndarray:
        """One column for each feature, then the target."""
        return np.column_stack([*[self.column(f.kind, f.source, f.level, tuple(edges[f.source]) if f.kind == "band" else ())
                                  for f in spec.features], self.column("raw", spec.target)])

    def column(self, kind: str, source: str, level: str | None = None, edges: tuple[float, ...] = ()) -> np.ndarray:
        key = kind, source, level, edges
        if key not in self.known:
            self.known[key] = self._work_out(*key)
        return self.known[key]

    def _work_out(self, kind: str, source: str, level: str | None, edges: tuple[float, ...]) -> np.ndarray:
        if kind == "dummy":
            return pc.fill_null(pc.equal(self.batch[f"level:{source}"], level), False).to_numpy(zero_copy_only=False).astype(float)
        if kind == "raw":
            x = self.batch[f"figure:{source}"].to_numpy(zero_copy_only=False)
            return np.where(np.isfinite(x), x, np.nan)
        x = self.column("raw", source)
        if kind == "log":
            return np.log(x, where=x > 0, out=np.full(len(x), np.nan))
        if kind == "sqrt":
            return np.sqrt(x, where=x >= 0, out=np.full(len(x), np.nan))
        if kind == "band":
            return np.where(np.isnan(x), np.nan, np.searchsorted(edges, x))
        raise ValueError(f"unknown feature kind {kind}")


def one_hot_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct levels of a column."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
