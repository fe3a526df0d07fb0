"""The moments aggregate: row count, means and centred cross-products.

Every linear model in the library is a function of (n, mean, S) over the
design columns and the target, where S is the centred cross-product matrix
(n times the population covariance).  Its size depends only on the number of
columns, never on the number of rows, so fits, stepwise search, VIF, k-fold and
leave-one-group-out refits all reuse one scan.

Physical plan: Spark projects the design (JVM expressions, pushed into the
scan), each task turns its Arrow batches into partial sums with one matrix
product per batch, and a hash aggregate adds the partials.  Partials are
combined map-side before any shuffle, so a group holding a third of the rows
still costs one partial row per task.  Sums are of values shifted by a
per-column constant near the mean, keeping the cancellation in
``C - n * dbar dbar'`` small.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.operators.features import BatchDesigns, TierSpec, design_inputs

FLUSH_GROUPS = 20_000


@dataclass(frozen=True)
class Moments:
    """n, mean vector and centred cross-product matrix of named columns."""

    names: tuple[str, ...]
    n: float
    mean: np.ndarray
    S: np.ndarray

    def index(self, names: Iterable[str]) -> list[int]:
        pos = {name: i for i, name in enumerate(self.names)}
        return [pos[name] for name in names]

    def subset(self, names: Sequence[str]) -> "Moments":
        idx = self.index(names)
        return Moments(tuple(names), self.n, self.mean[idx], self.S[np.ix_(idx, idx)])

    def remove(self, group: "Moments") -> "Moments":
        """Moments of the rows that are not in ``group`` (a subset of these rows)."""
        n_rest = self.n - group.n
        if n_rest <= 0:
            k = len(self.names)
            return Moments(self.names, 0.0, np.full(k, np.nan), np.zeros((k, k)))
        mean_rest = (self.n * self.mean - group.n * group.mean) / n_rest
        delta = group.mean - mean_rest
        S_rest = self.S - group.S - (n_rest * group.n / self.n) * np.outer(delta, delta)
        return Moments(self.names, n_rest, mean_rest, S_rest)

    def combine(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * other.n / n
        S = self.S + other.S + (self.n * other.n / n) * np.outer(delta, delta)
        return Moments(self.names, n, mean, S)

    def uncentred(self) -> np.ndarray:
        """Raw cross-product matrix X'X of the columns."""
        return self.S + self.n * np.outer(self.mean, self.mean)


def vector_length(k: int) -> int:
    return 1 + k + k * (k + 1) // 2


def from_vector(v: Sequence[float], names: Sequence[str], shift: Sequence[float]) -> Moments:
    """Moments from the flat sum vector [n, sum d, upper triangle of d'd]."""
    k = len(names)
    v = np.asarray(v, dtype=float)
    n = float(v[0])
    if n <= 0:
        return Moments(tuple(names), 0.0, np.full(k, np.nan), np.zeros((k, k)))
    s = v[1:1 + k]
    C = np.zeros((k, k))
    iu = np.triu_indices(k)
    C[iu] = v[1 + k:]
    C = C + np.triu(C, 1).T
    dbar = s / n
    S = C - n * np.outer(dbar, dbar)
    return Moments(tuple(names), n, np.asarray(shift, dtype=float) + dbar, S)


def _encode_keys(b: pa.RecordBatch, n_keys: int, sel: np.ndarray) -> tuple[dict, np.ndarray]:
    """(key tuple -> code, code per selected row) for the batch's key columns.

    One key column is dictionary-encoded by Arrow; several fall back to tuples.
    """
    if n_keys == 1:
        enc = pc.dictionary_encode(b.column(0).take(pa.array(sel)))
        if isinstance(enc, pa.ChunkedArray):
            enc = enc.combine_chunks()
        values = enc.dictionary.to_pylist()
        codes = enc.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        return {(v,): i for i, v in enumerate(values)}, codes
    key_tuples = list(zip(*[b.column(i).take(pa.array(sel)).to_pylist() for i in range(n_keys)]))
    uniq: dict = {}
    codes = np.fromiter((uniq.setdefault(t, len(uniq)) for t in key_tuples), dtype=np.int64,
                        count=len(key_tuples))
    return uniq, codes


def partial_vector(X: np.ndarray) -> np.ndarray:
    k = X.shape[1]
    iu = np.triu_indices(k)
    C = X.T @ X
    return np.concatenate([[float(len(X))], X.sum(axis=0), C[iu]])


def _block_sums(blocks: Sequence[tuple[list[int], int | None, np.ndarray]]):
    """Task function: a sum vector per block, given the places of its columns and of its condition, and its shift."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = [np.zeros(vector_length(len(places))) for places, _, _ in blocks]
        for b in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in b.columns]
            present = [c.is_valid().to_numpy(zero_copy_only=False) if c.null_count else None for c in b.columns]
            for vec, (places, cond, shift) in zip(acc, blocks):
                mask = np.ones(b.num_rows, bool) if cond is None else columns[cond] == 1
                for place in places:
                    if present[place] is not None:
                        mask = mask & present[place]
                if mask.any():
                    vec += partial_vector(np.column_stack([columns[place][mask] for place in places]) - shift)
        ids = np.repeat(np.arange(len(acc), dtype=np.int32), [len(vec) for vec in acc])
        idx = np.concatenate([np.arange(len(vec), dtype=np.int32) for vec in acc])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(idx), pa.array(np.concatenate(acc))], names=["_block", "_idx", "_v"])
    return run


def _plain(exprs: Iterable[Column], cond: Column | None) -> list[Column]:
    """The design columns as they are and whether the condition holds, for :func:`_complete_rows`."""
    return [*[e.cast("double").alias(f"g_d{i}") for i, e in enumerate(exprs)],
            F.coalesce(F.lit(True) if cond is None else cond, F.lit(False)).alias("g_c")]


def _complete_rows(b: pa.RecordBatch, n_keys: int, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows where the condition holds and every design column is present, and these columns less their shift."""
    columns = b.columns[n_keys:-1]
    mask = b.columns[-1].to_numpy(zero_copy_only=False).astype(bool)
    for c in columns:
        if c.null_count:
            mask &= c.is_valid().to_numpy(zero_copy_only=False)
    sel = np.flatnonzero(mask)
    return sel, np.column_stack([c.to_numpy(zero_copy_only=False)[sel] for c in columns]) - shift


def block_moments(df: DataFrame, blocks: Mapping[str, tuple[Mapping[str, Column], Column | None]],
                  shift: Mapping[str, Mapping[str, float]]) -> dict[str, Moments]:
    """Moments of several designs, each over the rows where its condition holds, in one job.

    A row enters a block only when the condition holds and all of the block's
    expressions are non-null.  A Column that several blocks hold is worked out once.
    """
    proj: list[Column] = []
    places: dict[int, int] = {}
    meta, spec = [], []
    for name, (exprs, cond) in blocks.items():
        names = list(exprs)
        sh = [float(shift.get(name, {}).get(c, 0.0)) for c in names]
        for e in exprs.values():
            if id(e) not in places:
                places[id(e)] = len(proj)
                proj.append(e.cast("double").alias(f"d{len(proj)}"))
        own = [places[id(e)] for e in exprs.values()]
        if cond is not None:
            proj.append(F.coalesce(cond, F.lit(False)).cast("double").alias(f"d{len(proj)}"))
        meta.append((name, names, sh))
        spec.append((own, None if cond is None else len(proj) - 1, np.array(sh)))
    schema = T.StructType([T.StructField("_block", T.IntegerType()), T.StructField("_idx", T.IntegerType()),
                           T.StructField("_v", T.DoubleType())])
    sums = (df.select(*proj).mapInArrow(_block_sums(spec), schema)
            .groupBy("_block", "_idx").agg(F.sum("_v").alias("_v")).collect())
    vecs = [np.zeros(vector_length(len(own))) for own, _, _ in spec]
    for r in sums:
        vecs[r["_block"]][r["_idx"]] = r["_v"]
    return {name: from_vector(vecs[bi], names, sh) for bi, (name, names, sh) in enumerate(meta)}


def design_moments(rows: DataFrame, designs: Mapping[str, tuple[TierSpec, Mapping[str, Sequence[float]] | None]],
                   shift: Mapping[str, Mapping[str, float]]) -> dict[str, Moments]:
    """Moments of several designs with their band edges, each over its complete rows, in one job.

    The tasks work out the designs from the plain figures in NumPy, since several wide designs in
    one projection are more than the JVM compiles.
    """
    names = {name: [*spec.names, spec.target] for name, (spec, _) in designs.items()}
    centres = {name: np.array([float(shift.get(name, {}).get(c, 0.0)) for c in own]) for name, own in names.items()}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {name: np.zeros(vector_length(len(own))) for name, own in names.items()}
        for batch in batches:
            known = BatchDesigns(batch)
            for name, (spec, edges) in designs.items():
                x = known.matrix(spec, edges)
                total[name] += partial_vector(x[~np.isnan(x).any(1)] - centres[name])
        flat = np.concatenate(list(total.values()))
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], ["_place", "_v"])

    found = (rows.select(*design_inputs([spec for spec, _ in designs.values()])).mapInArrow(sums, "_place long, _v double")
             .groupBy("_place").agg(F.sum("_v").alias("_v")).collect())
    ends = np.cumsum([vector_length(len(own)) for own in names.values()])
    flat = np.zeros(ends[-1])
    for r in found:
        flat[r["_place"]] = r["_v"]
    return {name: from_vector(v, own, centres[name]) for (name, own), v in zip(names.items(), np.split(flat, ends[:-1]))}


def moments(df: DataFrame, exprs: Mapping[str, Column], shift: Mapping[str, float] | None = None,
            cond: Column | None = None) -> Moments:
    """Moments of named expressions over the rows where ``cond`` holds and all are present."""
    if shift is None:
        shift = column_means(df if cond is None else df.where(cond), exprs)
    return block_moments(df, {"m": (exprs, cond)}, {"m": shift})["m"]


def column_means(df: DataFrame, exprs: Mapping[str, Column]) -> dict[str, float]:
    """Means of expressions over the rows where each is present (one job)."""
    row = df.agg(*[F.avg(e.cast("double")).alias(f"m{i}") for i, e in enumerate(exprs.values())]).first()
    return {name: float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0
            for i, name in enumerate(exprs)}


def _group_sums(n_keys: int, shift: np.ndarray):
    """Task function: partial sum vectors per group key, in long form (keys, idx, v).

    Partials are flushed when many groups pile up in one task, so memory stays
    bounded whatever the number of groups.
    """
    K = vector_length(len(shift))
    iu, ju = np.triu_indices(len(shift))
    key_types: list = []

    def emit(acc: dict) -> pa.RecordBatch:
        keys = list(acc)
        reps = np.repeat(np.arange(len(keys)), K)
        cols = [pa.array([keys[r][i] for r in reps], type=key_types[i]) for i in range(n_keys)]
        idx = pa.array(np.tile(np.arange(K, dtype=np.int32), len(keys)))
        vals = pa.array(np.vstack([acc[key] for key in keys]).ravel())
        return pa.RecordBatch.from_arrays(cols + [idx, vals],
                                          names=[f"_k{i}" for i in range(n_keys)] + ["_idx", "_v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            if not key_types:
                key_types.extend(b.schema.field(i).type for i in range(n_keys))
            sel, X = _complete_rows(b, n_keys, shift)
            if not len(sel):
                continue
            uniq, codes = _encode_keys(b, n_keys, sel)
            order = np.argsort(codes, kind="stable")
            codes_sorted = codes[order]
            Xs = X[order]
            starts = np.flatnonzero(np.r_[True, codes_sorted[1:] != codes_sorted[:-1]])
            counts = np.diff(np.r_[starts, len(codes_sorted)])
            sums = np.add.reduceat(Xs, starts, axis=0)
            prods = np.add.reduceat(Xs[:, iu] * Xs[:, ju], starts, axis=0)
            inv = {v: t for t, v in uniq.items()}
            for row, start in enumerate(starts):
                key = inv[int(codes_sorted[start])]
                vec = np.concatenate([[float(counts[row])], sums[row], prods[row]])
                if key in acc:
                    acc[key] += vec
                else:
                    acc[key] = vec
            if len(acc) >= FLUSH_GROUPS:
                yield emit(acc)
                acc = {}
        if acc:
            yield emit(acc)
    return run


def grouped_moments(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column],
                    shift: Mapping[str, float], cond: Column | None = None) -> DataFrame:
    """Per-group moment sum vectors as a DataFrame: (keys..., v array<double>).

    Stays distributed; parse a row with :func:`from_vector` using the same
    names and shift.  Partial vectors are added element by element in a hash
    aggregate on (group, element), which combines map-side, so a hot group
    costs one partial per task.
    """
    names = list(exprs)
    sh = [float(shift.get(c, 0.0)) for c in names]
    proj = df.select(*[F.col(c) for c in keys], *_plain(exprs.values(), cond))
    key_fields = [T.StructField(f"_k{i}", proj.schema[c].dataType) for i, c in enumerate(keys)]
    schema = T.StructType(key_fields + [T.StructField("_idx", T.IntegerType()), T.StructField("_v", T.DoubleType())])
    partial = proj.mapInArrow(_group_sums(len(keys), np.array(sh)), schema)
    kcols = [f"_k{i}" for i in range(len(keys))]
    summed = partial.groupBy(*kcols, "_idx").agg(F.sum("_v").alias("_v"))
    packed = summed.groupBy(*kcols).agg(F.array_sort(F.collect_list(F.struct("_idx", "_v"))).alias("_p"))
    return packed.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keys)],
                         F.transform("_p", lambda x: x["_v"]).alias("v"))


def _pairwise_sums(k: int):
    """Task function: pairwise-complete sums over present values, as k x k matrices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((5, k, k))
        for b in batches:
            if b.num_rows == 0:
                continue
            X = np.column_stack([b.column(j).to_numpy(zero_copy_only=False) for j in range(k)]).astype(float)
            M = (~np.isnan(X)).astype(float)
            X = np.where(M > 0, X, 0.0)
            acc[0] += M.T @ M          # n over rows where both are present
            acc[1] += X.T @ M          # sum of a over rows where b is present too
            acc[2] += (X * X).T @ M    # sum of a^2 over those rows
            acc[3] += X.T @ X          # sum of a * b
        idx = np.arange(acc.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(acc.size, dtype=np.int32)), pa.array(idx),
                                          pa.array(acc.ravel())], names=["_block", "_idx", "_v"])
    return run


def pairwise_correlations(df: DataFrame, cols: Sequence[str], shift: Mapping[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """(n, r) matrices of Pearson correlation over pairwise-complete rows, from one pass.

    Null and NaN count as missing.  r is NaN where a column is constant over
    the pair's rows or fewer than two rows have both values.
    """
    k = len(cols)
    proj = df.select(*[(F.col(c).cast("double") - F.lit(float(shift.get(c, 0.0)))).alias(f"p{i}")
                       for i, c in enumerate(cols)])
    proj = proj.select(*[F.coalesce(F.col(f"p{i}"), F.lit(float("nan"))).alias(f"p{i}") for i in range(k)])
    schema = T.StructType([T.StructField("_block", T.IntegerType()), T.StructField("_idx", T.IntegerType()),
                           T.StructField("_v", T.DoubleType())])
    sums = (proj.mapInArrow(_pairwise_sums(k), schema)
            .groupBy("_idx").agg(F.sum("_v").alias("_v")).collect())
    flat = np.zeros(5 * k * k)
    for r in sums:
        flat[r["_idx"]] = r["_v"]
    acc = flat.reshape(5, k, k)
    n, sa, saa, sab = acc[0], acc[1], acc[2], acc[3]
    sb = sa.T
    sbb = saa.T
    with np.errstate(invalid="ignore", divide="ignore"):
        cab = sab - sa * sb / n
        caa = saa - sa * sa / n
        cbb = sbb - sb * sb / n
        r = cab / np.sqrt(caa * cbb)
    scale = np.maximum(np.abs(saa), 1e-300)
    bad = (n < 2) | (caa <= 1e-12 * scale) | (cbb <= 1e-12 * scale.T)
    r = np.where(bad, np.nan, np.clip(r, -1.0, 1.0))
    return n, r


def _pair_ranges(k: int):
    """Task function: per column pair, min and max of each column over rows where both are present."""
    iu, ju = np.triu_indices(k, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lo = np.full((len(iu), 2), np.inf)
        hi = np.full((len(iu), 2), -np.inf)
        for b in batches:
            if b.num_rows == 0:
                continue
            X = np.column_stack([b.column(j).to_numpy(zero_copy_only=False) for j in range(k)]).astype(float)
            present = ~np.isnan(X)
            for p, (a, c) in enumerate(zip(iu, ju)):
                m = present[:, a] & present[:, c]
                if m.any():
                    xa, xc = X[m, a], X[m, c]
                    lo[p] = np.minimum(lo[p], [xa.min(), xc.min()])
                    hi[p] = np.maximum(hi[p], [xa.max(), xc.max()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(iu), dtype=np.int32)), pa.array(lo[:, 0]), pa.array(hi[:, 0]),
             pa.array(lo[:, 1]), pa.array(hi[:, 1])], names=["_pair", "x0", "x1", "y0", "y1"])
    return run


def _pair_counts(k: int, ranges: np.ndarray, bins: int):
    iu, ju = np.triu_indices(k, 1)

    def bin_of(v: np.ndarray, lo: float, hi: float) -> np.ndarray:
        if hi == lo:
            return np.zeros(len(v), dtype=np.int64)
        width = (hi - lo) / bins
        place = np.floor((v - lo) / width)
        # The division can round a value that lies on an edge into the bin beside it.
        place += (v >= lo + (place + 1) * width).astype(float) - (v < lo + place * width)
        return np.clip(place, 0, bins - 1).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((len(iu), bins * bins), dtype=np.int64)
        for b in batches:
            if b.num_rows == 0:
                continue
            X = np.column_stack([b.column(j).to_numpy(zero_copy_only=False) for j in range(k)]).astype(float)
            present = ~np.isnan(X)
            for p, (a, c) in enumerate(zip(iu, ju)):
                m = present[:, a] & present[:, c]
                if m.any():
                    x0, x1, y0, y1 = ranges[p]
                    idx = bin_of(X[m, a], x0, x1) * bins + bin_of(X[m, c], y0, y1)
                    acc[p] += np.bincount(idx, minlength=bins * bins)
        pair, cell = np.nonzero(acc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pair.astype(np.int32)), pa.array((cell // bins).astype(np.int32)),
             pa.array((cell % bins).astype(np.int32)), pa.array(acc[pair, cell])],
            names=["_pair", "bin_x", "bin_y", "n"])
    return run


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Two-dimensional equal-width bin counts for every pair of columns, over pairwise-complete rows.

    Two passes: per-task minimum and maximum of every pair (combined into one
    small row per pair), then per-task bin counts with one ``bincount`` per pair
    and batch, added by (pair, bin) in a hash aggregate.  Each column's range is
    taken over the rows where both columns of the pair are present; the last bin
    holds the maximum and a constant column puts everything in bin 0.
    """
    k = len(cols)
    proj = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"p{i}")
                       for i, c in enumerate(cols)])
    rschema = "_pair int, x0 double, x1 double, y0 double, y1 double"
    rng = (proj.mapInArrow(_pair_ranges(k), rschema).groupBy("_pair")
           .agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1"))
           .collect())
    iu, ju = np.triu_indices(k, 1)
    ranges = np.zeros((len(iu), 4))
    for r in rng:
        ranges[r["_pair"]] = [r["x0"], r["x1"], r["y0"], r["y1"]]
    counts = (proj.mapInArrow(_pair_counts(k, ranges, bins), "_pair int, bin_x int, bin_y int, n long")
              .groupBy("_pair", "bin_x", "bin_y").agg(F.sum("n").alias("n")))
    spark = df.sparkSession
    names = spark.createDataFrame([(p, cols[a], cols[c]) for p, (a, c) in enumerate(zip(iu, ju))],
                                  "_pair int, col_x string, col_y string")
    return counts.join(F.broadcast(names), "_pair").select("col_x", "col_y", "bin_x", "bin_y", "n")


def _whole_group_sums(n_keys: int, shift: np.ndarray):
    """Task function: one complete sum vector per group; every group's rows are in this task."""
    K = vector_length(len(shift))
    iu, ju = np.triu_indices(len(shift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        key_types: list = []
        for b in batches:
            if b.num_rows == 0:
                continue
            if not key_types:
                key_types.extend(b.schema.field(i).type for i in range(n_keys))
            sel, X = _complete_rows(b, n_keys, shift)
            if not len(sel):
                continue
            uniq, codes = _encode_keys(b, n_keys, sel)
            order = np.argsort(codes, kind="stable")
            codes_sorted = codes[order]
            Xs = X[order]
            starts = np.flatnonzero(np.r_[True, codes_sorted[1:] != codes_sorted[:-1]])
            counts = np.diff(np.r_[starts, len(codes_sorted)])
            sums = np.add.reduceat(Xs, starts, axis=0)
            prods = np.add.reduceat(Xs[:, iu] * Xs[:, ju], starts, axis=0)
            inv = {v: t for t, v in uniq.items()}
            for row, start in enumerate(starts):
                t = inv[int(codes_sorted[start])]
                vec = np.concatenate([[float(counts[row])], sums[row], prods[row]])
                if t in acc:
                    acc[t] += vec
                else:
                    acc[t] = vec
        if acc:
            keys = list(acc)
            cols = [pa.array([key[i] for key in keys], type=key_types[i]) for i in range(n_keys)]
            offsets = pa.array(np.arange(0, len(keys) * K + 1, K, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.vstack([acc[key] for key in keys]).ravel()))
            yield pa.RecordBatch.from_arrays(cols + [lists], names=[f"_k{i}" for i in range(n_keys)] + ["v"])
    return run


def colocated_group_moments(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column],
                            shift: Mapping[str, float], n_partitions: int | None = None) -> DataFrame:
    """Per-group sum vectors (keys..., v) for groups whose size has a known small bound.

    Rows are hash-partitioned on the group key first, so each group is summed
    whole in one task and no partial vectors are shuffled.  Use it only where a
    group cannot grow with the data (for example an entity with at most one row
    per period); :func:`grouped_moments` handles groups of any size.
    """
    names = list(exprs)
    sh = [float(shift.get(c, 0.0)) for c in names]
    proj = df.select(*[F.col(c) for c in keys], *_plain(exprs.values(), None))
    parts = n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    proj = proj.repartition(parts, *keys)
    key_fields = [T.StructField(f"_k{i}", proj.schema[c].dataType) for i, c in enumerate(keys)]
    schema = T.StructType(key_fields + [T.StructField("v", T.ArrayType(T.DoubleType()))])
    out = proj.mapInArrow(_whole_group_sums(len(keys), np.array(sh)), schema)
    return out.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keys)], "v")
