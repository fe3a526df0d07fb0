"""Exact, linearly interpolated quantiles that stay distributed.

A quantile at probability q over n sorted values v0..v(n-1) is
v(floor p) + (p - floor p) * (v(floor p + 1) - v(floor p)) with p = (n - 1) q,
the rule pandas and NumPy use by default.

Distinct (key, value) counts are range-partitioned, each partition computes
running counts in sorted order, and a few per-partition totals give global ranks.
Each task then looks up the wanted ranks among its own, so keys x probabilities
values come back.  Nothing grows in one task with the data, and a value repeated many
times is a single row after the first aggregate.
"""

from __future__ import annotations

import math
from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.session import checkpoint_root


def to_long(df: DataFrame, value_cols: Sequence[str], key_cols: Sequence[str] = (),
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot wide numeric columns to (keys..., column_name, value), nulls and NaN out."""
    wide = df.select(*key_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    long = wide.unpivot(list(key_cols), list(value_cols), name_col, value_col)
    return long.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))


def _running_counts(key_names: list[str]):
    """Add ``_cum``, the running sum of ``_cnt`` within a key; rows come sorted by key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, carried = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            total = pdf["_cnt"].cumsum().to_numpy()
            changes = (pdf[key_names] != pdf[key_names].shift()).any(axis=1).to_numpy() if key_names else np.zeros(len(pdf), bool)
            changes[0] = False
            first_key = tuple(pdf[key_names].iloc[0])
            before = np.maximum.accumulate(np.where(changes, total - pdf["_cnt"].to_numpy(), 0))
            out = pdf.assign(_cum=total - before)
            if first_key == last_key:
                own = int(np.argmax(changes)) if changes.any() else len(pdf)
                out.iloc[:own, out.columns.get_loc("_cum")] += carried
            last_key, carried = tuple(pdf[key_names].iloc[-1]), int(out["_cum"].iloc[-1])
            yield out
    return run


def rank_counts(counts: DataFrame, keys: Sequence[str], order: Sequence[str],
                n_partitions: int | None = None) -> tuple[DataFrame, dict[tuple, int]]:
    """Rows of ``_cnt`` equal values with the ranks ``_start`` to ``_end`` (exclusive) that they take within
    their key when sorted by ``order``, and the number of values of each key."""
    keys, spark = list(keys), counts.sparkSession
    checkpoint_root(spark)
    parts = n_partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = (counts.repartitionByRange(parts, *keys, *order)
               .sortWithinPartitions(*keys, *order)
               .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [T.StructField("_cum", T.LongType())])
    cum = ordered.mapInPandas(_running_counts(keys), schema).checkpoint()
    # One row per (partition, key): bounded by partitions + keys.
    totals = cum.groupBy("_pid", *keys).agg(F.max("_cum").alias("_tot")).collect()
    sizes: dict[tuple, int] = {}
    offsets = []
    for r in sorted(totals, key=lambda r: r["_pid"]):
        key = tuple(r[k] for k in keys)
        offsets.append((*key, r["_pid"], sizes.get(key, 0)))
        sizes[key] = sizes.get(key, 0) + r["_tot"]
    key_fields = [f for f in counts.schema.fields if f.name in keys]
    key_fields.sort(key=lambda f: keys.index(f.name))
    off_df = spark.createDataFrame(offsets, T.StructType(
        key_fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_off", T.LongType())]))
    ranged = (cum.join(F.broadcast(off_df), [*keys, "_pid"])
              .withColumn("_end", F.col("_off") + F.col("_cum"))
              .withColumn("_start", F.col("_end") - F.col("_cnt")).drop("_pid", "_off", "_cum"))
    return ranged, sizes


def values_at(ranked: DataFrame, keys: Sequence[str], value_col: str, ranks: dict[tuple, set[int]]) -> dict[tuple, float]:
    """The value at each wanted rank: (key..., rank) -> value."""
    keys = list(keys)
    wanted = {key: np.array(sorted(own)) for key, own in ranks.items()}

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, own in pdf.groupby(keys) if keys else [((), pdf)]:
                places = wanted.get(key, np.zeros(0, np.int64))
                first, last = np.searchsorted(places, own["_start"]), np.searchsorted(places, own["_end"])
                hits = own.iloc[np.repeat(np.arange(len(own)), last - first)]
                yield hits[[*keys, value_col]].assign(_rank=[p for f, e in zip(first, last) for p in places[f:e]])

    fields = {f.name: f for f in ranked.schema.fields}
    schema = T.StructType([*[fields[k] for k in keys], fields[value_col], T.StructField("_rank", T.LongType())])
    found = ranked.select(*keys, value_col, "_start", "_end").mapInPandas(look_up, schema).collect()
    return {(*[r[k] for k in keys], r["_rank"]): r[value_col] for r in found}


def between(n: int, q: float) -> tuple[int, int, float]:
    """The two ranks around probability ``q`` of n values, and the second one's weight."""
    low = int(math.floor((n - 1) * q))
    return low, min(low + 1, n - 1), (n - 1) * q - low


def weigh(low: float, high: float, part: float) -> float:
    """The point between two values; exactly the value where both are equal, so that bands treat ties alike."""
    return float(low + part * (high - low))


def exact_quantiles(long: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                    n_partitions: int | None = None) -> DataFrame:
    """Interpolated quantiles of ``value_col`` per key: (keys..., i, quantile), i = 1..len(probs).

    ``long`` must hold no null or NaN values and no null keys.
    """
    keys = list(keys)
    counts = long.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked, sizes = rank_counts(counts, keys, [value_col], n_partitions)
    found = values_at(ranked, keys, value_col, {key: {r for q in probs for r in between(n, q)[:2]} for key, n in sizes.items()})
    rows = []
    for key, n in sizes.items():
        for i, q in enumerate(probs, start=1):
            low, high, part = between(n, q)
            rows.append((*key, i, weigh(found[(*key, low)], found[(*key, high)], part)))
    fields = {f.name: f for f in long.schema.fields}
    return long.sparkSession.createDataFrame(rows, T.StructType(
        [*[fields[k] for k in keys], T.StructField("i", T.IntegerType()), T.StructField("quantile", T.DoubleType())]))


def quantiles_without_groups(long: DataFrame, group_col: str, probs: Sequence[float], name_col: str = "column_name",
                             value_col: str = "value") -> dict[tuple, list[float]]:
    """(column, group) -> exact quantiles of the column over the rows of all other groups.

    Rows are ranked twice, among all and within their group. The others' value of rank r lies r places in,
    plus one for each of the group's own rows that come before it; no row is copied for each group.
    """
    counts = long.groupBy(name_col, value_col, group_col).agg(F.count(F.lit(1)).alias("_cnt"))
    overall, sizes = rank_counts(counts, [name_col], [value_col, group_col])
    own, own_sizes = rank_counts(overall.withColumnRenamed("_start", "_overall").drop("_end"), [name_col, group_col], [value_col])
    wanted = {key: [between(sizes[key[:1]] - n, q) for q in probs] if sizes[key[:1]] > n else [] for key, n in own_sizes.items()}
    places = [(*key, r) for key, around in wanted.items() for r in sorted({r for pair in around for r in pair[:2]})]
    fields = {f.name: f for f in long.schema.fields}
    table = long.sparkSession.createDataFrame(places, T.StructType([fields[name_col], fields[group_col], T.StructField("_rank", T.LongType())]))
    # Groups x probabilities: as small as the result.
    before = (own.join(F.broadcast(table), [name_col, group_col]).where(F.col("_overall") - F.col("_start") <= F.col("_rank"))
              .groupBy(name_col, group_col, "_rank").agg(F.sum("_cnt").alias("_own")).collect())
    moved = {tuple(r)[:3]: r["_rank"] + r["_own"] for r in before}
    ranks: dict[tuple, set[int]] = {key: set() for key in sizes}
    for name, group, rank in places:
        ranks[(name,)].add(moved.get((name, group, rank), rank))
    found = values_at(overall, [name_col], value_col, ranks)

    def value(key: tuple, rank: int) -> float:
        return found[(key[0], moved.get((*key, rank), rank))]

    return {key: [weigh(value(key, low), value(key, high), part) for low, high, part in around] for key, around in wanted.items()}


def approx_quantiles(long: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                     rank_error: float = 0.001) -> DataFrame:
    """Quantiles whose rank is within ``rank_error * n`` of the target, from mergeable sketches.

    ``percentile_approx`` targets rank q*n rather than (n - 1)*q; the accuracy is
    set so that its own error plus that one-rank offset stays inside the bound.
    """
    accuracy = int(max(10000, math.ceil(4.0 / rank_error)))
    agg = long.groupBy(*keys).agg(
        F.percentile_approx(F.col(value_col), F.array(*[F.lit(float(q)) for q in probs]),
                            accuracy).alias("_qs"))
    return agg.select(*keys, F.posexplode("_qs").alias("_pos", "quantile")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("i"), "quantile")
