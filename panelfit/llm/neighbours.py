"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Inner products become distances by one more component, which gives all stored vectors the same length
(queries get 0 there). Each hash table cuts a few random projections into slots; a vector's slots name its
bucket. A query visits its own bucket and then those next to it, in the order in which they are most likely
to hold near vectors (Lv et al., "Multi-Probe LSH"). Candidates of all tables are merged and ranked by their
exact inner products. One matrix product scores all pairs of a block; the buckets then only say which scores
count, so they save no multiplications.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.llm.common import durable, with_group
from panelfit.sources.tables import read_table

TABLES = 4
PROJECTIONS = 4
#: Slot width as a share of the longest vector's length.
WIDTH = 1.5
PROBES = 24
#: Queries that one task holds at a time, and tasks over which the entries are dealt for them.
SLICE, PARTS = 4096, 16
#: Tasks over which the copies of one vector are dealt.
SALTS = 64


def probe_order(place: np.ndarray, probes: int) -> list[np.ndarray]:
    """Steps from a query's own bucket to others, nearest slot borders first; ``place`` is where it lies in its slots."""
    steps = sorted([(x**2, i, -1) for i, x in enumerate(place)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(place)])
    out, heap = [np.zeros(len(place), np.int64)], [(steps[0][0], (0,))]
    while heap and len(out) < probes:
        cost, chosen = heapq.heappop(heap)
        if len({steps[c][1] for c in chosen}) == len(chosen):
            move = np.zeros(len(place), np.int64)
            for c in chosen:
                move[steps[c][1]] = steps[c][2]
            out.append(move)
        last = chosen[-1]
        if last + 1 < len(steps):
            heapq.heappush(heap, (cost - steps[last][0] + steps[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + steps[last + 1][0], (*chosen, last + 1)))
    return out


class Hashing:
    """The tables' projections; buckets are 64-bit keys of table and slots."""

    def __init__(self, size: int, longest: float, tables: int, projections: int, width: float, seed: int = 5) -> None:
        chance = np.random.default_rng(seed)
        self.longest, self.width = longest, width * longest
        self.axes = chance.normal(size=(tables, size + 1, projections))
        self.shifts = chance.uniform(0, self.width, (tables, 1, projections))
        self.keys = chance.integers(1, 2**62, (projections + 1,)) | 1

    def places(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Table by vector by projection: the place in units of a slot."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0)) if stored else np.zeros(len(vectors))
        return (np.hstack([vectors, rest[:, None]]) @ self.axes + self.shifts) / self.width

    def bucket(self, table: int, slots: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (slots * self.keys[:-1]).sum(-1) + (table + 1) * self.keys[-1]


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


class _Search:
    """The queries of one slice, the buckets that each visits, and the best entries that each has met so far."""

    def __init__(self, rows: pa.Table, most: int) -> None:
        self.ids, self.vectors, self.most = rows["_id"].to_numpy(), _vectors(rows["_vector"].combine_chunks()), most
        buckets = rows["_buckets"].combine_chunks()
        keys, visitors = buckets.flatten().to_numpy(), np.repeat(np.arange(len(rows)), buckets.value_lengths().to_numpy())
        order = np.argsort(keys, kind="stable")
        self.keys, self.visitors = keys[order], visitors[order]
        self.best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(rows), -np.inf)

    def meet(self, rows: pa.RecordBatch) -> None:
        """Rank the given entries for those queries that visit one of their buckets."""
        buckets, places = np.unique(rows["_buckets"].flatten().to_numpy(), return_inverse=True)
        order = np.argsort(places, kind="stable")
        bounds, owners = np.searchsorted(places[order], np.arange(len(buckets) + 1)), order // (len(places) // len(rows))
        starts, ends = np.searchsorted(self.keys, buckets), np.searchsorted(self.keys, buckets, "right")
        met = np.zeros((len(self.ids), len(rows)), bool)
        for b in np.flatnonzero(ends > starts):
            met[np.ix_(self.visitors[starts[b] : ends[b]], owners[bounds[b] : bounds[b + 1]])] = True
        scores = self.vectors @ _vectors(rows["_vector"]).T
        query, entry = np.nonzero(met & (scores >= self.least[:, None]))
        query, entry, score = map(np.concatenate, zip(self.best, (query, rows["_id"].to_numpy()[entry], scores[query, entry])))
        order = np.lexsort((entry, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept, last = order[rank < self.most], order[rank == self.most - 1]
        self.best = query[kept], entry[kept], score[kept]
        self.least[query[last]] = score[last]


def _searched(most: int, together: int = 256):
    """Rows come by slice and part, queries first; these stay in hand while the part's entries stream by."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asking, running = None, [], None

        def results() -> Iterator[pa.RecordBatch]:
            if running:
                query, entry, score = running.best
                yield pa.record_batch([pa.array(running.ids[query]), pa.array(entry), pa.array(score)], ["_query", "_entry", "score"])

        for batch in batches:
            groups, asks = batch["_group"].to_numpy(), batch["_asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start < end and groups[start] != group:
                    yield from results()
                    group, asking, running = groups[start], [], None
                if start < end and asks[start]:
                    asking.append(batch.slice(start, end - start))
                elif asking:
                    running = running or _Search(pa.Table.from_batches(asking), most)
                    for at in range(start, end, together):
                        running.meet(batch.slice(at, min(together, end - at)))
        yield from results()

    return search


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """The smallest ids of each vector and salt, each once, so that no task gets all copies of a common vector."""
    order = Window.partitionBy("_key", "_vector", "_salt").orderBy("_id")
    return (rows.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS)))
            .withColumn("_copy", F.dense_rank().over(order)).withColumn("_again", F.col("_id").eqNullSafe(F.lag("_id").over(order)))
            .where((F.col("_copy") <= most) & ~F.col("_again")).drop("_copy", "_again"))


def nearest(vectors: DataFrame, is_query: str, neighbours: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, id, score``: the rows with the largest inner products found for each query row.

    ``is_query`` is an SQL condition on the table's columns. A query's own row is no candidate, equal vectors in
    other rows are. Ties go to the smaller id. Rows without an id take no part, nor do vectors that are null or
    all zero or that hold nulls, NaN or infinities; all others must have one length. Repeated rows count once.
    """
    values = F.col(vector_column).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [np.asarray(v.as_py(), float) + 0.0 for v in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array([f.tobytes() for f in flat], pa.binary()), pa.array([float(f @ f) for f in flat], pa.float64())],
                                  ["_id", "_asks", "_vector", "_square"])

    rows = (vectors.where(F.col(id_column).isNotNull() & sound)
            .select(F.col(id_column).cast("long").alias("_id"), F.coalesce(F.expr(is_query), F.lit(False)).alias("_asks"), values.alias("_v"))
            .mapInArrow(packed, "_id long, _asks boolean, _vector binary, _square double"))
    # Rows with equal vectors are one entry; only its first ids can be among the nearest of any query.
    rows = durable(rows.withColumn("_key", F.xxhash64("_vector")))
    equal = Window.partitionBy("_key", "_vector")
    copies = durable(first_copies(rows, neighbours + 1).withColumn("_copy", F.row_number().over(equal.orderBy("_id")))
                     .withColumn("_entry", F.min("_id").over(equal))
                     .where(F.col("_copy") <= neighbours + 1).select("_entry", "_id", "_vector", "_square", "_copy"))
    entries = copies.where("_copy = 1").select("_entry", "_vector", "_square")
    longest, count, size = entries.agg(F.max("_square"), F.count(F.lit(1)), F.max(F.octet_length("_vector") / 8)).first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    hashing = Hashing(int(size), longest**0.5, tables, projections, width)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                slots = np.floor(hashing.places(_vectors(batch.column(1)), True)).astype(np.int64)
                buckets = np.stack([hashing.bucket(t, slots[t]) for t in range(tables)], axis=1)
                yield pa.record_batch([*batch.columns, _lists(buckets)], ["_id", "_vector", "_buckets"])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                places = hashing.places(_vectors(batch.column(1)), False)
                visited = [[int(hashing.bucket(t, np.floor(row).astype(np.int64) + move)) for t in range(tables)
                            for row in [places[t, i]] for move in probe_order(row - np.floor(row), probes)] for i in range(len(batch))]
                yield pa.record_batch([*batch.columns, pa.array(visited, pa.list_(pa.int64()))], ["_id", "_vector", "_buckets"])

    bucketed = "_id long, _vector binary, _buckets array<long>"
    asked = rows.where("_asks")
    queries = durable(asked.groupBy("_key", "_vector").agg(F.min("_id").alias("_query")).select("_query", "_vector"))
    slices = max(1, -(-queries.count() // SLICE))
    # A group is one slice of the queries and one part of the entries.
    part = F.pmod(F.xxhash64("_id"), F.lit(PARTS))
    every_part = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.pmod(F.xxhash64("_id"), F.lit(slices)) * PARTS + p)
    every_slice = F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: s * PARTS + part)
    asking = queries.select("_query", "_vector").mapInArrow(visiting, bucketed).select("*", F.lit(True).alias("_asks"), F.explode(every_part).alias("_group"))
    held = (entries.select("_entry", "_vector").mapInArrow(stored, bucketed)
            .select("*", F.lit(False).alias("_asks"), F.explode(every_slice).alias("_group")))
    found = (asking.unionByName(held).repartition("_group").sortWithinPartitions("_group", F.desc("_asks"))
             .mapInArrow(_searched(neighbours + 1), "_query long, _entry long, score double"))
    nearest_first = Window.partitionBy("_query").orderBy(F.desc("score"), "_entry")
    found = found.withColumn("_place", F.row_number().over(nearest_first)).where(F.col("_place") <= neighbours + 1)
    listed = found.join(copies.select("_entry", F.col("_id").alias("_near")), "_entry").select("_query", "_near", "score")
    # Each list goes to those salts only in which its query has rows.
    each = (with_group(asked, ["_key", "_vector"], "_id", "_query", "_rows", SALTS).select("_id", "_query").distinct()
            .withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS))))
    listed = listed.join(each.select("_query", "_salt").distinct(), "_query")
    best = Window.partitionBy("_id").orderBy(F.desc("score"), "_near")
    return (each.join(listed, ["_query", "_salt"]).where("_id <> _near").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select(F.col("_id").alias("query_id"), "rank", F.col("_near").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
