"""Hard negatives for contrastive training: near rows of another label, by a vertical scan of the vectors.

Vectors are held by dimension. For each anchor the dimensions are read in descending order of the anchor's own
magnitudes, a few at a time. After each step the least and the largest value of every dimension still unread bound
what it can add to a score, and rows that can't fall into any wanted window leave the candidates (de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data"). Rows that remain to the end have exact scores.

A first scan finds each anchor's positives, a second its negatives in the windows that these set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import durable, leading
from panelfit.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of its positive's.
LOW, HIGH = 30, 90
#: Dimensions read at a time, anchors that a task holds, and for these the least number of tasks and the most rows in each, about.
STEP, SLICE, PARTS, PART_ROWS = 16, 8192, 16, 4_000_000
ANY = 2**62


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row for each list, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Anchor:
    """One anchor with its score windows and the best rows that each has met."""

    def __init__(self, row: dict, vector: np.ndarray, most: int) -> None:
        self.id, self.label, self.vector, self.most = row["_id"], row["_label"], vector, most
        self.low, self.high = np.array(row["_lows"]), np.array(row["_highs"])
        self.order = np.argsort(-np.abs(vector), kind="stable")
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.low]

    def scan(self, ids: np.ndarray, columns: np.ndarray, least: np.ndarray, largest: np.ndarray, rows: np.ndarray) -> None:
        """Take in those of the ``rows`` of a vertical block whose scores belong into a window's best list."""
        vector = self.vector.astype(columns.dtype)
        ends = vector * least, vector * largest
        unread = [np.append(np.cumsum(end[self.order][::-1])[::-1], 0) for end in (np.minimum(*ends), np.maximum(*ends))]
        rows = rows[ids[rows] != self.id]
        scores = np.zeros(len(rows), columns.dtype)
        for start in range(0, len(vector), STEP):
            read = self.order[start : start + STEP]
            scores += vector[read] @ columns[np.ix_(read, rows)]
            behind = start + len(read)
            alive = (scores + unread[1][behind] >= self.low.min()) & (scores + unread[0][behind] <= self.high.max())
            rows, scores = rows[alive], scores[alive]
            if not len(rows):
                return
        for w, (near, known) in enumerate(self.best):
            fits = (scores >= self.low[w]) & (scores <= self.high[w])
            near, known = np.concatenate([near, ids[rows[fits]]]), np.concatenate([known, scores[fits].astype(np.int64)])
            order = np.lexsort((near, -known))
            near, known = near[order], known[order]
            first = np.ones(len(near), bool)
            first[1:] = (near[1:] != near[:-1]) | (known[1:] != known[:-1])
            near, known = self.best[w] = near[first][: self.most], known[first][: self.most]
            if len(near) == self.most:
                self.low[w] = known[-1]


def _scan(size: int, largest: int, most: int, same_label: bool):
    """Rows come by slice and part, anchors first; these stay in hand while the part's other rows stream by."""
    exact = size * largest**2
    if exact >= ANY:
        raise ValueError("inner products of these vectors don't fit 64-bit integers")
    kind = np.float64 if exact < 2**53 else np.int64

    def results(anchors: list[Anchor]) -> Iterator[pa.RecordBatch]:
        found = [(a.id, w, *pair) for a in anchors for w, best in enumerate(a.best) for pair in zip(*best)]
        if found:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                  ["_anchor", "_window", "_near", "_score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, anchors = None, []
        for batch in batches:
            groups, asks = batch["_group"].to_numpy(), batch["_lows"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                if not len(part):
                    continue
                if groups[start] != group:
                    yield from results(anchors)
                    group, anchors = groups[start], []
                vectors = _matrix(part["_vector"], size)
                if asks[start]:
                    rows = part.select(["_id", "_label", "_lows", "_highs"]).to_pylist()
                    anchors += [Anchor(row, vector, most) for row, vector in zip(rows, vectors)]
                elif anchors:
                    columns = np.ascontiguousarray(vectors.T.astype(kind))
                    ids, labels = part["_id"].to_numpy(), np.array(part["_label"].to_pylist(), object)
                    wanted = {label: np.flatnonzero((labels == label) == same_label) for label in {a.label for a in anchors}}
                    least, top = columns.min(1), columns.max(1)
                    for anchor in anchors:
                        anchor.scan(ids, columns, least, top, wanted[anchor.label])
        yield from results(anchors)

    return scan


def _best_in_windows(anchors: DataFrame, rows: DataFrame, parts: int, size: int, largest: int, most: int, same_label: bool) -> DataFrame:
    """``_anchor, _window, rank, _near, _score`` for anchors with lists of windows, ``_lows`` and ``_highs``."""
    slices = max(1, -(-anchors.count() // SLICE))
    part = F.pmod(F.xxhash64("_id"), F.lit(parts))
    every_part = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.pmod(F.xxhash64("_id"), F.lit(slices)) * parts + p)
    every_slice = F.transform(F.sequence(F.lit(0), F.lit(slices - 1)), lambda s: s * parts + part)
    none = F.lit(None).cast("array<long>")
    dealt = (anchors.withColumn("_group", F.explode(every_part))
             .unionByName(rows.withColumns({"_lows": none, "_highs": none}).withColumn("_group", F.explode(every_slice))))
    found = (dealt.repartition("_group").sortWithinPartitions("_group", F.col("_lows").isNull())
             .mapInArrow(_scan(size, largest, most, same_label), "_anchor long, _window int, _near long, _score long"))
    return leading(found, ["_anchor", "_window"], [F.desc("_score"), F.col("_near")], most, "_near")


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor row.

    ``is_anchor`` is an SQL condition on the table's columns. Scores are inner products of the components times 256,
    rounded down; the largest come first and ties go to the smaller id. An anchor's positives are the first
    ``positives`` other rows of its label. Each has the first ``negatives`` rows of other labels whose scores lie
    between ``low`` and ``high`` hundredths of its own; so a positive with a negative score has none. Rows without id,
    label or vector take no part, nor do vectors with nulls, NaN or infinities. Short vectors are filled up with
    zeros. Repeated rows count once.
    """
    values = F.col(vector_column).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound)
            .select(F.col(id_column).cast("long").alias("_id"), F.col(label_column).cast("string").alias("_label"),
                    F.transform(values, lambda x: F.floor(x * SCALE)).alias("_vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("_asks")))
    count, size, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("_vector")), F.max(F.array_max(F.transform("_vector", F.abs)))).first()
    common = max(PARTS, -(-count // PART_ROWS)), size or 1, largest or 0
    anchors = durable(rows.where("_asks").drop("_asks").distinct())
    rows = rows.drop("_asks")
    anywhere = anchors.withColumns({"_lows": F.array(F.lit(-ANY)), "_highs": F.array(F.lit(ANY))})
    near = durable(_best_in_windows(anywhere, rows, *common, positives, True)
                   .select("_anchor", F.col("_near").alias("_positive"), F.col("_score").alias("_reach")).where("_reach >= 0"))
    # At most ``positives`` windows for each anchor, in the order of their numbers.
    windows = (near.groupBy(F.col("_anchor").alias("_id")).agg(F.array_sort(F.collect_list(F.struct("_positive", "_reach"))).alias("_windows"))
               .withColumns({"_lows": F.expr(f"transform(_windows, w -> ({low} * w._reach + 99) div 100)"),
                             "_highs": F.expr(f"transform(_windows, w -> {high} * w._reach div 100)")}))
    asked = durable(anchors.join(windows, "_id"))
    found = _best_in_windows(asked.drop("_windows"), rows, *common, negatives, False)
    named = asked.select(F.col("_id").alias("_anchor"), F.posexplode("_windows").alias("_window", "_w")).distinct()
    return found.join(named, ["_anchor", "_window"]).select(
        F.col("_anchor").alias("anchor_id"), F.col("_w._positive").alias("positive_id"), "rank", F.col("_near").alias("negative_id"),
        F.col("_w._reach").alias("positive_score"), F.col("_score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``; every seventh row counts under the next label."""
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", moved), "vec_id % 100 = 0")
