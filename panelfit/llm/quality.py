"""A document quality classifier: a Gaussian-kernel ridge fit on text statistics, calibrated to probabilities.

The kernel is approximated by random Fourier features. Every task sums its part of the normal equations,
so fitting costs one pass over the labelled rows and one small solve, whatever their number. Raw scores
then go through an isotonic (never falling) curve learned on rows that the fit didn't see.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable, remainder, summed_arrays
from panelfit.sources.tables import read_table

FEATURES = 200
RIDGE = 1.0
#: Steps of the raw score, from -0.5 to 1.5, at which labels are counted for calibration.
STEPS = 400
THRESHOLD = 0.3
#: Rows with this crc32 remainder modulo 5 are held out; those with the next one calibrate.
HELD_OUT, CALIBRATING, PARTS = 0, 1, 5

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\n\r\v\f", "line": b"\n",
            "stop": b".,;:?", "shout": b"!", "symbol": b"#$%&*@^~|<>{}[]\\/=+_", "other": bytes(range(128, 256))}


def text_statistics(text: str) -> list[float]:
    """Shares, lengths and repetition of a text; all zero for an empty one."""
    raw = text.encode()
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * (len(_CLASSES) + 9)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = counts[counts > 0] / len(raw)
    ends = sum(not w[-1].isalnum() for w in words) / len(words)
    return [*(float(counts[list(members)].sum()) / len(raw) for members in _CLASSES.values()),
            float(np.log1p(len(raw))), float(np.log1p(max(map(len, words)))), len(text) / len(words), ends,
            len(set(words)) / len(words), len(set(lines)) / len(lines), float(-(share * np.log2(share)).sum()),
            len(zlib.compress(raw, 1)) / len(raw), sum(w.isupper() for w in words) / len(words)]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.array([text_statistics(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.float64()))
        yield pa.record_batch([batch.column(0), values], ["_id", "_stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """What scoring needs: scales of the statistics, the random features, their weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        waves = np.cos(np.clip((stats - self.centre) / self.scale, -5, 5) @ self.directions + self.phases) * np.sqrt(2)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def steps(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((self.expand(stats) @ self.weights + 0.5) * STEPS / 2, 0, STEPS - 1).astype(int)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.curve[self.steps(stats)]


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The never falling curve that is closest to the share of positives at each step, weighted by counts.

    Each step's share starts with one row at the overall share, so that no score is exactly 0 or 1.
    """
    prior = positives.sum() / max(counts.sum(), 1)
    blocks: list[list[float]] = []
    for good, rows in zip(positives, counts):
        blocks.append([good, rows, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            good, rows, steps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + good, blocks[-1][1] + rows, blocks[-1][2] + steps]
    levels = np.repeat([(good + prior) / (rows + 1) for good, rows, _ in blocks], [int(b[2]) for b in blocks])
    return np.maximum.accumulate(levels)


def learn_quality(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE) -> QualityModel:
    """Fit on rows ``_stats, _label, _calibrates``. Without labelled rows every score is 0.5."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch.column(0))
            total = total + np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]) if len(x) else total
        if np.ndim(total):
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["_sum"])

    fitting = labelled.where("not _calibrates")
    sums = summed_arrays(fitting.select("_stats").mapInArrow(moments, "_sum binary"), "_sum")
    if sums is None:
        size = len(text_statistics(""))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(2), np.full(STEPS, 0.5))
    mean, square = sums[1:].reshape(2, -1) / sums[0]
    chance = np.random.default_rng(11)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)), chance.normal(0, len(mean) ** -0.5, (len(mean), features)),
                         chance.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(STEPS))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            z = model.expand(_matrix(batch.column(0)))
            total = total + z.T @ np.hstack([z, batch.column(1).to_numpy(zero_copy_only=False).reshape(-1, 1)])
        if np.ndim(total):
            yield pa.record_batch([pa.array([np.ascontiguousarray(total).tobytes()], pa.binary())], ["_sum"])

    system = summed_arrays(fitting.select("_stats", "_label").mapInArrow(equations, "_sum binary"), "_sum").reshape(features + 1, -1)
    penalty = np.diag([ridge] * features + [1e-9])
    model.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STEPS))
        for batch in batches:
            steps = model.steps(_matrix(batch.column(0)))
            total += [np.bincount(steps, batch.column(1).to_numpy(zero_copy_only=False), STEPS), np.bincount(steps, minlength=STEPS)]
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["_sum"])

    # Small tables may have no rows to calibrate on; then those of the fit serve.
    calibrating = labelled.where("_calibrates") if labelled.where("_calibrates").head(1) else fitting
    seen = summed_arrays(calibrating.select("_stats", "_label").mapInArrow(counts, "_sum binary"), "_sum")
    model.curve = isotonic(*seen.reshape(2, -1))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """``id, held_out, score, predicted`` for every document: the probability of label 1, and whether it reaches 0.3.

    Learns from labelled documents outside the held-out fifth of ids; only the text enters a score. Rows with a
    null label are not learned from. Null and empty texts have zero statistics and are scored like any other.
    An empty table gives an empty result.
    """
    stats = durable(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
                    .mapInArrow(_statistics, "_id long, _stats array<double>").withColumn("_part", remainder("_id", PARTS)))
    marks = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label")).where("_label is not null")
    labelled = durable(stats.where(F.col("_part") != HELD_OUT).join(marks, "_id")
                       .select("_stats", "_label", (F.col("_part") == CALIBRATING).alias("_calibrates")))
    model = learn_quality(labelled)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[:2], pa.array(model.score(_matrix(batch.column(2))) if len(batch) else [], pa.float64())],
                                  ["_id", "held_out", "score"])

    scored = stats.select("_id", (F.col("_part") == HELD_OUT).alias("held_out"), "_stats").mapInArrow(
        scores, "_id long, held_out boolean, score double")
    return scored.select(F.col("_id").alias(id_column), "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that it is of good quality."""
    return score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
