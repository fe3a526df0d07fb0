"""Language identification by the nearest of several centroids per language.

A text becomes a vector of TF-IDF weights of its letter trigrams, hashed to a fixed number of places and
scaled to unit length. Each language gets a few centroids, clustered so that different kinds of text in one
language don't blur into one mean. The most similar centroid by cosine names the language; a text that is
further from it than nearly all texts it was learned from is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents, remainder, summed_arrays

PLACES = 4096
CENTROIDS = 4
#: Texts per language, about, from which centroids are clustered; document frequencies count all texts.
CLUSTERED_TEXTS = 400
#: Share of a centroid's own texts that its rejection distance leaves outside.
OUTSIDE = 0.005
HELD_OUT, PARTS = 1, 3
UNDETERMINED = "und"
_GAPS = re.compile(r"[\W\d_]+")


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of a text's letters in lower case, words parted by one blank."""
    raw = np.frombuffer(f" {_GAPS.sub(' ', text.lower())} ".encode(), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return np.bincount(mixed >> np.uint32(20), minlength=PLACES)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times rarity."""
    vectors = np.log1p(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, centroids: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids by spherical k-means and the least cosine that each accepts; starts spread out."""
    centres = vectors[:1]
    while len(centres) < min(centroids, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    near = vectors @ centres.T
    own = near.argmax(1)
    return centres, np.array([np.quantile(near[own == c, c], OUTSIDE) if (own == c).any() else 1.0 for c in range(len(centres))])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts a task saw, then in how many each trigram occurs."""
    total = np.zeros(PLACES + 1)
    for batch in batches:
        for text in batch.column(0):
            total[1:] += trigram_counts(text.as_py()) > 0
        total[0] += len(batch)
    yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["_sum"])


def identify_language(docs: DataFrame, learning: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      language_column: str = "lang") -> DataFrame:
    """``id, lang_pred, score, rejected`` for every document, learned from the text and language of ``learning``.

    ``score`` is the cosine to the nearest centroid. Texts that are null or have no letter get ``und`` and 0, as
    does every text if no row of ``learning`` has both a text and a language. Equal cosines go to the language
    that comes first by name. Repeated rows stay repeated; other columns are ignored.
    """
    known = learning.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_lang"), F.col(text_column).alias("_text")).dropna()
    sums = summed_arrays(known.select("_text").mapInArrow(_frequencies, "_sum binary"), "_sum")
    rarity = np.log((1 + sums[0]) / (1 + sums[1:])) + 0.1 if sums is not None else np.ones(PLACES)

    def centroids(key: tuple, texts: pa.Table) -> pa.Table:
        vectors = weigh(np.stack([trigram_counts(t) for t in texts["_text"].to_pylist()]), rarity)
        centres, least = cluster(vectors)
        return pa.table({"_lang": [key[0].as_py()] * len(centres), "_centre": pa.array([c.tobytes() for c in centres], pa.binary()), "_least": least})

    sizes = known.groupBy("_lang").count().select("_lang", F.least(F.lit(1.0), CLUSTERED_TEXTS / F.col("count")).alias("_share"))
    drawn = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    # Languages are few: every task holds all their centroids anyway.
    learned = (known.join(F.broadcast(sizes), "_lang").where(drawn).groupBy("_lang")
               .applyInArrow(centroids, "_lang string, _centre binary, _least double").orderBy("_lang").collect())
    languages = np.array([r._lang for r in learned], dtype=object)
    centres = np.stack([np.frombuffer(r._centre) for r in learned]) if learned else np.zeros((0, PLACES))
    least = np.array([r._least for r in learned])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                some = np.array([any(map(str.isalpha, t)) for t in texts]) & (len(centres) > 0)
                near = weigh(np.stack([trigram_counts(t) for t in texts]), rarity) @ centres.T if some.any() else np.zeros((len(texts), 1))
                best = near.argmax(1)
                score = np.where(some, np.clip(near[np.arange(len(texts)), best], 0, 1), 0.0)
                named = [languages[b] if s else UNDETERMINED for b, s in zip(best, some)]
                rejected = score < least[best] if len(learned) else np.ones(len(texts), bool)
                yield pa.record_batch([rows.column(0), pa.array(named, pa.string()), pa.array(score), pa.array(rejected | ~some)],
                                      ["_id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
            .mapInArrow(predict, "_id long, lang_pred string, score double, rejected boolean").withColumnRenamed("_id", id_column))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from the two thirds that aren't held out."""
    docs = documents(spark, data_dir)
    part = remainder("doc_id", PARTS)
    return identify_language(docs, docs.where(part != HELD_OUT)).select(
        "doc_id", (part == HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")
