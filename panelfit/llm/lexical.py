"""Ranked lexical search: the documents that match each of many queries best, by damped term frequencies.

Each task indexes its documents shard by shard and answers every query term by term, rarest first. A document
gets an accumulator when one of its terms comes up. Once the terms still to come can't lift a new document to
the last place of the best list, no further accumulators are made; those that exist are updated to the end,
so their scores are exact. The best lists of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable, leading, summed_arrays
from panelfit.llm.words import numbered, shards, slices, words_of
from panelfit.sources.tables import read_table

MOST = 10
#: Share of the damping, in hundredths, that grows with a document's length.
BY_LENGTH = 90
SHARE = 1_000_000_000


def _counts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings sorted by term and document: each pair's term and document, and how often the term occurs there."""
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, counts = np.unique((words * len(bounds) + of)[words > 0], return_counts=True)
    return pairs // len(bounds), pairs % len(bounds), counts


def _statistics(vocabulary: dict[bytes, int]):
    """One array for each task: documents with a word, all their words, and in how many documents each term is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2)
        for _, texts in shards(batches):
            words, bounds = numbered(texts, vocabulary)
            lengths = np.diff(bounds) - 1
            total[:2] += (lengths > 0).sum(), lengths.sum()
            total[2:] += np.bincount(_counts(words, bounds)[0], minlength=len(vocabulary) + 1)[1:]
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["_sum"])

    return count


class Shard:
    """An index over a few documents with what each term adds to each one's score."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, bounds: np.ndarray, weights: np.ndarray, documents: int, length: int) -> None:
        self.ids = ids
        damping = np.array([100 - BY_LENGTH + BY_LENGTH * n * documents // length for n in (np.diff(bounds) - 1).tolist()], np.int64)
        terms, self.docs, counts = _counts(words, bounds)
        self.adds = weights[terms] * (SHARE * counts // (1000 * counts + 8 * damping[self.docs]))
        self.begin = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms, self.adds)
        self.scores, self.made = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)

    def best(self, terms: list[int], most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best documents that reach ``least``; ``terms`` come rarest first."""
        scores, made = self.scores, self.made
        scores[:], made[:] = 0, False
        to_come = np.cumsum(self.most[terms][::-1])[::-1].tolist()
        top, opening = 0, True
        for term, rest in zip(terms, to_come):
            place = slice(self.begin[term], self.begin[term + 1])
            docs, adds = self.docs[place], self.adds[place]
            if opening and top > rest:
                partial = scores[made]
                if len(partial) >= most:
                    least = max(least, int(np.partition(partial, -most)[-most]))
            # A new document could still tie with the last place and have the smaller id.
            opening = opening and rest >= least
            if opening:
                made[docs] = True
            else:
                known = made[docs]
                docs, adds = docs[known], adds[known]
            if len(docs):
                scores[docs] += adds
                top = max(top, int(scores[docs].max()))
        found = np.flatnonzero(scores >= max(least, 1))
        found = found[np.lexsort((self.ids[found], -scores[found]))][:most]
        return self.ids[found], scores[found]


def _search(queries: dict[str, list[int]], vocabulary: dict[bytes, int], weights: np.ndarray, documents: int, length: int, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {name: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for name in queries}
        for ids, texts in shards(batches):
            shard = Shard(ids.to_numpy(), *numbered(texts, vocabulary), weights, documents, length)
            for name, terms in queries.items():
                docs, scores = best[name]
                found = shard.best(terms, most, int(scores[-1]) if len(scores) == most else 0)
                if len(found[0]):
                    docs, scores = np.concatenate([docs, found[0]]), np.concatenate([scores, found[1]])
                    order = np.lexsort((docs, -scores))[:most]
                    best[name] = docs[order], scores[order]
        for name, (docs, scores) in best.items():
            yield pa.record_batch([pa.array([name] * len(docs), pa.string()), pa.array(docs), pa.array(scores)], ["_query", "_id", "score"])

    return search


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = MOST, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """``query, rank, id, score``: up to ``most`` documents with the highest scores above 0 for each query.

    A query's terms count once each. A term's weight falls with the number of documents that hold it; what it adds
    grows with its occurrences in the document, ever more slowly, and less in long documents. Equal scores go to
    the smaller id. Null and texts without a word match nothing and don't count as documents, nor do rows without
    an id. Repeated rows are documents of their own, each with its place. Queries with equal ids are one query with
    the terms of all. Other columns are ignored.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    # Equal ids must meet in one slice.
    asked = (queries.select(F.col(query_column).cast("string").alias("_query"), F.col(query_text_column).alias("_text")).dropna()
             .groupBy("_query").agg(F.array_join(F.array_sort(F.collect_set("_text")), " ").alias("_text")))
    found = None
    for part in slices(asked, "_query", "_text"):
        terms = {name: set(words_of(text)) for name, text in part}
        vocabulary = {word: i for i, word in enumerate(sorted(set().union(*terms.values())), 1)}
        sums = summed_arrays(texts.mapInArrow(_statistics(vocabulary), "_sum binary"), "_sum")
        n, length, *holding = [int(x) for x in sums] if sums is not None else [0] * (len(vocabulary) + 2)
        weights = np.array([0, *(math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding)], np.int64)
        numbers = {name: sorted((vocabulary[w] for w in own if holding[vocabulary[w] - 1]), key=lambda t: (holding[t - 1], t))
                   for name, own in terms.items()}
        search = _search({name: own for name, own in numbers.items() if own}, vocabulary, weights, n, length, most)
        more = durable(texts.mapInArrow(search, "_query string, _id long, score long"))
        found = more if found is None else found.unionByName(more)
    ranked = leading(found, ["_query"], [F.desc("score"), F.col("_id")], most, "_id")
    return ranked.select(F.col("_query").cast(queries.schema[query_column].dataType).alias(query_column), "rank",
                         F.col("_id").alias(id_column), "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
