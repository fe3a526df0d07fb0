"""Passages of test items in training documents, found with suffix arrays of the documents.

Each task sorts the suffixes of its documents, shard by shard, by their first words. Every suffix of every
item is then looked up by binary search; the places where it occurs are neighbours in that order. Places
that follow each other make up the longest verbatim match. Only suffixes that begin with words of the items
can match, so only these are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable
from panelfit.llm.words import numbered, shards, slices, words_of
from panelfit.sources.tables import read_table

#: Words of an item that must occur in a row; a shorter item must occur whole.
WINDOW = 10
FOUND = "_id long, n_words long, item_id string, start long, length long"


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort alike."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}")[:, 0] if len(rows) else np.zeros(0, f"S{4 * rows.shape[1]}")


class SuffixArray:
    """The suffixes of numbered words, sorted by their first ``depth`` words; those with a 0 early on are left out."""

    def __init__(self, words: np.ndarray, depth: int, shortest: int) -> None:
        gaps = np.concatenate([[0], np.cumsum(words == 0)])
        starts = np.flatnonzero(gaps[shortest:] == gaps[: len(gaps) - shortest])
        padded = np.concatenate([words, np.zeros(depth, np.int64)])
        keys = _keys(padded[starts[:, None] + np.arange(depth)])
        order = np.argsort(keys, kind="stable")
        self.starts, self.keys = starts[order], keys[order]

    def places(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every suffix between two keys, for many pairs of keys: the pair's number and where the suffix starts."""
        begin, end = np.searchsorted(self.keys, first), np.searchsorted(self.keys, last, "right")
        pair = np.repeat(np.arange(len(first)), end - begin)
        return pair, self.starts[np.arange(len(pair)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]


class Windows:
    """The distinct windows of some items, and which items hold each."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.names, widths, rows, owners = [], [], [], []
        for name, text in items:
            words = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], np.int64)
            if len(words):
                width = min(size, len(words))
                padded = np.zeros((len(words) - width + 1, size), np.int64)
                padded[:, :width] = np.lib.stride_tricks.sliding_window_view(words, width)
                owners.append(np.full(len(padded), len(self.names)))
                rows.append(padded)
                widths.append(width)
                self.names.append(name)
        self.widths = np.array(widths, np.int64)
        every = np.concatenate([np.zeros((0, size), np.int64), *rows])
        distinct, places = np.unique(every, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([places.ravel(), np.concatenate([np.zeros(0, np.int64), *owners])], axis=1), axis=0)
        self.owners, self.bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
        #: All suffixes that begin with a window lie between these keys.
        self.first, self.last = _keys(distinct), _keys(np.where(distinct == 0, 2**32 - 1, distinct))

    def matches(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and length of each stretch of words in which every window is one of the item's."""
        window, start = SuffixArray(words, size, int(self.widths.min())).places(self.first, self.last)
        count = self.bounds[window + 1] - self.bounds[window]
        item = self.owners[np.arange(count.sum()) + np.repeat(self.bounds[window] - np.cumsum(count) + count, count)]
        start = np.repeat(start, count)
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        begins = np.ones(len(item), bool)
        begins[1:] = (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1)
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(item)) - 1 if len(begin) else begin
        return item[begin], start[begin], start[end] - start[begin] + self.widths[item[begin]]


def _search(windows: Windows, size: int, counting: bool):
    """Matches of each document; when ``counting``, also a row without an item that has the number of its words."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in shards(batches):
            words, bounds = numbered(texts, windows.vocabulary)
            lengths = np.diff(bounds) - 1
            if counting:
                empty = pa.nulls(len(ids), pa.int64())
                yield pa.record_batch([ids, pa.array(lengths), pa.nulls(len(ids), pa.string()), empty, empty],
                                      ["_id", "n_words", "item_id", "start", "length"])
            if windows.names:
                item, start, length = windows.matches(words, size)
                doc = np.searchsorted(bounds, start, "right") - 1
                names = pa.array([windows.names[i] for i in item], pa.string())
                yield pa.record_batch([ids.take(pa.array(doc)), pa.array(lengths[doc]), names, pa.array(start - bounds[doc]), pa.array(length)],
                                      ["_id", "n_words", "item_id", "start", "length"])

    return search


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``id, n_words, n_hit, items, matches``: the words of each document that lie in passages of the items.

    ``matches`` lists item, first word and number of words of each stretch in which every ``window`` words in a
    row are found in the item, longest first; ``n_hit`` counts the words in any of them, ``items`` names the
    items in text order. An item with fewer words must occur whole. Null and empty texts have no words and no
    matches. Rows that repeat an id give one row, with the matches of all; rows without an id take no part, nor
    do items without id or text. Items with equal ids count as one. Other columns are ignored.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    found = None
    for part in slices(items, item_column, item_text_column):
        # Stored before the next slice is fetched, so that only one slice of items is in memory.
        more = durable(texts.mapInArrow(_search(Windows(part, window), window, found is None), FOUND))
        found = more if found is None else found.unionByName(more)
    match = F.when(F.col("item_id").isNotNull(), F.struct("length", "start", "item_id"))
    grouped = found.groupBy("_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item_id")).alias("items"),
                                       F.sort_array(F.collect_set(match), asc=False).alias("matches"))
    in_order = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(in_order, nothing, lambda seen, m: F.struct(
        F.greatest(seen["end"], m["end"]).alias("end"),
        (seen["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(seen["end"], m["start"]))).alias("hit")), lambda seen: seen["hit"])
    return grouped.select(F.col("_id").alias(id_column), "n_words", covered.alias("n_hit"), "items", "matches")


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text",
                     item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents that hold no passage of the items, with all their columns; see ``find_passages``."""
    found = find_passages(docs, items, window, id_column, text_column, item_column, item_text_column)
    return docs.join(found.where("n_hit > 0").select(id_column), id_column, "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those in passages of the benchmark, and the items these come from."""
    found = find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")
