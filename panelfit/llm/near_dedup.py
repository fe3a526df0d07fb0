"""Near-duplicate documents: an exact Jaccard self-join on word shingles with a token-group matrix.

1. Documents with equal shingle sets form one class; from here on a class counts once.
2. A class can only have a partner if at least four fifths of its shingles occur in other classes. A
   fixed part of the hash range is enough to rule most classes out.
3. Each class that is left looks at its rarest shingles, enough of them that two similar classes must
   share one. The smallest class that has such a shingle names the block in which the sharers meet.
4. In a block, similar classes form groups, and a matrix tells which groups hold which shingle. A class
   is compared with the members of a group only if the group's union covers enough of its shingles and
   the two aren't linked yet. Blocks hold a bounded number of classes: larger ones are dealt out as pairs
   of slices.
5. Components of the links, over all blocks, are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable, lookup, with_group
from panelfit.llm.components import connected_components
from panelfit.llm.shingles import mix, shingle_sets

SHINGLE_WORDS = 5
#: Classes in one slice of a block.
SLICE = 1000
#: Sets up to this size are judged by all shingles, larger ones by a third of the hash range.
SMALL_SET = 64
_PART = np.uint64(2**64 // 3)


def _needed(size: int, percent: int) -> int:
    """Fewest shingles that a set must share with any set that it is similar to."""
    return -(-percent * size // 100)


def _judged(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The shingles by which a set is judged; partners of any permitted size send them too."""
    return shingles if len(shingles) * 100 <= SMALL_SET * percent else shingles[: np.searchsorted(shingles, _PART)]


def _class_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole set; sets count as equal when key and size are."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)), keepdims=True) + shingles.sum(keepdims=True)).view(np.int64)[0])


def _sketched(size: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(1), size):
                short = len(_judged(s, percent)) - (len(s) - _needed(len(s), percent))
                rows.append((_class_key(s) if len(s) else None, len(s), max(0, short)))
            keys, sizes, shared = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                                   pa.array(shared, pa.int64())], ["_id", "_class", "n_shingles", "_shared"])

    return sketch


def _long_rows(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.record_batch([pa.array(np.repeat(np.array(keys, np.int64), [len(s) for s in sets])),
                            pa.array(values.view(np.int64))], ["_class", "_token"])


def _judged_tokens(size: int, percent: int, least: int):
    """For each class that a batch holds: the shingles by which it or a partner is judged."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for s in shingle_sets(batch.column(0), size):
                if len(s) >= least:
                    found[_class_key(s)] = s if len(s) <= SMALL_SET else s[: np.searchsorted(s, _PART)].copy()
            yield _long_rows(list(found), list(found.values()))

    return tokens


def _as_binary(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)], pa.binary())],
                                  ["_class", "_set"])

    return sets


def _all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            some = batch.slice(part, 500)
            yield _long_rows(some.column(0).to_pylist(), [np.frombuffer(s, np.uint64) for s in some.column(1).to_pylist()])


class _Ragged:
    """For each of n rows a run of values, gathered for many rows at once."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, n: int) -> None:
        order = np.argsort(rows, kind="stable")
        self.values, self.bounds = values[order], np.searchsorted(rows[order], np.arange(n + 1))

    def counts(self, rows: np.ndarray, among: int) -> np.ndarray:
        """How often each value below ``among`` occurs in the runs of the given rows."""
        starts, lengths = self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.values[places], minlength=among)


def link_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, as places in the list: a spanning forest, not all pairs."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])

    # Groups: sets with the same smallest shingle, which similar sets mostly share.
    _, group = np.unique(tokens[bounds[:-1]], return_inverse=True)
    groups = int(group.max()) + 1
    union = np.unique(tokens.astype(np.int64) * groups + group[owners])
    matrix = _Ragged(union // groups, union % groups, len(vocabulary))
    members = [np.flatnonzero(group == g) for g in range(groups)]
    opened: dict[int, _Ragged] = {}

    root = np.arange(len(sets))
    links = []
    for q in range(len(sets)):
        own = tokens[bounds[q] : bounds[q + 1]]
        for g in np.flatnonzero(matrix.counts(own, groups) >= _needed(len(own), percent)).tolist():
            others = members[g]
            if (root[others] == root[q]).all():
                continue
            if g not in opened:
                inside = np.isin(owners, others)
                opened[g] = _Ragged(tokens[inside], np.searchsorted(others, owners[inside]), len(vocabulary))
            common = opened[g].counts(own, len(others))
            for other in others[100 * common >= percent * (sizes[others] + len(own) - common)].tolist():
                if root[other] != root[q]:
                    links.append((q, other))
                    root[root == root[other]] = root[q]
    return links


def _linked(percent: int):
    def link(key: tuple, block: pa.Table) -> pa.Table:
        classes = block["_class"].to_pylist()
        found = link_block([np.frombuffer(s, np.uint64) for s in block["_set"].to_pylist()], percent)
        return pa.table({"a": pa.array([classes[i] for i, _ in found], pa.int64()), "b": pa.array([classes[j] for _, j in found], pa.int64())})

    return link


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between similar classes."""
    least = next(n for n in range(1, 101) if _needed(n + 1, percent) <= n)  # smaller sets are similar to equal ones only
    by_token = Window.partitionBy("_token")
    tokens = docs.select("_text").mapInArrow(_judged_tokens(size, percent, least), "_class long, _token long")
    shared = (tokens.withColumn("_least", F.min("_class").over(by_token)).withColumn("_most", F.max("_class").over(by_token))
              .where("_least < _most").select("_class", "_token").distinct().groupBy("_class").agg(F.count(F.lit(1)).alias("_found")))
    likely = (classes.where(F.col("n_shingles") >= least).join(shared, "_class", "left")
              .where(F.coalesce("_found", F.lit(0)) >= F.col("_shared")).select("_id", "_class"))
    sets = durable(likely.join(docs, "_id").select("_class", "_text").mapInArrow(_as_binary(size), "_class long, _set binary"))

    # The rarest shingles first, ties by value: an order that is the same for all classes.
    rarity = (sets.mapInArrow(_all_tokens, "_class long, _token long")
              .withColumn("_classes", F.count(F.lit(1)).over(by_token)).where("_classes > 1")
              .groupBy("_class").agg(F.sort_array(F.collect_list(F.struct("_classes", "_token"))).alias("_tokens")))
    total = (F.octet_length("_set") / 8).cast("long")
    spare = total - F.ceil(total * percent / 100) - (total - F.size("_tokens"))
    probes = (sets.join(rarity, "_class").where(spare >= 0)
              .select("_class", F.explode(F.slice("_tokens", 1, (spare + 1).cast("int"))).alias("_token"))
              .select("_class", "_token._token"))
    meets = probes.withColumn("_block", F.min("_class").over(by_token)).select("_block", "_class").distinct()

    slices = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("_block")) / SLICE).cast("int")
    own = F.pmod(F.xxhash64("_class"), F.col("_slices")).cast("int")
    pairs = F.when(F.col("_slices") == 1, F.array(F.lit("0"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("_slices") - 1), lambda other: other != F.col("_own")),
        lambda other: F.concat_ws("-", F.least(other, "_own"), F.greatest(other, "_own"))))
    dealt = (meets.withColumn("_slices", slices).withColumn("_own", own)
             .select("_block", "_class", F.explode(pairs).alias("_pair")))
    return (dealt.join(sets, "_class").groupBy("_block", "_pair").applyInArrow(_linked(percent), "a long, b long"))


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every document: near duplicates share a component.

    Two documents link when the Jaccard similarity of their shingle sets is ``percent`` hundredths or more;
    no link is lost. A component is named by its smallest id. Null and empty texts and texts of white space
    have no shingles and link with nothing. Ids are integers; other columns are ignored. Repeated rows stay
    repeated, in one component. A row without an id gets the component of its text. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    sketches = texts.mapInArrow(_sketched(shingle_words, percent), "_id long, _class long, n_shingles long, _shared long")
    grouped = durable(with_group(sketches, ["_class", "n_shingles"], "_id", "_first", "_size"))
    classes = grouped.where("_id = _first and _class is not null")
    parts = connected_components(_links(texts, classes, shingle_words, percent))
    named = (parts.join(classes.select(F.col("_class").alias("node"), "_first"), "node")
             .withColumn("component_id", F.min("_first").over(Window.partitionBy("component"))).select("_first", "component_id").distinct())
    return lookup(grouped, named, "_first", "_id").select(
        F.col("_id").alias(id_column), "n_shingles", F.coalesce("component_id", "_first").alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return find_near_copies(documents(spark, data_dir))
