"""Exact deduplication by composable polynomial fingerprints.

A text is hashed in fixed chunks, all chunks of a batch at once; chunk hashes combine by shifting
the left part by the right part's length, so a huge text costs no more memory than its chunks and
parts hashed apart can be joined later. Texts with equal fingerprints are then compared chunk by
chunk with the text of the group's smallest id, so a hash collision never merges two texts.

Texts count as equal when they are identical after each run of spaces and of the control characters
tab to carriage return is replaced by one space. Null counts as the empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents, durable, with_group

CHUNK = 4096
PRIME = 2**31 - 1
BASES = (1_103_515_245, 741_103_597)
#: Members of a group that are compared with one copy of its first text.
COMPARED_TOGETHER = 250


def _chunk_weights() -> np.ndarray:
    """Powers of each base for the places of a chunk; products with bytes sum exactly in a double."""
    weights = np.ones((CHUNK, len(BASES)))
    for column, base in enumerate(BASES):
        for place in range(CHUNK - 2, -1, -1):
            weights[place, column] = int(weights[place + 1, column]) * base % PRIME
    return weights


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The fingerprint of two byte strings in a row from the fingerprints of both."""
    return tuple((a * pow(base, right_length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES))


def fingerprints(texts: list[bytes], weights: np.ndarray) -> Iterator[int]:
    """One 62-bit fingerprint for each byte string; zero bytes that fill up the first chunk don't count."""
    for first in range(0, len(texts), 512):
        some = texts[first : first + 512]
        counts = [-(-len(t) // CHUNK) for t in some]
        filled = b"".join(part for t in some for part in (bytes(-len(t) % CHUNK), t))
        chunks = np.frombuffer(filled, np.uint8).reshape(-1, CHUNK)
        hashes = [tuple(h) for part in range(0, len(chunks), 1024)
                  for h in (chunks[part : part + 1024].astype(np.float64) @ weights % PRIME).astype(np.int64).tolist()]
        at = 0
        for count in counts:
            total = (0,) * len(BASES)
            for one in hashes[at : at + count]:
                total = combine(total, one, CHUNK) if any(total) else one
            at += count
            yield total[0] << 31 | total[1]


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = _chunk_weights()
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).to_pylist()
        yield pa.record_batch([
            batch.column(0), pa.array(fingerprints(texts, weights), pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts])], ["_id", "_print", "_bytes", "text_sha256"])


def _same(a: bytes, b: bytes, chunk: int = 1 << 20) -> bool:
    left, right = memoryview(a), memoryview(b)
    return len(a) == len(b) and all(left[i : i + chunk] == right[i : i + chunk] for i in range(0, len(a), chunk))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by group with the group's first text ahead; it stays in hand while the others stream by."""
    group, first = None, b""
    for batch in batches:
        ids, keys, leads, texts = (batch.column(i) for i in range(4))
        out = []
        for row, (key, lead) in enumerate(zip(keys.to_pylist(), leads.to_pylist())):
            text = texts[row].as_py().encode()
            if lead:
                group, first = key, text
            else:
                if key != group:
                    raise ValueError("a group arrived without its first text")
                out.append((row, _same(first, text)))
        rows = pa.array([r for r, _ in out], pa.int64())
        yield pa.record_batch([ids.take(rows), pa.array([s for _, s in out], pa.bool_())], ["_id", "_same"])


def normalised(text: Column) -> Column:
    """Each run of spaces and of tab to carriage return as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents of equal text: ``id, keep_id, group_size, kept, text_sha256``, one row per input row.

    Ids are integers; other columns are ignored. The smallest id of a group stays. Documents that are null,
    empty or empty but for white space are normalised like any other ("" and " " differ). Rows that repeat id
    and text stay or go together. Rows without an id stay. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), normalised(F.col(text_column)).alias("_text"))
    prints = durable(texts.mapInArrow(_fingerprinted, "_id long, _print long, _bytes long, text_sha256 string"))
    grouped = durable(with_group(prints, ["_print", "_bytes"], "_id", "_first", "_size"))
    alone, shared = grouped.where("_size = 1"), grouped.where("_size > 1")

    slices = F.ceil(F.col("_size") / COMPARED_TOGETHER).cast("int")
    leads = F.col("_id").eqNullSafe(F.col("_first"))
    compared = (texts.join(shared.select("_id", "_first", "_size"), "_id")
                .withColumn("_lead", leads)
                .withColumn("_slice", F.explode(F.when(leads, F.sequence(F.lit(0), slices - 1))
                                                .otherwise(F.array(F.pmod(F.xxhash64("_id"), slices).cast("int")))))
                .withColumn("_group", F.concat_ws(":", "_first", "_slice"))
                .repartition("_group").sortWithinPartitions("_group", F.desc("_lead"))
                .select("_id", "_group", "_lead", "_text")
                .mapInArrow(_compared, "_id long, _same boolean")
                .groupBy("_id").agg(F.min("_same").alias("_same")))  # repeated rows were compared more than once
    # A text that only shares the fingerprint of its group goes by its SHA-256 from here on.
    settled = (shared.join(compared, "_id", "left")
               .withColumn("_variant", F.when(F.col("_same") | leads, "").otherwise(F.col("text_sha256")))
               .select("_id", "text_sha256", "_print", "_bytes", "_variant"))
    settled = with_group(settled, ["_print", "_bytes", "_variant"], "_id", "_first", "_size")
    columns = [F.col("_id").alias(id_column), F.col("_first").alias("keep_id"), F.col("_size").alias("group_size"),
               leads.alias("kept"), F.col("text_sha256")]
    return alone.select(columns).unionByName(settled.select(columns))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays and the size of its group of equal texts."""
    return find_exact_copies(documents(spark, data_dir))
