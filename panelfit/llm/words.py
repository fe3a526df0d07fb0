"""Words of whole texts in lower case, as bytes or as numbers in a vocabulary.

A word is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that are worked on together; a single longer text makes a longer shard.
SHARD_BYTES = 4 << 20
#: Bytes of query texts that the tasks of one pass hold.
SLICE_BYTES = 4 << 20


def _kept(byte: int) -> int:
    return byte if byte > 127 or chr(byte).isalnum() else 32


_PLAIN = bytes(_kept(b) for b in range(256)).translate(bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; none for null."""
    return text.encode().translate(_PLAIN).split() if text else []


def numbered(texts: list[str | None], vocabulary: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as numbers in a row, each text followed by a 0, and where each text starts.

    Words outside the vocabulary, whose numbers begin at 1, are 0 as well. The last start is the end of all.
    """
    parts = [np.zeros(0, np.int64)]
    for text in texts:
        words = words_of(text)
        part = np.zeros(len(words) + 1, np.int64)
        part[:-1] = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
        parts.append(part)
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[1:])])


def shards(batches: Iterator[pa.RecordBatch], most: int = SHARD_BYTES) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """The ids and texts of two-column batches, in shards of about ``most`` bytes of text."""
    for batch in batches:
        first = held = 0
        texts = []
        for i, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= most or i == len(batch):
                yield batch.column(0).slice(first, i - first), texts
                first, held, texts = i, 0, []


def slices(items: DataFrame, id_column: str, text_column: str, most: int = SLICE_BYTES) -> Iterator[list[tuple[str, str]]]:
    """Id, as text, and text of all items that have both, in slices of about ``most`` bytes.

    The caller sees one slice at a time, so any number of items passes in bounded memory. There is always a
    first slice, empty if no item has a text.
    """
    rows = items.select(F.col(id_column).cast("string"), F.col(text_column)).dropna()
    part, held = [], 0
    started = False
    for row in rows.toLocalIterator():
        part.append(tuple(row))
        held += len(row[1])
        if held >= most:
            yield part
            part, held, started = [], 0, True
    if part or not started:
        yield part
