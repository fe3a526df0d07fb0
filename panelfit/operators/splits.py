"""Deterministic hash splits: hold-out, k-fold and grouped.

A row's side depends only on its key: h is the first 8 hex digits of
md5('<seed>|<key parts>') read as an integer, so the split is the same on any
partitioning, any row order and any engine that has md5.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(parts: Sequence[Column | str], seed: int | str = 42, salt: str | None = None) -> Column:
    texts = [F.lit(str(seed))]
    if salt is not None:
        texts.append(F.lit(salt))
    texts += [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    digest = F.md5(F.concat_ws("|", *texts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test(h: Column, k: int = 5) -> Column:
    return (h % F.lit(k)) == 0


def fold_of(h: Column, k: int = 5) -> Column:
    return (h % F.lit(k)).cast("int")
