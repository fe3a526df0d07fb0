"""Secrets in texts: patterns for known forms, and a token-efficiency test for random strings.

A byte-pair vocabulary packs words and names into few tokens, but needs a token for every one or two
characters of a random string. Strings of letters and digits with few characters a token are therefore
reported, unless they are known digests (hexadecimal, of a usual length), UUIDs, numbers or made of words.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.byte_bpe import default_ranks, load_encoding
from panelfit.llm.common import documents

#: Known forms, in their order of rank. Each has a pattern, the group that must be long enough and its length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*KNOWN, "random")
#: A string counts as random at this many characters a token or fewer.
CHARACTERS_PER_TOKEN = 2.0
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs and digests that stand alone or between marks.
_DIGEST = re.compile(r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|"
                     + "|".join(f"[0-9a-f]{{{n}}}|[0-9A-F]{{{n}}}" for n in (32, 40, 48, 56, 64, 96, 128)) + r")(?![A-Za-z0-9])")
_NUMBER = re.compile(r"[0-9+/_=-]+([eE][0-9+-]+)?\Z")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPANS = "array<struct<kind:string,start:long,end:long,characters_per_token:double>>"


def _has_words(string: str, encoding) -> bool:
    """Names in capitals or with many marks have few characters a token too, but not their words in lower case."""
    words = " ".join(_WORD.findall(string)).lower()
    return len(words.replace(" ", "")) > CHARACTERS_PER_TOKEN * len(encoding.encode_ordinary(f" {words}"))


def _random_spans(text: str, start: int, end: int, taken: list, encoding, marks: str = "=/+_-") -> list[tuple[str, int, int, float]]:
    """The string itself if it is random, else its random parts between marks: a name or path may be joined to a secret.

    The other marks also stand within secrets, but "=" only at their end, so random parts beside it come first.
    """
    string, whole, found = text[start:end], [], []
    if not _STRING.match(string) or _NUMBER.match(string):
        return []
    nearest = bisect.bisect_left(taken, end, key=lambda span: span[0])
    if not nearest or taken[nearest - 1][1] <= start:
        ratio = len(string) / len(encoding.encode_ordinary(string))
        if ratio <= CHARACTERS_PER_TOKEN and not _has_words(string, encoding):
            whole = [("random", start, end, ratio)]
    mark = next((m for m in marks if m in string), None)
    if mark and (mark == "=" or not whole):
        for part in re.split(rf"{re.escape(mark)}(?!{re.escape(mark)}|\Z)", string):
            found += _random_spans(text, start, start + len(part), taken, encoding, marks[marks.index(mark) + 1 :])
            start += len(part) + 1
    return found or whole


def secret_spans(text: str, encoding) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end and characters a token of each secret; code points, end exclusive."""
    known = [(kind, m.start(), m.end(), None) for kind, (pattern, group, least) in KNOWN.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    found, taken = [*known], []
    for _, start, end, _ in sorted(known, key=lambda s: s[1]):
        # Ends that never fall, so that the last span before a place tells whether any reaches into it.
        taken.append((start, max(end, taken[-1][1] if taken else 0)))
    for m in _STRING.finditer(text):
        start = m.start()
        for digest in _DIGEST.finditer(text, m.start(), m.end()):
            found += _random_spans(text, start, digest.start(), taken, encoding)
            start = digest.end()
        found += _random_spans(text, start, m.end(), taken, encoding)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, secrets`` for every document: its spans by start, each with kind and, for random strings, the ratio.

    Null and empty texts have no spans. Repeated rows stay repeated; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("characters_per_token", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "characters_per_token"), s)) for s in secret_spans(t.as_py() or "", encoding)]
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["_id", "secrets"])

    return (docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
            .mapInArrow(scan, f"_id long, secrets {_SPANS}").withColumnRenamed("_id", id_column))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its secrets of known form, their digest, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents(spark, data_dir), default_ranks()).select(
        "doc_id", *map(counted, KNOWN), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*KNOWN))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
