"""Byte-level BPE over a rank file (one base64 token and its id a line), with ids remembered by text part."""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import tiktoken

#: How the vocabulary's own tokenizer cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text parts whose ids a task remembers, and how long such a part may be.
REMEMBERED, LONGEST = 400_000, 64
#: White space so long that cutting the text by pattern would fail.
_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file; the first free id is the end-of-text token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


class CachedEncoder:
    """Ids of whole texts as little-endian 32-bit bytes.

    No token spans a single blank between two characters that aren't white space, so the ids of such a text
    are those of its blank-separated parts in a row, and most parts have been seen before. Texts with two
    white-space characters in a row or with the end-of-text string are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.encoding = load_encoding(path)
        self.whole = re.compile("|".join([r"\s\s", *map(re.escape, self.encoding.special_tokens_set)]))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids, done = array("I"), 0
        for gap in _GAP.finditer(text):
            # The pattern takes a gap as one part, but leaves its last character to a word behind it.
            end = gap.end() - (gap.end() < len(text))
            ids.extend(self.encoding.encode(text[done : gap.start()], allowed_special="all"))
            ids.extend(self.encoding._encode_single_piece(text[gap.start() : end]))
            done = end
        ids.extend(self.encoding.encode(text[done:], allowed_special="all"))
        return ids.tobytes()

    def __call__(self, text: str) -> bytes:
        if self.whole.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        known = self.known
        out = [self.encode(first)]
        for part in rest:
            ids = known.get(part)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = array("I", self.encoding.encode_ordinary(" " + part)).tobytes()
                if len(part) <= LONGEST:
                    known[part] = ids
            out.append(ids)
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def encoder_of(path: str) -> CachedEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know the parts of earlier ones."""
    return CachedEncoder(path)
