"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding back to text.

All ways to cut a word into pieces form a lattice. A forward Viterbi pass gives the best score from the
word's start to each place. A backward A* search from its end uses these scores as an exact forecast, so it
finds complete segmentations best first and does no more work than the number wanted needs. Pieces never
span a blank that follows a character, so a text's best segmentations combine those of its words.

A piece's score is the logarithm of its share in the texts: the model's own encoding of all texts is counted
first. A segmentation's score is thus its log-likelihood if pieces follow each other independently.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.common import documents

BLANK = "▁"
#: Segmentations wanted for each text; words that a task remembers, and the longest word among them.
BEST = 3
REMEMBERED, LONGEST = 500_000, 50
#: Scores are whole multiples of this, so that their sums are exact and equal ways tie.
STEP = 2.0**-20
INFINITE = float("inf")
NOTHING = ({}, None, 0.0)


def word_pattern(pieces: Collection[str]) -> re.Pattern[str]:
    """Cuts a normalised text where no piece can lie across: before blanks, line breaks, and marks that never follow a letter in a piece."""
    marks = set("\n.,;:!?()[]\"'*&%$#|-") - {b for piece in pieces for a, b in zip(piece, piece[1:]) if a.isalnum() or a == "_"}
    marks = "".join(map(re.escape, sorted(marks)))
    return re.compile(rf"{BLANK}*\w++(?=[{BLANK}{marks}]|\Z)|{BLANK}+[^{BLANK}\n]*|\n|[^{BLANK}\n]+")


def piece_counts(docs: DataFrame, model_path: str, text_column: str = "text") -> np.ndarray:
    """How often each piece occurs in the model's own encoding of all texts; one number for each id of the vocabulary.

    Each task encodes the distinct words of a batch once. A line break in front of a word keeps the model from adding a blank.
    """
    import sentencepiece

    size = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = sentencepiece.SentencePieceProcessor(model_file=model_path), np.zeros(size, np.int64)
        words = word_pattern([model.id_to_piece(i) for i in range(size) if not model.is_byte(i)])
        before = np.bincount(model.encode("\n"), minlength=size)
        for batch in batches:
            seen = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(words.findall(model.normalize(text)))
            names = iter(seen.items())
            while some := list(itertools.islice(names, 50_000)):
                pieces, times = model.encode(["\n" + name for name, _ in some]), np.array([n for _, n in some])
                ids = np.fromiter(itertools.chain.from_iterable(pieces), np.int64)
                found = np.bincount(ids, np.repeat(times, list(map(len, pieces))), size)
                counts += found.astype(np.int64) - before * times.sum()
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    found = docs.select(F.col(text_column).alias("_text")).where("_text <> ''").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, np.int64)
    for piece, n in found.collect():
        counts[piece] = n
    return counts


class PieceLattice:
    """Segments words and texts. A character that is no piece itself always becomes its UTF-8 byte pieces.

    ``counts`` holds the occurrences of each id. Half an occurrence is added to each, so that unseen pieces have a score too.
    """

    def __init__(self, model_path: str, counts: np.ndarray, best: int = BEST) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.normalise, self.best = model.normalize, best
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.text = {i: model.id_to_piece(i).replace(BLANK, " ").encode() for i in ids if not model.is_control(i) and not model.is_unknown(i)}
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        total = sum(int(counts[i]) + 0.5 for i in self.text)
        self.scores = {i: round(math.log((counts[i] + 0.5) / total) / STEP) * STEP for i in self.text}
        self.pieces = {model.id_to_piece(i): (i, self.scores[i]) for i in self.text if not model.is_byte(i)}
        self.widest = max(map(len, self.pieces))
        #: By character: what may follow, and the id and score if a piece ends there.
        self.tree: dict = {}
        for piece, (number, score) in sorted(self.pieces.items()):
            level = self.tree
            for letter in piece[:-1]:
                level = level.setdefault(letter, ({}, None, 0.0))[0]
            level[piece[-1]] = (level.get(piece[-1], ({},))[0], number, score)
        self.words = word_pattern(self.pieces)
        self.known: dict[str, tuple[float, float, bytes]] = {}

    def spelled(self, letter: str) -> tuple[tuple[int, ...], float]:
        """The byte pieces of a character outside the vocabulary, and their score."""
        ids = tuple(self.bytes[b] for b in letter.encode())
        return ids, sum(map(self.scores.__getitem__, ids))

    def _viterbi(self, word: str) -> tuple[float, float, bytes]:
        """Score of the best segmentation, what the second best scores less, and the best one's ids."""
        size, tree = len(word), self.tree
        first = [-INFINITE] * (size + 1)
        second, back = first.copy(), first.copy()
        first[0] = 0.0
        for start, letter in enumerate(word):
            best, next_best, end = first[start], second[start], start + 1
            level, piece, score = tree.get(letter, NOTHING)
            if piece is None:
                ids, score = self.spelled(letter)
                first[end], second[end], back[end] = best + score, next_best + score, (start, ids)
                continue
            while True:
                if piece is not None:
                    score += best
                    if score > first[end]:
                        other = next_best - best + score
                        second[end] = other if other > first[end] else first[end]
                        first[end], back[end] = score, (start, piece)
                    elif score > second[end]:
                        second[end] = score
                if end == size or (found := level.get(word[end])) is None:
                    break
                level, piece, score = found
                end += 1
        ids = []
        while size:
            size, piece = back[size]
            ids += reversed(piece) if isinstance(piece, tuple) else (piece,)
        return first[-1], first[-1] - second[-1], array("i", reversed(ids)).tobytes()

    def segment(self, word: str) -> list[tuple[float, bytes]]:
        """Up to ``best`` segmentations with their scores, best first; ids as 32-bit integers."""
        size = len(word)
        into: list[list[tuple[int, object, float]]] = [[] for _ in range(size + 1)]
        forward = [0.0] * (size + 1)
        for start in range(size):
            if start:
                forward[start] = max([forward[s] + score for s, _, score in into[start]])
            if word[start] not in self.pieces:
                into[start + 1].append((start, *self.spelled(word[start])))
                continue
            level = self.tree
            for end, letter in enumerate(word[start : start + self.widest], start + 1):
                if letter not in level:
                    break
                level, piece, score = level[letter]
                if piece is not None:
                    into[end].append((start, piece, score))
        forward[size] = max([forward[s] + score for s, _, score in into[size]])

        # Cost, place, order of arrival, score behind the place, and the pieces behind it as a chain. Of equal costs the
        # place nearest to the word's start goes first, or a long word with many equal ways would be searched in its whole breadth.
        heap, found, arrived = [(-forward[size], size, 0, 0.0, None)], [], 0
        while heap and len(found) < self.best:
            cost, place, _, behind, chain = heapq.heappop(heap)
            if not place:
                ids = array("i")
                while chain:
                    ids.extend(chain[0] if isinstance(chain[0], tuple) else (chain[0],))
                    chain = chain[1]
                found.append((-cost, ids.tobytes()))
                continue
            for start, piece, score in into[place]:
                arrived += 1
                heapq.heappush(heap, (-(forward[start] + score + behind), start, arrived, score + behind, (piece, chain)))
        return found

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """Up to ``best`` segmentations of a whole text, best first."""
        known, names = self.known, self.words.findall(self.normalise(text))
        if len(known) > REMEMBERED:
            known.clear()
        long = {}
        for word in set(names).difference(known):
            (known if len(word) <= LONGEST else long)[word] = self._viterbi(word)
        words = [known[name] for name in names] if not long else [known.get(name) or long[name] for name in names]
        ids, top = [w[2] for w in words], sum([w[0] for w in words])
        out = [(top, b"".join(ids))]
        # Only the words whose second way costs least can differ from their best way in the text's best ones.
        losses = [w[1] for w in words]
        places = [i for i in sorted(heapq.nsmallest(self.best - 1, range(len(words)), key=losses.__getitem__)) if losses[i] < INFINITE]
        ways = [self.segment(names[i]) for i in places]
        costs = ((sum(w[0][0] - w[c][0] for w, c in zip(ways, choice)), choice)
                 for choice in itertools.product(*(range(len(w)) for w in ways)) if any(choice))
        for cost, choice in heapq.nsmallest(self.best - 1, costs):
            other = ids.copy()
            for place, way, c in zip(places, ways, choice):
                other[place] = way[c][1]
            out.append((top - cost, b"".join(other)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the blank that normalisation puts in front."""
        return b"".join(map(self.text.__getitem__, array("i", ids))).decode(errors="replace")[1:]


@functools.lru_cache(maxsize=1)
def lattice_of(model_path: str, counts: bytes, best: int) -> PieceLattice:
    """One lattice for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return PieceLattice(model_path, np.frombuffer(counts, np.int64), best)


def segment_texts(docs: DataFrame, model_path: str, counts: np.ndarray, best: int = BEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, rank, score, ids, restored``: up to ``best`` segmentations of each text, best first.

    ``counts`` are those of ``piece_counts``; ``score`` sums the logarithms of the pieces' shares; ``ids`` are little-endian 32-bit integers; ``restored`` tells whether
    decoding the best one gives the normalised text back. Null and empty texts have one segmentation without pieces. Repeated
    rows stay repeated; other columns are ignored.
    """

    counted = np.ascontiguousarray(counts, np.int64).tobytes()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model_path, counted, best)
        names = ["_id", "rank", "score", "ids", "restored"]
        for batch in batches:
            for part in range(0, len(batch), 200):
                out = []
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(part, 200).columns)):
                    plain = lattice.normalise(text or "").replace(BLANK, " ")[1:]
                    ways = lattice.encode(text or "")
                    restored = lattice.decode(ways[0][1]) == plain
                    out += [(doc, rank, score, ids, restored) for rank, (score, ids) in enumerate(ways, 1)]
                kinds = (pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.bool_())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return (docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
            .mapInArrow(segment, "_id long, rank int, score double, ids binary, restored boolean").withColumnRenamed("_id", id_column))


def segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document, their ids given by number and CRC-32."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, data_dir)
    return segment_texts(docs, model, piece_counts(docs, model)).select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "restored")
