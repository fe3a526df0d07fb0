"""Packing token sequences into fixed windows with bounded space, online.

Each task keeps a fixed number of open windows. A document's ids that fill whole windows leave at
once; the rest goes to the open window it fits best. When it fits none, the fullest window is topped
up with its first ids and leaves. At the end of a task its open windows are merged, so one partly
filled window a task remains, and those are merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.byte_bpe import default_ranks, encoder_of
from panelfit.llm.common import documents
from panelfit.session import new_shared_dir

WINDOW = 1024
OPEN_WINDOWS = 64
END_OF_TEXT = 0
_ID_BYTES = 4


class OpenWindows:
    """Bounded-space best-fit packing of pieces; ``pieces`` holds what has left."""

    def __init__(self, first_window: int, size: int, most_open: int) -> None:
        self.next, self.size, self.most_open = first_window, size, most_open
        self.room: dict[int, int] = {}
        self.pieces: list[tuple] = []

    def _put(self, window: int, doc: int, start: int, ids: bytes, total: int) -> None:
        room = self.room.pop(window, self.size)
        self.pieces.append((doc, start, len(ids) // _ID_BYTES, total, window, self.size - room, ids))
        if room > len(ids) // _ID_BYTES:
            self.room[window] = room - len(ids) // _ID_BYTES

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, doc: int, ids: bytes) -> None:
        total = len(ids) // _ID_BYTES
        at = 0
        while total - at >= self.size:
            self._put(self._new(), doc, at, ids[at * _ID_BYTES : (at + self.size) * _ID_BYTES], total)
            at += self.size
        if at == total:
            return
        fits = [(room, window) for window, room in self.room.items() if room >= total - at]
        if fits:
            self._put(min(fits)[1], doc, at, ids[at * _ID_BYTES :], total)
            return
        if len(self.room) >= self.most_open:
            room, fullest = min((room, window) for window, room in self.room.items())
            self._put(fullest, doc, at, ids[at * _ID_BYTES : (at + room) * _ID_BYTES], total)
            at += room
        self._put(self._new(), doc, at, ids[at * _ID_BYTES :], total)


def _merge_layout(used: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Pour partly filled windows into each other: for each, (from, to, new window, new offset) of its parts."""
    moved: dict[int, list[tuple[int, int, int, int]]] = {}
    target, filled = None, size
    for window, length in sorted(used.items(), key=lambda x: (-x[1], x[0])):
        at = 0
        moved[window] = []
        while at < length:
            if filled == size:
                target, filled = window, 0
            step = min(length - at, size - filled)
            moved[window].append((at, at + step, target, filled))
            at, filled = at + step, filled + step
    return moved


def _packer(path: str, size: int, most_open: int):
    schema = pa.schema([("_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(path)
        end = END_OF_TEXT.to_bytes(_ID_BYTES, "little")
        windows = OpenWindows(TaskContext.get().partitionId() << 33, size, most_open)
        held: dict[int, list[tuple]] = {}

        def leave(last: bool) -> Iterator[pa.RecordBatch]:
            """Pieces of full windows; those of open ones wait."""
            out = []
            for piece in windows.pieces:
                held.setdefault(piece[4], []).append(piece)
            windows.pieces = []
            for window in [w for w in held if w not in windows.room]:
                out += held.pop(window)
            if last:
                layout = _merge_layout({w: size - room for w, room in windows.room.items()}, size)
                for window, pieces in held.items():
                    for doc, start, length, total, _, offset, ids in pieces:
                        for a, b, target, there in layout[window]:
                            low, high = max(a, offset), min(b, offset + length)
                            if low < high:
                                out.append((doc, start + low - offset, high - low, total, target, there + low - a,
                                            ids[(low - offset) * _ID_BYTES : (high - offset) * _ID_BYTES]))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

        for batch in batches:
            for i in range(len(batch)):
                windows.add(batch.column(0)[i].as_py(), encode(batch.column(1)[i].as_py() or "") + end)
                if len(windows.pieces) >= 2000:
                    yield from leave(False)
        yield from leave(True)

    return pack, ("_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_tokens(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` ids: one row for each piece.

    Returns ``id, start, length, doc_tokens, sequence_id, offset, ids``: where the piece begins in its
    document, the document's ids in all, the sequence it lies in and where, and its ids as little-endian
    32-bit integers. Each document ends with id 0; null and empty texts are that id alone. Repeated rows are
    packed each on their own. All sequences but those merged last are full. An empty table gives no rows.
    """
    pack, schema = _packer(ranks_path, window, open_windows)
    target = new_shared_dir(docs.sparkSession, "packed")
    docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).mapInArrow(pack, schema).write.parquet(target)
    pieces = docs.sparkSession.read.parquet(target)

    # One partly filled window for each task is left at most; a task's figure of 16 bytes comes to the driver.
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < window).collect()
    moves = [(w, *part) for w, parts in _merge_layout({r.sequence_id: r.used for r in ends}, window).items() for part in parts]
    layout = F.broadcast(docs.sparkSession.createDataFrame(
        moves, "sequence_id long, _from long, _to long, _target long, _there long"))
    low, high = F.greatest("offset", "_from"), F.least(F.col("offset") + F.col("length"), F.col("_to"))
    moved = (pieces.join(layout, "sequence_id", "left")
             .withColumn("_low", F.coalesce(low, "offset"))
             .withColumn("_high", F.when(F.col("_from").isNull(), F.col("offset") + F.col("length")).otherwise(high))
             .where("_low < _high"))
    skip = F.col("_low") - F.col("offset")
    return moved.select(
        F.col("_id").alias(id_column), (F.col("start") + skip).alias("start"), (F.col("_high") - F.col("_low")).alias("length"),
        "doc_tokens", F.coalesce("_target", "sequence_id").alias("sequence_id"),
        F.when(F.col("_from").isNull(), F.col("offset")).otherwise(F.col("_there") + F.col("_low") - F.col("_from")).alias("offset"),
        F.substring("ids", (skip * _ID_BYTES + 1).cast("int"), ((F.col("_high") - F.col("_low")) * _ID_BYTES).cast("int")).alias("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every packed document, its ids given by their CRC-32."""
    return piece_digests(pack_tokens(documents(spark, data_dir), default_ranks()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in the ids' place."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
