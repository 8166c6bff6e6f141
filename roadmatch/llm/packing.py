"""Harmonic packing of documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import CACHED_PIECES, map_texts, record_batch, tokenizer_encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def cut_lengths(n: int, capacity: int, max_padding: float) -> list[int]:
    """Lengths of the pieces that ``n`` tokens are cut into.

    Full sequences come first. A rest of class k (k of its length fit one sequence) stays
    whole if k such pieces leave at most ``max_padding`` of a sequence unused; otherwise a
    piece that exactly fits class k + 1 is cut off, and the remainder is treated likewise.
    """
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        piece = rest if capacity - k * rest <= k + max_padding * capacity else capacity // (k + 1)
        out.append(piece)
        rest -= piece
    return out


def best_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Put pieces, longest first, each into the fullest sequence that has room for it."""
    by_room: list[list[list[tuple]]] = [[] for _ in range(capacity + 1)]
    bins = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        room = next((r for r in range(piece[2], capacity + 1) if by_room[r]), None)
        if room is None:
            room, found = capacity, []
            bins.append(found)
        else:
            found = by_room[room].pop()
        found.append(piece)
        by_room[room - piece[2]].append(found)
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
    cached_pieces: int = CACHED_PIECES,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens, without a shuffle.

    Each document is encoded, closed with ``end_id`` and cut into pieces whose lengths fall
    into reciprocal-capacity classes: a sequence of class k takes exactly k pieces. Every
    task fills its own sequences and at its end puts the pieces of sequences still open
    together by best fit, so a task leaves about one sequence that isn't full. It holds at
    most one open sequence per class. ``cached_pieces`` bounds the memory of a task's encoder.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. Null and empty texts are documents of the end id
    alone; repeated rows and null keys are packed like any other row; other columns are
    ignored; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer, cached_pieces)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 32
        open_bins: dict[int, list[tuple]] = {}
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for key, start, length, total, ids in pieces:
                rows.append((key, start, length, total, sequence, offset, ids))
                offset += length
            sequence += 1

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(value.as_py())
                if encoder.width == "<u2":
                    ids = widen(ids)
                ids += end
                total, start = len(ids) // 4, 0
                for length in cut_lengths(total, capacity, max_padding):
                    k = capacity // length
                    pieces = open_bins.setdefault(k, [])
                    pieces.append((key, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                    if len(pieces) == k:
                        close(open_bins.pop(k))
            if rows:
                yield record_batch(_PIECES, *zip(*rows))
                rows.clear()
        for pieces in best_fit([p for pieces in open_bins.values() for p in pieces], capacity):
            close(pieces)
        if rows:
            yield record_batch(_PIECES, *zip(*rows))

    return map_texts(docs, doc_id, text, PIECES, pack)


def widen(ids: bytes) -> bytes:
    """16-bit ids as 32-bit ids."""
    import numpy as np

    return np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
