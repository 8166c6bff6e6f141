"""Byte-level byte-pair encoding and decoding through a model serialised from a rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import PieceEncoder, byte_characters, map_texts, record_batch, tokenizer_file, visible

#: Entries of each cache of an encoder: about 30 MB.
CACHED_PIECES = 150_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order, from lines of base64 token and rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks aren't 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks.

    Pieces are the byte-mapped tokens, scored by negative rank so that the lowest rank
    merges first; normalisation is the identity. The unknown piece comes last.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    characters = byte_characters()
    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join([characters[b] for b in token]), score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> PieceEncoder:
    """Encoder for a rank file, kept for the life of the process."""
    import sentencepiece

    tokens = read_ranks(path)
    model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
    whole = {token: [i] for i, token in enumerate(tokens)}

    def encode_piece(piece: str) -> list[int]:
        return whole.get(piece.encode("utf-8")) or model.encode(visible(piece))

    return PieceEncoder(encode_piece, cache_size=CACHED_PIECES)


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers).

    Null texts count as empty and give no ids. Repeated rows and null keys stay; other
    columns are ignored; an empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            yield record_batch(schema, batch.column(0), [encoder.ids(x.as_py()) for x in batch.column(1)])

    return map_texts(docs, doc_id, text, "doc_id long, ids binary", encode)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for. Null ids decode to null."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = read_ranks(ranks).__getitem__
        for batch in batches:
            ids = [x.as_py() for x in batch.column(1)]
            texts = [None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield record_batch(schema, batch.column(0), batch.column(1), texts)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents: token count and digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
