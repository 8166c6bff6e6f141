"""Binary token-id files with keyed access through a minimal perfect hash.

A shard is two files. ``*.ids`` holds nothing but the ids of its documents, one after the
other, as little-endian unsigned integers of 16 or 32 bits. ``*.index`` is a numpy archive
with the document keys in order and, for each slot of a minimal perfect hash over the keys,
a fingerprint of the key and the place of its ids in the payload.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_path
from ..sources.tables import read_table
from .tokens import map_texts, record_batch, tokenizer_encoder, tokenizer_file

SHARDS = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("width", T.StringType()),
        T.StructField("documents", T.LongType()),
        T.StructField("tokens", T.LongType()),
    ]
)


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys, a different function for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct integer keys one to one to 0 .. n - 1, in about three bits a key.

    Level by level, each key left over is hashed to a bit. Bits hit by one key are set and
    settle it; keys that collide go on to the next level. A key's number is the count of set
    bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = max(2, 2 * len(keys))
            at = (mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that the hash wasn't built from gets any slot, or -1."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            out[left[hit]] = self.before[at[hit]]
            left, base = left[~hit], base + size
        return out


def build_index(keys: np.ndarray, nulls: int, lengths: np.ndarray) -> bytes:
    """Index of a shard whose first ``nulls`` documents have no key and whose other keys ascend."""
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    slots = table.slots(distinct)
    prints, record, count = (np.zeros(len(distinct), t) for t in (np.uint32, np.int64, np.int64))
    prints[slots], record[slots], count[slots] = mix(distinct, 99) >> np.uint64(32), first + nulls, copies
    out = io.BytesIO()
    np.savez(
        out, keys=keys, nulls=nulls, starts=starts, sizes=table.sizes, bits=np.packbits(table.bits), n_bits=len(table.bits),
        prints=prints, record=record, count=count,
    )
    return out.getvalue()


class TokenShard:
    """Reads the ids of documents from one shard by their keys."""

    def __init__(self, path: str, width: str):
        files, place = fs.FileSystem.from_uri(path)
        with files.open_input_file(place + ".index") as f:
            index = np.load(io.BytesIO(f.read()))
            self.index = {k: index[k] for k in index.files}
        self.hash = PerfectHash(self.index["sizes"], np.unpackbits(self.index["bits"], count=int(self.index["n_bits"])).astype(bool))
        self.payload, self.width = files.open_input_file(place + ".ids"), np.dtype(width)

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self.payload.close()

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record of each key and how many it has; 0 for keys whose fingerprint isn't stored."""
        if not len(self.index["prints"]):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.index["prints"][slots] == (mix(keys, 99) >> np.uint64(32)).astype(np.uint32))
        return self.index["record"][slots], np.where(known, self.index["count"][slots], 0)

    def read(self, record: int) -> tuple[int, np.ndarray]:
        """Ids before a record in this shard, and its own ids."""
        start, end = self.index["starts"][record : record + 2].tolist()
        self.payload.seek(start * self.width.itemsize)
        return start, np.frombuffer(self.payload.read((end - start) * self.width.itemsize), self.width)

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the first document with this key, in constant time; None if there is none."""
        first, count = self.records(np.array([key], np.int64))
        return self.read(int(first[0]))[1] if count[0] else None


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, shards: int | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode documents and write their ids to binary shards in ascending key order.

    Each text is encoded once and closed with ``end_id``; only the ids are shuffled, to key
    ranges between approximate quantiles of the keys. ``shards`` defaults to the session's
    shuffle partitions. A shard's files get a name of their own for each task attempt, and the
    table that is returned names those of the attempts that succeeded: ``shard``, ``path``,
    ``width``, ``documents``, ``tokens``, one row per shard that holds documents.

    Null texts count as empty. Rows without a key come first and can only be read in order.
    Rows that share a key stay next to each other, ordered by their ids. Other columns are
    ignored; an empty table writes no files.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / shards for i in range(1, shards)] or [0.5]
    quantiles = docs.agg(F.percentile_approx(F.col(doc_id).cast("long"), at, 10 * shards + 1000)).first()[0]
    bounds = np.unique(np.array(quantiles or [], np.int64))
    encoded_schema = pa.schema([("shard", pa.int32()), ("key", pa.int64()), ("ids", pa.binary())])
    written_schema = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("width", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer)
        end = end_id.to_bytes(np.dtype(encoder.width).itemsize, "little")
        for batch in batches:
            keys = batch.column(0).cast(pa.int64())
            shard = np.where(keys.is_null(), 0, np.searchsorted(bounds, keys.fill_null(0).to_numpy(), "right"))
            yield record_batch(encoded_schema, shard.astype(np.int32), keys, [encoder.ids(x.as_py()) + end for x in batch.column(1)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = tokenizer_encoder(tokenizer).width
        files, place = fs.FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        payload, shard, nulls, keys, lengths = None, None, 0, [], []

        def close() -> pa.RecordBatch:
            payload.close()
            n = np.concatenate(lengths)
            with files.open_output_stream(f"{place}/{name}.index") as f:
                f.write(build_index(np.concatenate(keys), nulls, n))
            return record_batch(written_schema, [shard], [f"{folder}/{name}"], [width], [len(n)], [int(n.sum())])

        for batch in batches:
            own = batch.column(0).to_numpy()
            for cut in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
                if not len(cut):
                    continue
                if own[cut[0]] != shard:
                    if payload:
                        yield close()
                    shard, nulls, keys, lengths = int(own[cut[0]]), 0, [], []
                    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
                    payload = files.open_output_stream(f"{place}/{name}.ids")
                part = batch.slice(cut[0], len(cut))
                ids = part.column(2)
                payload.write(b"".join(x.as_py() for x in ids))
                nulls += part.column(1).null_count
                keys.append(part.column(1).drop_null().to_numpy())
                lengths.append(pa.compute.binary_length(ids).to_numpy() // np.dtype(width).itemsize)
        if payload:
            yield close()

    written = (
        map_texts(docs, doc_id, text, "shard int, key long, ids binary", encode)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "key", "ids")
        .mapInArrow(write, SHARDS)
    )
    return spark.createDataFrame(written.collect(), SHARDS)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read documents back from token files, each through its key in the shard's index.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian
    unsigned 32-bit integers. ``shards`` is the table that ``write_token_files`` returned.
    """
    spark = shards.sparkSession
    total, rows = 0, []
    for row in sorted(shards.collect()):
        rows.append((*row, total))
        total += row.tokens
    placed = spark.createDataFrame(rows, T.StructType([*SHARDS, T.StructField("base", T.LongType())]))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            with TokenShard(row["path"], row["width"]) as shard:
                keys, nulls = shard.index["keys"], int(shard.index["nulls"])
                distinct = np.unique(keys)
                first, count = shard.records(distinct)
                owners = [*[(None, i) for i in range(nulls)], *[(k, r + i) for k, r, n in zip(distinct.tolist(), first.tolist(), count.tolist()) for i in range(n)]]
                for i in range(0, len(owners), 1000):
                    found = [(key, *shard.read(record)) for key, record in owners[i : i + 1000]]
                    yield record_batch(
                        schema, [k for k, _, _ in found], [row["base"] + s for _, s, _ in found], [x.astype("<u4").tobytes() for _, _, x in found]
                    )

    return placed.repartitionById(max(1, len(rows)), F.col("shard")).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and give a checksum of each document's ids."""
    shards = write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), fresh_path(spark, "token-files"), end_id=1
    )
    return read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
