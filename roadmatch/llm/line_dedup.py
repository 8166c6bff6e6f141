"""Removal of lines that several documents share, with an index that documents can join and leave.

The index is three kinds of Parquet tables below one folder: a log of references from lines
to documents, the exact reference counts of shared lines, and a cuckoo filter of the shared
lines of each shard. An update writes new files and leaves the old ones alone, so a stopped
update harms nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from ..sources.tables import read_table
from .cuckoo import CuckooFilter
from .tokens import map_texts, record_batch

#: Lines whose stripped form has fewer code points are never removed.
LEAST_CODE_POINTS = 10
#: Tasks that share the lookups of one shard, so that a very common line is no bottleneck.
SPREAD = 8

_WHITE = b" \t\n\x0b\f\r"
_REFERENCES = pa.schema([("key", pa.binary()), ("doc_id", pa.int64())])


def line_key(line: bytes) -> bytes | None:
    """Hash of a line without white space at its ends and with A-Z in lower case; None if it is short."""
    line = line.strip(_WHITE).lower()
    if len(line) < LEAST_CODE_POINTS or len(line) < 4 * LEAST_CODE_POINTS and len(line.decode("utf-8")) < LEAST_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of each different line of a document, with its ``doc_id``; null ids refer to nothing."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for owner, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if owner is not None and value.is_valid:
                    own = {line_key(x) for x in value.as_buffer().to_pybytes().split(b"\n")} - {None}
                    keys += own
                    owners += [owner] * len(own)
            yield record_batch(_REFERENCES, keys, owners)

    return map_texts(docs.withColumn(doc_id, F.col(doc_id).cast("long")), doc_id, text, "key binary, doc_id long", refer)


class LineIndex(NamedTuple):
    """Where the tables of an index lie. ``shards`` stays the same for the life of an index."""

    folder: str
    shards: int
    log: tuple[str, ...] = ()
    shared: str | None = None
    filters: str | None = None


def shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def new_index(spark: SparkSession, folder: str, shards: int | None = None) -> LineIndex:
    """An empty index, by default with a shard for each of the session's shuffle partitions."""
    return LineIndex(folder, shards or int(spark.conf.get("spark.sql.shuffle.partitions")))


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Add the lines of documents to an index. Rows that share an id are one document."""
    return _update(index, line_references(docs).withColumn("change", F.lit(1)), docs.sparkSession)


def delete_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """Take documents out of an index by their ``doc_id``; unknown ones change nothing."""
    spark = ids.sparkSession
    if not index.log:
        return index
    held = spark.read.parquet(*index.log).join(ids.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi")
    return _update(index, held.groupBy("key", "doc_id").agg((-F.sum("change")).cast("int").alias("change")), spark)


def _update(index: LineIndex, changes: DataFrame, spark: SparkSession) -> LineIndex:
    place = f"{index.folder}/{len(index.log):06d}-{uuid.uuid4().hex}"
    changes.select("key", "doc_id", "change").write.parquet(f"{place}/log")
    changes = spark.read.parquet(f"{place}/log")
    log = (*index.log, f"{place}/log")

    if index.log:  # only lines that this update touches are counted anew
        touched = changes.select("key").distinct()
        held = spark.read.parquet(*log).join(touched, "key", "left_semi").groupBy("key", "doc_id").agg(F.sum("change").alias("n")).filter("n > 0")
        rest = spark.read.parquet(index.shared).select("key", "documents", "first_doc").join(touched, "key", "left_anti")
    else:
        held, rest = changes.distinct(), None
    counts = held.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc")).filter("documents > 1")
    if rest is not None:
        counts = counts.unionByName(rest)
    counts.withColumn("shard", shard_of(F.col("key"), index.shards)).write.parquet(f"{place}/shared")
    shared = spark.read.parquet(f"{place}/shared")
    _update_filters(index, shared, spark).write.parquet(f"{place}/filters")
    return index._replace(log=log, shared=f"{place}/shared", filters=f"{place}/filters")


def _update_filters(index: LineIndex, shared: DataFrame, spark: SparkSession) -> DataFrame:
    """Each shard's filter: the old one with lines added and removed, or a larger one made from all its lines."""
    schema = pa.schema([("shard", pa.int32()), ("room", pa.int64()), ("filter", pa.binary())])
    n = shared.groupBy("shard").agg(F.count("*").alias("n"))
    entry = lambda df, sign: df.select("shard", "key", F.lit(sign).alias("sign"))
    rows = entry(shared, 1)
    if index.filters:
        old = spark.read.parquet(index.filters)
        before = spark.read.parquet(index.shared)
        fits = old.join(n, "shard").filter("n <= room").select("shard")
        moved = entry(before.join(shared, "key", "left_anti"), -1).unionByName(entry(shared.join(before, "key", "left_anti"), 1))
        rows = (
            moved.join(fits, "shard", "left_semi")
            .unionByName(rows.join(fits, "shard", "left_anti"))
            .unionByName(old.join(fits, "shard", "left_semi").select("shard", F.col("filter").alias("key"), F.lit(0).alias("sign")))
        )
    rows = rows.join(n, "shard").withColumn("order", F.abs("sign"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, None
        for batch in batches:
            shards, signs, sizes = (batch.column(i).to_numpy() for i in (0, 2, 3))
            edges = np.flatnonzero((np.diff(shards) != 0) | (np.diff(signs) != 0)) + 1
            for part in np.split(np.arange(len(shards)), edges):
                if not len(part):
                    continue
                shard, sign = int(shards[part[0]]), int(signs[part[0]])
                keys = batch.column(1).slice(part[0], len(part))
                if shard != current:
                    if own:
                        yield record_batch(schema, [current], [own.room], [own.to_bytes()])
                    current, own = shard, CuckooFilter.sized(2 * int(sizes[part[0]]))
                if sign == 0:
                    own = CuckooFilter.from_bytes(keys[0].as_py())
                else:
                    (own.insert if sign > 0 else own.delete)(short_keys(keys))
        if own:
            yield record_batch(schema, [current], [own.room], [own.to_bytes()])

    # by number, not by column: after a join on the shard Spark leaves such a shuffle out, and may then split a shard
    dealt = rows.repartitionById(index.shards, F.col("shard")).sortWithinPartitions("shard", "order", "sign")
    return dealt.select("shard", "key", "sign", "n").mapInArrow(build, "shard int, room long, filter binary")


def short_keys(keys: pa.Array) -> np.ndarray:
    """The first 64 bits of 128-bit keys."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


def shared_references(index: LineIndex, references: DataFrame) -> DataFrame:
    """References whose line the index may hold as a shared one: all that are, and very few others.

    A shard's filter goes to ``SPREAD`` tasks, followed there by the references that they look up.
    """
    spark = references.sparkSession
    filters = spark.read.parquet(index.filters).select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("lane"), F.col("filter").alias("key"), F.lit(None).cast("long").alias("doc_id")
    )
    asked = references.select(
        shard_of(F.col("key"), index.shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("lane"),
        "key",
        "doc_id",
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, None
        for batch in batches:
            lanes = batch.column(0).to_numpy().astype(np.int64) * SPREAD + batch.column(1).to_numpy()
            is_filter = np.asarray(batch.column(3).is_null())
            edges = np.flatnonzero((np.diff(lanes) != 0) | is_filter[1:] | is_filter[:-1]) + 1
            for part in np.split(np.arange(len(lanes)), edges):
                if not len(part):
                    continue
                keys = batch.column(2).slice(part[0], len(part))
                if is_filter[part[0]]:
                    at, own = lanes[part[0]], CuckooFilter.from_bytes(keys[0].as_py())
                elif lanes[part[0]] == at:  # a shard without a filter holds no shared line
                    found = pa.array(own.contains(short_keys(keys)))
                    yield record_batch(_REFERENCES, keys.filter(found), batch.column(3).slice(part[0], len(part)).filter(found))

    rows = filters.unionByName(asked).repartition("shard", "lane").sortWithinPartitions("shard", "lane", F.col("doc_id").isNotNull())
    return rows.mapInArrow(probe, "key binary, doc_id long")


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines whose keys are listed, and how many lines they had and lost."""
    out, n_lines, n_dropped = [], [], []
    for value, keys in zip(texts, dropped):
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        lines = text.split(b"\n")
        n_lines.append(len(lines))
        if keys.is_valid:
            gone = set(keys.as_py())
            kept = [x for x in lines if line_key(x) not in gone]
            out.append(b"\n".join(kept))
            n_dropped.append(len(lines) - len(kept))
        else:
            out.append(text if value.is_valid else None)
            n_dropped.append(0)
    texts = pa.array(out, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([texts, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, index: LineIndex, into: str = "lines") -> DataFrame:
    """Keep each shared line only in the document of the index with the smallest id that holds it.

    Adds the struct column ``into``: the ``text`` that is left, ``n_lines`` before and
    ``n_dropped``. Lines are the same if they are equal without white space at their ends and
    with A-Z in lower case; those of fewer than 10 code points always stay. A null text stays
    null and counts as one empty line. Documents without an id keep all their lines; rows that
    share an id lose the same lines. An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = spark.read.parquet(index.shared).select("key", "first_doc")
    found = shared_references(index, line_references(docs)).join(counts, "key").filter("doc_id > first_doc")
    dropped = found.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_set("key").alias("dropped"))
    # the document's own columns stay in one struct, so none can clash with those of the join
    whole = docs.select(F.col("doc_id").cast("long").alias("owner"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = whole.join(dropped, "owner", "left")
    # to the optimiser not deterministic: a filter on the text that is left would else be moved below and run it again
    remove = F.arrow_udf(without_lines, "text string, n_lines long, n_dropped long").asNondeterministic()
    cleaned = joined.select("doc", remove(F.col("doc.text").cast("string"), F.col("dropped")).alias("left"))
    return cleaned.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != into], F.col("left").alias(into))


def index_documents(docs: DataFrame) -> LineIndex:
    """An index of its own for a table of documents, in the shared folder."""
    spark = docs.sparkSession
    return insert_documents(new_index(spark, fresh_path(spark, "line-index")), docs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that an earlier document holds: line counts and a digest of the text left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_shared_lines(docs, index_documents(docs))
    left = F.coalesce(F.col("lines.text"), F.lit(""))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(left.cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with the lines taken out that an earlier one holds; ``n_chars`` follows, if there is one."""
    cleaned = drop_shared_lines(docs, index_documents(docs), "_lines")
    new = {"text": F.col("_lines.text"), "n_chars": F.char_length("_lines.text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
