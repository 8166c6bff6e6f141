"""Shards of nearly equal size, by sampled splitters and exact positions within their ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table

#: A row's size besides its text: its 64-bit id.
ROW_BYTES = 8
#: Keys drawn for each splitter.
SAMPLES_PER_RANGE = 100


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters that a key isn't below, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.lit(x).cast("long") for x in splitters])
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    return F.transform(
        F.array(bounds),
        lambda b: F.aggregate(
            F.array(*map(F.lit, steps)),
            F.lit(0),
            lambda at, step: at + F.when(F.get(b, at + step - 1) <= key, step).otherwise(0),
        ),
    )[0]


def shard_by_size(docs: DataFrame, shards: int, ranges: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards whose sizes in bytes differ by about one document.

    Documents are ordered by a hash of their text, so that equal texts lie together. Splitters
    are quantiles of a sample in which a document's chance grows with its size. They cut the
    order into ``ranges`` (by default the session's shuffle partitions, but at least four a
    shard), each sorted by a task of its own. A range that got over twice its share, as one
    text with very many copies does, is subdivided by hashes of the ids. Exact totals of all
    parts before it give every document its place in the whole order, and that its shard and slot.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none if it is null, plus 8),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, gapless in its shard). Repeated
    rows and null ids are dealt like any other; a document larger than a shard's share leaves the
    next shard short or empty; other columns are ignored; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    ranges = ranges or max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = checkpoint(
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("key"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0

    drawn = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.filter(drawn * total < F.col("size") * F.lit(float(SAMPLES_PER_RANGE * ranges)))
    at = [i / ranges for i in range(1, ranges)]
    splitters = sorted(set(sample.agg(F.percentile_approx("key", at, 100 * ranges)).first()[0] or []))

    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    sizes = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    share = total / ranges
    overfull = {k: int(v // share) + 1 for k, v in sizes.items() if v > 2 * share}
    parts = F.lit(1)
    if overfull:
        counts = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])
        parts = F.coalesce(F.try_element_at(counts, F.col("range")), parts)
    ranged = ranged.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), parts))

    before, totals = 0, []
    parted = ranged.groupBy("range", "part").agg(F.sum("size").alias("size")).collect()
    for r in sorted(parted, key=lambda r: (r["range"], r["part"])):
        totals.append((r["range"], r["part"], before))
        before += r["size"]
    bases = F.broadcast(spark.createDataFrame(totals, "range int, part long, base long"))  # some rows for each range
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    placed = checkpoint(
        ranged.join(bases, ["range", "part"])
        .withColumn("start", F.col("base") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("shard", F.floor(F.col("start") * F.lit(shards) / F.lit(max(total, 1))).cast("int"))
        .withColumn("row", F.row_number().over(order))
        .select("doc_id", "size", "text_crc32", "shard", "range", "part", "row")
    )

    # a part's rows of one shard follow each other: its first row there and the rows of earlier parts give the slots
    seen, slots = {}, []
    for r in sorted(
        placed.groupBy("range", "part", "shard").agg(F.min("row").alias("first"), F.count("*").alias("n")).collect(),
        key=lambda r: (r["range"], r["part"], r["shard"]),
    ):
        slots.append((r["range"], r["part"], r["shard"], seen.get(r["shard"], 0) - r["first"]))
        seen[r["shard"]] = seen.get(r["shard"], 0) + r["n"]
    offsets = F.broadcast(spark.createDataFrame(slots, "range int, part long, shard int, shift long"))
    return placed.join(offsets, ["range", "part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_by_size(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
