"""Near-duplicate documents: an exact Jaccard join of shingle sets by partitioning the universe.

Two sets of similar size that reach the threshold differ in few shingles. If hashes deal all
shingles to more segments than that, the sets agree in at least one segment that isn't empty.
So sets are compared only if they share the content of a segment, and then exactly:

1. Every document gets the hash of its whole set; documents with equal sets become one node.
2. Sizes fall into bands, each with its own number of segments. A set with too few filled ones is
   cut into twice as many as well, and so on.
3. Very small sets differ in one shingle at most. They aren't cut: their whole content and its
   one-deletion neighbours are compared.
4. A node that shares too few of its segments with any other can't have a partner and is
   dropped. The rest keep only as many of their rarest segments as any partner must meet.
5. All pairs of candidates are verified with their full sets, one by one if they are few and
   else as blocks of sets. The links found give each document's number of links, and the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table
from .components import connect
from .tokens import record_batch
from .word_arrays import mix, shingle_hashes, text_slices, word_hashes, words

SHINGLE_WORDS = 5
#: Shingles of a set in a band for each segment of that band, for the largest set.
SEGMENT_SHINGLES = 2.2
#: Documents or groups to look up, by 64-bit keys, that are sent to every task; more of them are joined by a shuffle.
BROADCAST_ROWS = 1 << 21
#: Candidate pairs for each entry above which whole blocks of sets are compared instead of single pairs.
PAIRS_PER_ENTRY = 2
#: Sets in a block, about, and shingles in it.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 19
#: Levels at which a set can be cut, times its two bands.
_LAYERS = 64


class Bands:
    """Size bands for a threshold in percent, and how far sets in them can differ."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        small = next(n for n in range(1, 10_000) if self.difference(n, self.partner(n)))
        self.starts = [small]  # smaller sets only match equal ones
        n = small
        while self.difference(n, self.partner(n)) == 1:
            n += 1
        while n <= largest:
            self.starts.append(n)
            n = max(self.partner(self.partner(n)), n + 1)

    def partner(self, n: int) -> int:
        """Size of the largest set that can reach the threshold with one of size n."""
        return 100 * n // self.percent

    def difference(self, a: int, b: int) -> int:
        """Shingles that two sets of these sizes may not share, at most."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def roles(self, n: int) -> list[tuple[int, int]]:
        """Bands in which a set of size n looks for partners, and how far it may differ from them.

        A pair is found in the band of its smaller set.
        """
        band = int(np.searchsorted(self.starts, n, "right")) - 1
        if band < 0:
            return []
        out = [(band, self.difference(n, self.partner(n)))]
        if band and self.partner(self.starts[band] - 1) >= n:
            out.append((band - 1, self.difference(n, self.starts[band] - 1)))
        return out

    def segments(self, band: int, level: int) -> int:
        """Number of segments of a band, which doubles with each level."""
        return int(self.starts[band + 1] / SEGMENT_SHINGLES + 1) << level


@lru_cache(maxsize=4)
def bands_of(percent: int) -> Bands:
    return Bands(percent)


def segment_starts(shingles: np.ndarray, segments: int) -> np.ndarray:
    """First place of each filled segment in a sorted set; segments are equal ranges of the hash."""
    own = (shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    return np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, data, starts in text_slices(column):
        begin, end, bounds = words(data, starts)
        yield from shingle_hashes(word_hashes(data, begin, end), bounds, SHINGLE_WORDS)


def node_of(shingles: np.ndarray) -> int:
    """Hash of a whole set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def describe_sets(docs: DataFrame) -> DataFrame:
    """Adds to ``doc_id`` and ``key``: ``n_shingles`` and ``node``."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "key", "n_shingles", "node")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(len(x), node_of(x) if len(x) else None) for x in shingle_sets(batch.column(2))]
            yield record_batch(schema, batch.column(0), batch.column(1), *(zip(*own) if own else ([], [])))

    return docs.mapInArrow(describe, "doc_id long, key long, n_shingles long, node long")


#: Entries travel in packed columns: content hash, node, and how many contents a partner must share.
_PACKED = pa.schema([("task", pa.int32()), ("contents", pa.binary()), ("nodes", pa.binary()), ("musts", pa.binary())])
_PACKED_DDL = "task int, contents binary, nodes binary, musts binary"


def pack(contents: np.ndarray, nodes: np.ndarray, musts: np.ndarray, by: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Entries in one row for each task that they go to, chosen by the hash in ``by``."""
    task = (by % np.uint64(tasks)).astype(np.int32)
    order = np.argsort(task, kind="stable")
    task, columns = task[order], [x[order] for x in (contents, nodes, musts)]
    cuts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]])) if len(task) else []
    ends = [*cuts[1:], len(task)]
    return record_batch(_PACKED, task[cuts], *[[x[a:b].tobytes() for a, b in zip(cuts, ends)] for x in columns])


def unpack(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a task."""
    parts = [[], [], []]
    for batch in batches:
        for part, column in zip(parts, batch.columns[1:]):
            part += column.to_pylist()
    return tuple(np.frombuffer(b"".join(p), t) for p, t in zip(parts, ("<u8", "<u8", "<u4")))


def contents_of(own: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Content hashes of a set in each of its bands and levels, and how many of them a partner must share.

    The second value holds that number above ``_LAYERS``, and below it tells the band and level apart.
    A set whose filled segments could all differ from a partner's is cut finer as well. Two partners then
    meet at the first level at which one of them has enough filled segments.
    """
    bands = bands_of(percent)
    for place, (band, differ) in enumerate(bands.roles(len(own))):
        if not band:  # the whole content and all that lack one shingle
            spread = mix(own ^ np.uint64(1))
            whole = spread.sum()
            yield mix(np.concatenate([[whole], whole - spread])), _LAYERS + place
            continue
        for level in range(_LAYERS // 2):
            starts = segment_starts(own, bands.segments(band, level))
            spread = mix(own ^ np.uint64(band + 1 + (level << 16)))
            yield mix(np.add.reduceat(spread, starts)), _LAYERS * max(1, len(starts) - differ) + 2 * level + place
            if len(starts) > differ:
                break


def candidates(docs: DataFrame, percent: int) -> DataFrame:
    """``content`` and ``node`` of the entries by which similar sets are to be found."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, nodes, musts, seen = [], [], [], set()
            for own in shingle_sets(batch.column(0)):
                if not len(own) or (node := node_of(own)) in seen:
                    continue
                seen.add(node)
                for content, must in contents_of(own, percent):
                    contents.append(content)
                    nodes.append(np.full(len(content), node).view(np.uint64))
                    musts.append(np.full(len(content), must, np.uint32))
            if contents:
                contents = np.concatenate(contents)
                yield pack(contents, np.concatenate(nodes), np.concatenate(musts), contents, tasks)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries whose content another node has too, sent on by node; the count goes where the node's low bits were."""
        contents, nodes, musts = unpack(batches)
        order = np.lexsort((musts % _LAYERS, nodes, contents))
        contents, nodes, musts = contents[order], nodes[order], musts[order]
        new = np.concatenate([[True], contents[1:] != contents[:-1]]) if len(order) else np.zeros(0, bool)
        fresh = new | np.concatenate([[True], nodes[1:] != nodes[:-1]]) if len(order) else new
        contents, nodes, musts, new = contents[fresh], nodes[fresh], musts[fresh], new[fresh]
        group = np.cumsum(new) - 1
        size = np.bincount(group)[group] if len(group) else group
        kept = size > 1
        size = np.minimum(size, (1 << 32) - 1).astype(np.uint64)
        both = musts[kept].astype(np.uint64) | size[kept] << np.uint64(32)
        for start in range(0, len(both), 1 << 20):
            part = slice(start, start + (1 << 20))
            own = nodes[kept][part]
            yield pack(contents[kept][part], own, both[part], mix(own), tasks)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of nodes that can have a partner: as many of the rarest as one of them must be shared."""
        parts = [b"".join(x) for x in zip(*[[b"".join(c.to_pylist()) for c in b.columns[1:]] for b in batches])]
        contents, nodes, both = (np.frombuffer(x, "<u8") for x in parts or [b"", b"", b""])
        musts, size = both & np.uint64((1 << 32) - 1), both >> np.uint64(32)
        order = np.lexsort((contents, size, musts % np.uint64(_LAYERS), nodes))
        contents, nodes, musts = contents[order], nodes[order], musts[order].astype(np.int64)
        if len(order):
            new = np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (musts[1:] % _LAYERS != musts[:-1] % _LAYERS)])
            first = np.flatnonzero(new)
            group = np.cumsum(new) - 1
            rank, have = np.arange(len(order)) - first[group], np.diff([*first, len(order)])[group]
            kept = rank <= have - musts // _LAYERS
            yield pa.RecordBatch.from_arrays([pa.array(contents[kept].view(np.int64)), pa.array(nodes[kept].view(np.int64))], ["content", "node"])

    entries = docs.select("text").mapInArrow(cut, _PACKED_DDL)
    entries = entries.repartitionById(tasks, F.col("task")).mapInArrow(shared, _PACKED_DDL)
    return entries.repartitionById(tasks, F.col("task")).mapInArrow(rarest, "content long, node long")


def looked_up(rows: DataFrame) -> DataFrame:
    """Rows of a few numbers to join with: sent to every task if their count allows it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles``, the whole set, of the documents with a ``key`` in ``wanted``."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for node, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                if len(own) and node_of(own) == node:  # another document may have the same key
                    found[node] = own.tobytes()
            yield record_batch(schema, list(found), list(found.values()))

    return docs.join(looked_up(wanted), "key").select("node", "text").mapInArrow(collect, "node long, shingles binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets reach the threshold."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    named = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(verify, "a long, b long")


def compare_blocks(left: list[dict], right: list[dict], percent: int) -> Iterator[tuple[int, int, int]]:
    """Links between two blocks of sets, or within one that is given twice, as ``link_nodes`` returns them.

    Intersections are counted for all pairs at once, as products of incidence matrices over
    slices of the shingles that occur on both sides.
    """
    left, right = (list({x["node"]: x for x in block}.values()) for block in (left, right))  # repeated ids repeat sets
    shingles, owners = [], []
    for block in (left, right):
        own = [np.frombuffer(x["shingles"], np.uint64) for x in block]
        shingles.append(np.concatenate(own))
        owners.append(np.repeat(np.arange(len(own)), [len(x) for x in own]))
    common = np.intersect1d(*shingles)
    places = [np.searchsorted(common, x) for x in shingles]
    held = [np.append(common, 0)[at] == x if len(common) else np.zeros(len(x), bool) for at, x in zip(places, shingles)]
    order = [np.flatnonzero(h)[np.argsort(at[h])] for at, h in zip(places, held)]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 4096):
        parts = []
        for at, owner, by, block in zip(places, owners, order, (left, right)):
            own = by[slice(*np.searchsorted(at[by], [start, start + 4096]))]
            parts.append(np.zeros((len(block), 4096), np.float32))
            parts[-1][owner[own], at[own] - start] = 1
        shared += parts[0] @ parts[1].T
    sizes = [np.array([len(x["shingles"]) // 8 for x in block]) for block in (left, right)]
    nodes, copies = ([np.array([x[name] for x in block]) for block in (left, right)] for name in ("node", "copies"))
    itself = nodes[0][:, None] == nodes[1]
    linked = ~itself & (100 * shared.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - shared.astype(np.int64)))
    # the smallest place on the left that links lead to, for each set; sets without links keep a place beyond
    none, before = len(left), None
    centre = np.where(linked.any(axis=1), np.arange(none), none)
    while before is None or (centre != before).any():
        before = centre
        across = np.where(linked, centre[:, None], none).min(axis=0)
        centre = np.minimum(centre, np.where(linked, across, none).min(axis=1))
    once = int(not itself.any())  # within one block, the left side has counted all links
    for node, to, n in (nodes[0], centre, linked @ copies[1]), (nodes[1], across, copies[0] @ linked * once):
        found = to < none
        yield from zip(node[found].tolist(), nodes[0][to[found]].tolist(), n[found].tolist())


def links_within_groups(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of nodes that share contents, by comparing whole blocks of sets.

    Nodes that contents tie together make a group, and a group is cut into blocks of bounded
    size. Each two blocks of a group meet in one task, so that rows grow with blocks, not pairs.
    """
    lowest = entries.groupBy("content").agg(F.min("node").alias("b"))
    groups = connect(entries.join(lowest, "content").select(F.col("node").alias("a"), "b")).withColumnRenamed("component", "group")
    members = groups.join(entries.select("node", "copies", "n").distinct(), "node")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    members = checkpoint(members)
    # only groups of several blocks are looked up, so that members of a very large one stay where they are
    large = checkpoint(members.groupBy("group").agg(blocks.alias("blocks")).filter("blocks > 1"))
    members = members.join(looked_up(large), "group", "left").fillna(1, "blocks")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).join(sets, "node")
    packed = members.groupBy("group", "blocks", "block").agg(F.collect_list(F.struct("node", "copies", "shingles")).alias("sets"))
    packed = checkpoint(packed)
    others = F.explode(F.sequence("block", F.col("blocks") - 1))
    left = packed.select("group", others.alias("block"), F.col("sets").alias("left"))
    met = left.join(packed.select("group", "block", F.col("sets").alias("right")), ["group", "block"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                links = np.array(list(compare_blocks(left.as_py(), right.as_py(), percent)), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in links.T.copy()], ["a", "b", "n"])

    return met.select("left", "right").mapInArrow(compare, "a long, b long, n long")


def link_nodes(entries: DataFrame, sets: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """Rows ``a``, ``b``, ``n`` for all nodes that are linked with another.

    Over the rows of a node ``a``, ``n`` adds up to the documents of other nodes that it links
    to. The pairs ``a``, ``b`` connect the same nodes as all links do. ``entries`` has
    ``content`` and ``node``; nodes that reach the threshold share a content. ``copies`` has the
    number of documents of each ``node``.
    """
    sizes = sets.select("node", (F.octet_length("shingles") / 8).cast("long").alias("n")).distinct()
    entries = checkpoint(entries.join(sizes.join(copies, "node"), "node"))
    met = entries.groupBy("content").agg(F.count("*").alias("n"))
    n_pairs = met.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    if n_pairs > PAIRS_PER_ENTRY * entries.count():
        return checkpoint(links_within_groups(entries, sets, percent))
    x, y = entries.alias("x"), entries.alias("y")
    close = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    pairs = x.join(y, (F.col("x.content") == F.col("y.content")) & (F.col("x.node") > F.col("y.node")) & close)
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    links = checkpoint(verified(pairs, sets, percent).distinct())  # repeated ids repeat sets
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.join(copies.select(F.col("node").alias("b"), F.col("copies").alias("n")), "b").select("a", "b", "n")


def similar_documents(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose sets of five-word shingles are similar.

    Two documents link when their Jaccard similarity reaches ``percent``. Returns ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest id that links lead to, its own included, and
    ``n_links``, the number of other documents that the document itself links with.
    Words are separated by white space, with A-Z in lower case. A text of fewer words has one
    shingle, all its words. Null texts and texts without words have none and link with nothing.
    Shingles are compared by 64-bit hashes. Repeated rows are documents of their own; null ids
    stay null, unless the document links to one with an id. Other columns are ignored; an empty
    table gives no rows.
    """
    picked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    picked = picked.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    described = checkpoint(describe_sets(picked.select("doc_id", "key", "text")))

    entries = checkpoint(candidates(picked, percent))
    nodes = described.filter("node is not null").groupBy("node")
    nodes = nodes.agg(F.min("key").alias("key"), F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"))
    sets = checkpoint(sets_of(picked, nodes.join(entries.select("node").distinct(), "node").select("key", "node")))
    links = link_nodes(entries, sets, nodes.select("node", "copies"), percent)
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    grouped = nodes.join(connect(links), "node")
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = nodes.join(grouped.join(smallest, "component").select("node", "component_id"), "node", "left").join(others, "node", "left")
    n_links = (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    found = found.select("node", F.coalesce("component_id", "first_doc").alias("component_id"), n_links)
    component_id, n_links = F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    return described.join(found, "node", "left").select("doc_id", "n_shingles", component_id, n_links)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: Jaccard similarity of at least 0.75 on five-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents")).drop("n_links")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without near-duplicates of an earlier one; repeated rows of a kept id all stay."""
    grouped = similar_documents(docs)
    later = grouped.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
