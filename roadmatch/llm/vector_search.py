"""Exact search for the vectors of highest inner product, by columnar branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import record_batch

#: Vector components are multiplied by this and rounded down to integers.
SCALE = 1024
#: Dimensions that are added up before candidates are dropped again.
DIMENSIONS = 16
#: Queries in a block.
QUERIES = 2048

_BLOCK = pa.schema([("ids", pa.binary()), ("columns", pa.binary()), ("dimensions", pa.int32())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def pack_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the usable vectors of a batch and their integer components, one row for each dimension.

    Vectors without an id, null ones and those that hold a null or a non-finite component are
    left out; short ones are filled up with zeros.
    """
    vectors = batch.column(1)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    flat = vectors.flatten()
    values = flat.cast(pa.float64()).fill_null(float("nan")).to_numpy()
    owner = np.repeat(np.arange(len(vectors)), lengths)
    usable = np.asarray(vectors.is_valid()) & np.asarray(batch.column(0).is_valid())
    usable[owner[~np.isfinite(values)]] = False
    columns = np.zeros((int(lengths.max(initial=0)), len(vectors)))
    columns[np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), owner] = np.floor(SCALE * values)
    return batch.column(0).fill_null(0).to_numpy()[usable], np.ascontiguousarray(columns[:, usable])


def blocks_of(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks of one Arrow batch, stored column by column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, columns = pack_vectors(batch)
            if len(ids):
                yield record_batch(_BLOCK, [ids.astype("<i8").tobytes()], [columns.tobytes()], [len(columns)])

    return vectors.mapInArrow(pack, "ids binary, columns binary, dimensions int")


def unpack(ids: bytes, columns: bytes, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(columns).reshape(dimensions, len(own))


def remaining_mass(columns: np.ndarray) -> np.ndarray:
    """Length of each vector's part from each block of dimensions on; the last row is zero."""
    squares = [np.square(columns[i : i + DIMENSIONS]).sum(axis=0) for i in range(0, len(columns), DIMENSIONS)]
    tail = np.cumsum([np.zeros(columns.shape[1]), *reversed(squares)], axis=0)[::-1]
    return np.sqrt(tail)


def best_matches(query: np.ndarray, mass: np.ndarray, columns: np.ndarray, masses: np.ndarray, ids: np.ndarray, own: int, k: int):
    """Ids and scores of the k best candidates of one query, ties to the smaller id.

    Inner products grow block by block of dimensions. By Cauchy and Schwarz, what is left of
    one can't exceed the product of both remaining lengths, so candidates that can't reach the
    k-th best complete score any more are dropped after each block.
    """
    left = np.flatnonzero(ids != own)
    score, least = np.zeros(len(left)), -np.inf
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(start, start + DIMENSIONS)
        score = score + query[part] @ (columns[part] if len(left) == columns.shape[1] else columns[part][:, left])
        if len(left) > k:
            if block == 0:
                likely = left[np.argpartition(-score, k - 1)[:k]]
                least = (query @ columns[:, likely]).min()
            keep = score + mass[block + 1] * masses[block + 1][left] * (1 + 1e-9) + 0.5 >= least
            left, score = left[keep], score[keep]
    best = np.lexsort((ids[left], -score))[:k]
    return ids[left][best], score[best]


def grid_of(tasks: int, queries: int, candidates: int, query_blocks: int) -> tuple[int, int]:
    """Columns and rows of the grid on which queries and candidates meet, at least two places for each task.

    Queries are repeated for each row and candidates for each column, so the shape that moves the fewest
    vectors has as many more rows as there are more candidates.
    """
    places = 2 * tasks
    columns = round((places * queries / max(candidates, 1)) ** 0.5)
    columns = min(max(columns, 1), query_blocks, places)
    return columns, -(-places // columns)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k candidates of highest integer inner product for each query.

    Components are scaled by 1024 and rounded down. Blocks of queries meet blocks of
    candidates in a grid: each pair of blocks goes to one task, which keeps k candidates a
    query; the last step ranks those of all tasks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id,
    and a query with fewer candidates gets them all. A candidate with the query's own id
    doesn't count. Null vectors, null ids, and vectors with null or non-finite components take
    no part; missing dimensions count as zero. Of queries that share an id, the smallest vector
    is used; repeated candidates count as often as they occur. Scores are exact up to 2^53.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = candidates.sparkSession
    pick = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = pick(queries).filter("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries = asked.count()
    n_blocks = -(-n_queries // QUERIES) or 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns, rows = grid_of(tasks, n_queries, candidates.count(), n_blocks)

    # each block of queries goes to all rows of one column of a grid, each block of candidates to all columns of one row
    place = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = blocks_of(asked.repartition(n_blocks)).select(
        F.struct("ids", "columns", "dimensions").alias("queries"), place(columns).alias("column"), all_of(rows).alias("row")
    )
    pool = blocks_of(pick(candidates)).select("*", place(rows).alias("row"), all_of(columns).alias("column"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, columns = unpack(row["ids"], row["columns"], row["dimensions"])
            query_ids, query_columns = unpack(**row["queries"])
            shared = min(len(columns), len(query_columns))
            columns, query_columns = columns[:shared], query_columns[:shared]
            masses, query_masses = remaining_mass(columns), remaining_mass(query_columns)
            found = []
            for i, own in enumerate(query_ids.tolist()):
                best, score = best_matches(np.ascontiguousarray(query_columns[:, i]), query_masses[:, i], columns, masses, ids, own, k)
                found.append((np.full(len(best), own), best, score.astype(np.int64)))
            yield record_batch(_FOUND, *map(np.concatenate, zip(*found)))

    found = pool.join(asked.hint("shuffle_hash"), ["column", "row"]).select("ids", "columns", "dimensions", "queries")
    found = found.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
