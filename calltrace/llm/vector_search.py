"""Exact top-k search by inner product, pruned by segment statistics.

A vector is cut into equal segments, and each keeps its mean and deviation.
Two vectors' inner product is at most the sum, over segments, of length times
(product of means plus product of deviations); equally, their distance is at
least what those statistics leave.  The bound is computed for few segments
first and for more of them on what remains.  Only survivors are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_LENGTHS = (32, 8, 2)  # coarse to fine
VECTOR_BLOCK, QUERY_BLOCK = 8192, 32_768  # rows that one group compares; larger blocks are sent fewer times
CHUNK = 64  # queries bounded at once
FOUND = "query_id long, vec_id long, score long"


def statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a plain product of two rows is the bound."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    spread = vectors - np.repeat(means, sizes, axis=1)
    deviations = np.sqrt(np.add.reduceat(spread * spread, starts, axis=1) / sizes)
    return np.hstack([means, deviations]) * np.sqrt(np.tile(sizes, 2))


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query among integer vectors of its length: query ids, vector ids, scores."""
    bounded = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1] < 2**50
    if bounded:  # floating-point products of such numbers are exact, and much faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    lowest = -np.inf if bounded else np.iinfo(np.int64).min
    levels = [(statistics(queries, n), statistics(vectors, n)) for n in SEGMENT_LENGTHS] if bounded and len(ids) > 2 * k else []
    found = []
    for start in range(0, len(queries), CHUNK):
        chunk = slice(start, start + CHUNK)
        alive = query_ids[chunk, None] != ids[None, :]
        floor = np.full((alive.shape[0], 1), -np.inf)
        for level, (of_queries, of_vectors) in enumerate(levels):
            columns = np.flatnonzero(alive.any(axis=0))
            bound = of_queries[chunk] @ of_vectors[columns].T
            if level == 0:
                # Whatever scores the first candidates reach, the best must reach too.
                likely = columns[np.argsort(-bound.max(axis=0), kind="stable")[: 8 * k]]
                scores = np.where(alive[:, likely], queries[chunk] @ vectors[likely].T, -np.inf)
                if len(likely) > k:
                    floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
            alive[:, columns] &= bound >= floor - 1e-6 * (1 + np.abs(np.maximum(floor, -1e300)))
        columns = np.flatnonzero(alive.any(axis=0))
        scores = np.where(alive[:, columns], queries[chunk] @ vectors[columns].T, lowest)
        if len(columns) > k:
            alive[:, columns] &= scores >= np.partition(scores, -k, axis=1)[:, -k:][:, :1]
        rows, places = np.nonzero(alive[:, columns])
        scores, matches = scores[rows, places].astype(np.int64), ids[columns[places]]
        order = np.lexsort((matches, -scores, rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = order[rank < k]
        found.append((query_ids[chunk][rows[keep]], matches[keep], scores[keep]))
    return tuple(np.concatenate(part) for part in zip(*found))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    number = vector.cast("array<double>")
    return (F.size(number) > 0) & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs have vec_id and ``vector``, an array of whole numbers.  Queries
    meet all vectors block by block.  Ties go to the smaller vec_id.  A query
    never finds its own vec_id, and only vectors of its length count.  Rows with
    a NULL vec_id or vector take no part.  Equal rows among the queries count once.
    """

    def known(rows: DataFrame) -> DataFrame:
        rows = rows.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
        return rows.where("vec_id is not null and size(vector) > 0").withColumn("hash", F.xxhash64("vec_id", "vector"))

    vectors, queries = known(vectors), known(queries).distinct()
    blocks, parts = -(-vectors.count() // VECTOR_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    left = vectors.withColumn("block", F.pmod("hash", F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", F.pmod("hash", F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        ids, lists = table["vec_id"].to_numpy(), table["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths)
        found = {}
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            found[n] = ids[rows], values[(ends[rows] - n)[:, None] + np.arange(n)]
        return found

    def compare(block: pa.Table, asked: pa.Table) -> pa.Table:
        parts, by = [], by_length(block)
        for n, (query_ids, rows) in by_length(asked).items():
            if n in by:
                parts.append(best_of_block(query_ids, rows, *by[n], k))
        columns = [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(compare, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
