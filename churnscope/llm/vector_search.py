"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors come as whole numbers. Each block of them also has a coarse copy: the cell of 16 that
each component falls in. For a query, the cells bound every inner product from above. Exact
vectors are then read in the order of their bounds, until the k-th best exact score is above all
bounds that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 16
BLOCK_ROWS, BLOCK_QUERIES = 4096, 8192
FIRST_READ = 64
MOST = np.iinfo(np.int64).max


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Each vector as whole numbers, floor(scale * x); without vectors that are null or hold a null,
    NaN or infinite component."""
    numbers = F.transform(vector_column, lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(vector_column).isNotNull() & sound)
        .select(F.col(id_column).alias("id"), F.transform(numbers, lambda x: F.floor(x * scale).cast("double")).alias("vector"))
        .withColumn("length", F.size("vector"))
    )


class Approximation:
    """The cells of a block of vectors, and bounds from them."""

    def __init__(self, exact: np.ndarray) -> None:
        low = exact.min(0)
        self.width = np.maximum(np.ceil((exact.max(0) - low + 1) / CELLS), 1)
        self.cells = np.minimum((exact - low) // self.width, CELLS - 1).astype(np.uint8)
        self.low = low

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and vector, a number that their inner product doesn't exceed."""
        corner = self.low + self.cells * self.width
        most = queries @ corner.T + (np.maximum(queries, 0) @ (self.width - 1))[:, None]
        return most + np.abs(most) * 1e-9  # a sum beyond 2**53 may be rounded


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors]
    return np.array([max(-MOST, min(MOST, x)) for x in whole], np.int64)


def nearest(query_id: int, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, exact: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids of a block and their exact scores, ties to the smaller id; never the query itself."""
    order, read = np.argsort(-bounds), FIRST_READ
    while True:
        near = order[:read]
        near = near[ids[near] != query_id]
        scores = _exact_scores(exact[near], query)
        best = np.lexsort((ids[near], -scores))[:k]
        if read >= len(order) or (len(best) == k and scores[best[-1]] > bounds[order[read]]):
            return ids[near][best], scores[best]
        read *= 4


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc_flat(column)).reshape(len(column), -1)


def pc_flat(column: pa.ChunkedArray) -> pa.Array:
    whole = column.combine_chunks()
    return (whole.chunk(0) if isinstance(whole, pa.ChunkedArray) else whole).flatten()


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """For every row for which `is_query` holds, the k other vectors with the largest inner product.

    Returns query_id, rank (from 1), the match's id and score, a whole number; all if there are
    fewer than k, ties to the smaller id. Vectors meet only those of their own length. Null vectors
    and those with a null or non-finite component take no part. Scores beyond 64 bits are held at
    their limits. A repeated row asks once. Vectors and queries are dealt into blocks by their hash and meet block by block,
    so each task holds a bounded number of both. An empty table gives an empty table.
    """
    own = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    whole = scaled_vectors(own, "id", "vector", scale)
    asking = scaled_vectors(own.where("asks"), "id", "vector", scale).dropDuplicates(["id", "vector"])
    rows, queries = own.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_groups = -(-rows // BLOCK_ROWS) or 1, -(-queries // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    base = whole.withColumn("block", dealt(n_blocks)).withColumn("group", every(n_groups))
    asked = asking.withColumn("group", dealt(n_groups)).withColumn("block", every(n_blocks))
    names = ["query_id", "id", "score"]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows or not left["length"][0].as_py():
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        ids, exact, found = np.asarray(left["id"]), _matrix(left["vector"]), []
        cells, asks, query_ids = Approximation(exact), _matrix(right["vector"]), np.asarray(right["id"])
        for low in range(0, len(asks), 256):
            bounds = cells.bounds(asks[low : low + 256])
            for q, query, own_bounds in zip(query_ids[low:], asks[low : low + 256], bounds):
                match, scores = nearest(q, query, own_bounds, ids, exact, k)
                found.append((np.full(len(match), q), match, scores))
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    keys = ["block", "group", "length"]
    met = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
