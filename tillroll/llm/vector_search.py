"""Exact top-k search by integer inner product, with MaxScore over shards of the vectors.

Dimensions are the query's terms. A shard knows the largest value any of its vectors can add to a
score in each dimension. Once k candidates are known, the dimensions with the smallest bounds whose
sum stays below the k-th score are non-essential: a vector without more than these cannot compete.
Only the essential dimensions are then traversed for all vectors, and the others are looked up for
vectors that can still reach the k-th score. Shards are searched independently, in blocks of
queries, and their best rows merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.scratch import materialise

SHARD_ROWS, QUERY_ROWS, STEP_ROWS = 16_384, 1_024, 1_024


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(vec_id, v): each component x as floor(scale * x).

    Left out are rows without an identifier, null vectors, and vectors that hold a null or
    non-finite component. Scaled components beyond 64 bits count as the largest such integer.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & fits)
            .select(F.col(id_column).cast("bigint").alias("vec_id"), scaled.alias("v")))


def _best(query: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first k entries of each query by falling score, then identifier."""
    falling = -score if score.dtype != object else -np.unique(score, return_inverse=True)[1]
    order = np.lexsort((row_id, falling, query))
    query, score, row_id = query[order], score[order], row_id[order]
    begins = np.searchsorted(query, query)
    top = np.arange(len(query)) - begins < k
    return query[top], score[top], row_id[top]


def _largest(values: np.ndarray) -> int:
    """The largest absolute value, also of the smallest 64-bit integer."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def max_score(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact top k of a shard: (query number, score, vector's identifier), best first."""
    most = _largest(vectors) * _largest(queries) * vectors.shape[1]
    # Floats multiply fastest and are exact for small sums; Python's integers are exact for any.
    kind = np.float64 if most < 1 << 53 else np.int64 if most < 1 << 62 else object
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    bounds = np.where(queries > 0, queries * vectors.max(axis=0, initial=0),
                      queries * vectors.min(axis=0, initial=0))
    order = np.argsort(bounds, axis=1, kind="stable")
    below = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
    found = (np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64))
    threshold = np.full(len(queries), -1, dtype=kind)  # non-essential sums start at 0
    known = np.zeros(len(queries), dtype=bool)
    for at in range(0, len(ids), STEP_ROWS):
        part, part_ids = vectors[at:at + STEP_ROWS], ids[at:at + STEP_ROWS]
        skip = np.zeros(queries.shape, dtype=bool)
        np.put_along_axis(skip, order, (below < threshold[:, None]) & known[:, None], axis=1)
        score = np.where(skip, 0, queries) @ part.T
        reach = score + np.where(skip, bounds, 0).sum(axis=1)[:, None]
        able = ((reach >= threshold[:, None]) | ~known[:, None]) & (part_ids != query_ids[:, None])
        q, r = np.nonzero(able)
        exact = score[q, r] + np.einsum("ij,ij->i", np.where(skip, queries, 0)[q], part[r])
        found = _best(np.concatenate((found[0], q)), np.concatenate((found[1], exact)),
                      np.concatenate((found[2], part_ids[r])), k)
        last = np.searchsorted(found[0], np.arange(len(queries)), side="right") - 1
        known = np.bincount(found[0], minlength=len(queries)) >= k
        threshold = np.where(known, found[1][np.maximum(last, 0)] if len(found[1]) else 0, -1)
    return found


def _fitted(score: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers; larger ones become the largest."""
    if score.dtype == object:
        ends = np.iinfo(np.int64)
        score = np.array([min(max(int(s), ends.min), ends.max) for s in score], dtype=np.int64)
    return score.astype(np.int64)


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table.column("vec_id").to_numpy()
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), width)


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` best vectors (vec_id, v), its own identifier left out.

    Both tables hold (vec_id bigint, v array<bigint>); shorter vectors count as filled up with
    zeros. Returns (query_id, rank, vec_id, score), ties to the smaller vec_id, fewer than ``k``
    where there are fewer vectors, and nothing for empty tables.
    """
    vectors, queries = materialise(vectors, "vectors"), materialise(queries, "queries")
    rows, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    asked, widest = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, widest or 0, 1)
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v")

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return table.select("vec_id", filled, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                            F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, rows), (query_ids, wanted) = _matrix(left, width), _matrix(right, width)
        query, score, row_id = max_score(ids, rows, query_ids, wanted, k)
        return pa.table({"query_id": query_ids[query], "vec_id": row_id, "score": _fitted(score)})

    best = (dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
            .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
