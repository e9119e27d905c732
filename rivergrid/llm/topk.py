"""Exact top-k search by tiled matrix products.

Vectors are quantised to integers, so that every product is exact.  Queries
and candidates are cut into blocks; each pair of blocks is one matrix product
in one task, which keeps the ``k`` best candidates of each of its queries.
These short lists are merged in a tree, ``FAN_IN`` blocks at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivergrid.llm.common import stage

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 8_192
FAN_IN = 16
# Sums of products below this are exact in double precision.
EXACT = float(1 << 53)


def quantised(vector_col: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component, or null if one is null or not finite."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("double")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of every query in one tile."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        q, c = _matrix(queries["vector"]), _matrix(candidates["vector"])
        ids = candidates["vec_id"].to_numpy()
        if np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * q.shape[1] >= EXACT:
            q, c = (np.vectorize(int, otypes=[object])(m) for m in (q, c))
        scores = q @ c.T
        for query, row in zip(queries["vec_id"].to_pylist(), scores):
            row = row if row.dtype == object else row.astype(np.int64)
            at = np.arange(len(row))[ids != query]
            if len(at) > k:
                least = np.partition(row[at], len(at) - k)[len(at) - k]
                at = at[row[at] >= least]
            at = at[np.argsort(-row[at], kind="stable")[:k]]  # ties: smaller id first
            out["query_id"] += [query] * len(at)
            out["vec_id"] += ids[at].tolist()
            out["score"] += [int(s) for s in row[at]]
    return pa.table(out, pa.schema([(name, pa.int64()) for name in out]))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Rows where ``is_query`` holds are queries, all rows but the query itself
    are candidates.  Ties go to the smaller id.  Vectors that are null or hold
    null or non-finite components take no part, nor do null ids; only vectors
    of equal length are compared.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; a query without candidates has no row.  A score
    must fit 64 bits.
    """
    rows = stage(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                       quantised(vector_col, scale).alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("vec_id is not null and vector is not null")
        .withColumn("width", F.size("vector")), "vectors")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = counts[0] // CANDIDATE_BLOCK + 1, counts[1] // QUERY_BLOCK + 1

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of))

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))

    def tiles(of: DataFrame) -> DataFrame:
        # New names: both sides of a tile come from the same rows.
        return of.select(*[F.col(c).alias(c) for c in ("width", "block", "shard", "vec_id", "vector")])

    asked = tiles(rows.where("asks").withColumn("block", block(blocks)).withColumn("shard", every(shards)))
    given = tiles(rows.withColumn("shard", block(shards)).withColumn("block", every(blocks)))
    tile = ["width", "block", "shard"]

    def product(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        best = _best(queries, candidates, k)
        return best.append_column("node", pa.array([key[2].as_py()] * len(best), pa.int64()))

    best = (asked.groupBy(tile).cogroup(given.groupBy(tile))
            .applyInArrow(product, "query_id long, vec_id long, score long, node long"))
    while True:
        shards = -(-shards // FAN_IN)
        best = best.withColumn("node", F.floor(F.col("node") / FAN_IN))
        order = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")
