"""Nearest vectors by inner product, as a join of matrix blocks in 8-bit numbers."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows per block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 8_192, 32_768
#: Rows of a block that are multiplied at once.
QUERY_TILE, CANDIDATE_TILE = 256, 4_096


class Quantised:
    """Vectors as 8-bit whole numbers times a scale per row, with the exact length of what rounding lost."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.whole = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.whole * self.scale[:, None]
        self.lost = np.linalg.norm(vectors - rounded, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        self.rounded_length = np.linalg.norm(rounded, axis=1)


def products_with_bounds(queries: Quantised, rows: slice, others: Quantised, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products and how far the exact ones can be from them.

    x.y - x'.y' = (x - x').y + x'.(y - y'), and each part is at most the product
    of the two lengths. Products of 8-bit numbers are summed as 32-bit floats,
    which is exact up to 1,040 dimensions; beyond, the bound's margin grows with
    the dimensions.
    """
    a, b = queries.whole[rows].astype(np.float32), others.whole[columns].astype(np.float32)
    product = (a @ b.T).astype(np.float64) * queries.scale[rows, None] * others.scale[None, columns]
    bound = queries.lost[rows, None] * others.length[None, columns] + queries.rounded_length[rows, None] * others.lost[None, columns]
    margin = 1e-12 if a.shape[1] <= 1_040 else 1e-7 * a.shape[1]
    return product, bound + margin * queries.length[rows, None] * others.length[None, columns]


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, exact inner product) of each query's ``k`` best candidates of a block.

    Equal vectors are multiplied once: only the ``k + 1`` smallest ids of such a
    class can be among the answers, as ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order] + 0.0
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    _, first, member = np.unique(rows, return_index=True, return_inverse=True)
    by_class = np.argsort(member, kind="stable")
    begins = np.searchsorted(member[by_class], np.arange(len(first) + 1))
    distinct = vectors[first]
    small, exact = Quantised(distinct), np.ascontiguousarray(distinct)
    wanted = Quantised(queries)
    kept = min(k + 1, len(distinct))
    for top in range(0, len(queries), QUERY_TILE):
        rows_here = slice(top, min(top + QUERY_TILE, len(queries)))
        best: list[list[tuple[float, int]]] = [[] for _ in range(rows_here.stop - top)]
        for left in range(0, len(distinct), CANDIDATE_TILE):
            columns = slice(left, min(left + CANDIDATE_TILE, len(distinct)))
            product, bound = products_with_bounds(wanted, rows_here, small, columns)
            upper = product + bound
            sure = np.partition(product - bound, -kept, axis=1)[:, -kept] if kept <= upper.shape[1] else np.full(len(upper), -np.inf)
            for i, heap in enumerate(best):
                floor = max(sure[i], heap[0][0] if len(heap) > k else -np.inf)
                survivors = left + np.flatnonzero(upper[i] >= floor)
                scores = (exact[survivors] * queries[top + i]).sum(axis=1)
                for score, group in zip(scores.tolist(), survivors.tolist(), strict=True):
                    if len(heap) > k and score < heap[0][0]:
                        continue
                    for row in by_class[begins[group]:begins[group + 1]][:k + 1]:
                        if ids[row] == query_ids[top + i]:
                            continue
                        entry = (score, -int(ids[row]))
                        if len(heap) <= k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
        for i, heap in enumerate(best):
            for score, negative in heapq.nlargest(k, heap):
                yield int(query_ids[top + i]), -negative, score


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` other vectors with the largest inner product.

    Both tables have vec_id and embedding; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score (in double precision on the
    original vectors); ties go to the smaller vec_id. Null and zero vectors and
    those with null or non-finite components take no part, and only vectors
    with equally many dimensions meet. A query with fewer than ``k`` candidates
    gets all of them.
    """
    clean = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    usable = lambda df: df.select("vec_id", "embedding").filter(clean).withColumn("dimensions", F.size("embedding"))
    wide = lambda rows, block: max(1, -(-rows.count() // block))
    rows, asked = usable(vectors), usable(queries)
    n_row_blocks, n_query_blocks = wide(rows, CANDIDATE_BLOCK), wide(asked, QUERY_BLOCK)
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = ["dimensions", "query_block", "row_block"]
    left = asked.withColumn("query_block", block(n_query_blocks, 1)).withColumn("row_block", every(n_row_blocks))
    right = (rows.withColumn("row_block", block(n_row_blocks, 2)).withColumn("query_block", every(n_query_blocks))
             .select(*tiles, F.col("vec_id").alias("row_id"), F.col("embedding").alias("vector")))

    def multiply(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if query_rows.num_rows and candidate_rows.num_rows:
            found = list(nearest_in_block(query_rows["vec_id"].to_numpy(), matrix(query_rows["embedding"]),
                                          candidate_rows["row_id"].to_numpy(), matrix(candidate_rows["vector"]), k))
        query, row, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})

    def merge(part: pa.Table) -> pa.Table:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for query, row, score in zip(*(part[c].to_pylist() for c in ("query_id", "vec_id", "score")), strict=True):
            heap = heaps.setdefault(query, [])
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -row))
        best = [(query, rank, -row, score) for query, heap in heaps.items() for rank, (score, row) in enumerate(sorted(heap, reverse=True), 1)]
        query, rank, row, score = zip(*best, strict=True) if best else ((), (), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "rank": pa.array(rank, pa.int32()),
                         "vec_id": pa.array(row, pa.int64()), "score": pa.array(score, pa.float64())})

    partial = left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInArrow(multiply, "query_id long, vec_id long, score double")
    # A few hundred queries share a group, which spares the cost of one call for each.
    shared = partial.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(n_query_blocks * 32)))
    return shared.groupBy("group").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")
