"""Exact nearest-neighbour search using a block matrix join on vectors quantised to int8.

Queries and candidates are partitioned into blocks, and each task processes one block of each,
multiplying their int8 codes tile by tile. The quantisation error bounds the difference between the
estimated and true distance, so a pair is pruned only if it cannot be among the nearest. Remaining
pairs are rescored in double precision and merged using heaps, so recall is 1.
"""

import heapq
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from wardledger.llm.tasks import ship_package
from wardledger.llm.text import expand_run_lengths
from wardledger.operators.aggregates import top_n_per_group
from wardledger.sources.folders import stage

BLOCK_VALUES = 2**22
TILE_ROWS = 1024
VALUES_PER_RECOMPUTATION = 2**20

_MAX_QUANTIZED_VALUE = 127
# float32 represents integers exactly up to this limit, so BLAS can multiply the codes.
_FLOAT32_EXACT_INT_LIMIT = 2**24
# Tolerance for rounding error in a distance estimate, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Quantised:
    """Vectors stored as int8 ``codes`` times ``scales``; ``errors`` bounds the quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_lengths = np.square(dequantised).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_lengths)
        return cls(codes, scales, squared_lengths, errors)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true distance between each pair of vectors."""
        fits_float32 = (
            self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 <= _FLOAT32_EXACT_INT_LIMIT
        )
        dtype = np.float32 if fits_float32 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        sq_distances = dot_products * (-2 * self.scales[:, None]) * other.scales
        sq_distances += self.squared_lengths[:, None]
        sq_distances += other.squared_lengths
        estimates = np.sqrt(
            np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances
        )
        margins = self.errors[:, None] + other.errors
        return estimates - margins, estimates + margins


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates by Euclidean distance, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the distance as ``score``; ties go to the lower id. Each task holds two blocks of
    about ``block_values`` values.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite element. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, other columns are ignored, and a query without candidates produces no rows.
    """
    spark = queries.sparkSession
    queries, candidates = (
        stage(_get_valid_vectors(df), "vectors") for df in (queries, candidates)
    )
    n_query_blocks, n_candidate_blocks = (
        ceil((df.agg(F.sum("dimensions")).first()[0] or 1) / block_values)
        for df in (queries, candidates)
    )
    min_candidate_blocks = ceil(spark.sparkContext.defaultParallelism / n_query_blocks)
    block_counts = {
        "query_block": n_query_blocks,
        "candidate_block": max(n_candidate_blocks, min_candidate_blocks),
    }

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> GroupedData:
        assigned = df.withColumn(
            block_col, pmod(F.hash("vec_id"), block_counts[block_col])
        )
        assigned = assigned.withColumn(
            other_col, explode(sequence(lit(0), lit(block_counts[other_col] - 1)))
        )
        return assigned.groupBy("dimensions", *block_counts)

    ship_package(spark)
    pairs = group_by_block_pair(queries, *block_counts).cogroup(
        group_by_block_pair(candidates, *reversed(block_counts))
    )
    nearest = pairs.applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_id long, score double",
    )
    ranked = top_n_per_group(
        nearest, "query_id", [col("score"), col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda v: v != 0)
    )
    valid_df = valid_df.select(
        col("vec_id").cast("long"), vector, size(vector).alias("dimensions")
    )
    return top_n_per_group(valid_df, "vec_id", [F.hash(vector)], 1, "copy").drop("copy")


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest candidates within one block."""
    results = []
    if len(queries) and len(candidates):
        query_ids, query_vectors = _to_ids_and_matrix(queries)
        ids, vectors = _limit_duplicate_vectors(
            *_to_ids_and_matrix(candidates.sort_by("vec_id")), k + 1
        )
        # Centring the vectors preserves distances and reduces quantisation error.
        centroid = vectors.mean(axis=0)
        tiles = [
            (tile, Quantised.of(vectors[tile] - centroid))
            for tile in _tile_slices(len(ids))
        ]
        for query_tile in _tile_slices(len(query_ids)):
            heaps = _NeighbourHeaps(query_ids[query_tile], query_vectors[query_tile], k)
            quantised_queries = Quantised.of(query_vectors[query_tile] - centroid)
            for tile, quantised_tile in tiles:
                heaps.offer(
                    ids[tile],
                    vectors[tile],
                    *quantised_queries.distance_bounds(quantised_tile),
                )
            results += heaps.rows()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return (
        pa.table(list(map(list, zip(*results))), schema=schema)
        if results
        else schema.empty_table()
    )


class _NeighbourHeaps:
    """One max-heap per query, holding the ``k`` nearest candidates seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._count = k
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self._reach = np.full(len(ids), np.inf)

    def offer(
        self, ids: np.ndarray, vectors: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ):
        """Update the heaps with a tile of candidates, pruning by their distance bounds."""
        is_self_match = self._ids[:, None] == ids
        cutoffs = self._reach
        if len(ids) >= self._count and np.isinf(cutoffs).any():
            upper[is_self_match] = np.inf
            cutoffs = np.minimum(
                cutoffs, np.partition(upper, self._count - 1)[:, self._count - 1]
            )
        rows, columns = np.nonzero(~(lower > cutoffs[:, None]) & ~is_self_match)
        step = max(VALUES_PER_RECOMPUTATION // vectors.shape[1], 1)
        for start in range(0, len(rows), step):
            chunk_rows = rows[start : start + step]
            chunk_cols = columns[start : start + step]
            distances = np.sqrt(
                np.square(self._vectors[chunk_rows] - vectors[chunk_cols]).sum(axis=1)
            )
            in_range = distances <= self._reach[chunk_rows]
            self._push(
                chunk_rows[in_range].tolist(),
                distances[in_range].tolist(),
                ids[chunk_cols[in_range]].tolist(),
            )

    def rows(self) -> list[tuple[int, int, float]]:
        """Return the query id, candidate id and distance of every heap entry."""
        return [
            (query_id, -negated_id, -negated_distance)
            for query_id, heap in zip(self._ids.tolist(), self._heaps)
            for negated_distance, negated_id in heap
        ]

    def _push(self, rows: list[int], distances: list[float], ids: list[int]) -> None:
        for row, distance, vec_id in zip(rows, distances, ids):
            heap = self._heaps[row]
            push = heapq.heappush if len(heap) < self._count else heapq.heappushpop
            push(heap, (-distance, -vec_id))
            if len(heap) == self._count:
                self._reach[row] = -heap[0][0]


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``max_copies`` occurrences of each distinct vector.

    Earlier occurrences win ties, and distance bounds cannot prune the later ones.
    """
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids, counts = np.unique(row_bytes, return_inverse=True, return_counts=True)
    keep_indices = np.sort(
        np.argsort(group_ids, kind="stable")[expand_run_lengths(counts)[1] < max_copies]
    )
    return ids[keep_indices], vectors[keep_indices]


def _tile_slices(n_rows: int) -> list[slice]:
    return [slice(start, start + TILE_ROWS) for start in range(0, n_rows, TILE_ROWS)]
