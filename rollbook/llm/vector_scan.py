"""Exact top-k inner product search over blocks of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_list_array,
    run_start_mask,
    flatten_lists,
    parent_indices,
)
from rollbook.llm.workers import Columns, map_partitions

HITS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_CELLS_PER_BLOCK = 2**20
_MAX_BUFFERED_HITS = 2**18


class VectorBlock(NamedTuple):
    """Vectors as the rows of a matrix, with their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.Array) -> VectorBlock:
        """Build a double-precision block from Arrow arrays. Requires at least one vector."""
        return cls(
            ids.to_numpy(),
            vectors.flatten().to_numpy().astype(float).reshape(len(ids), -1),
        )


class Hits(NamedTuple):
    """Query-vector pairs with their inner products."""

    query_ids: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray


def scan_top_k(queries: VectorBlock, vectors: VectorBlock, k: int) -> Iterator[Hits]:
    """Yield at least the top ``k`` vectors for each query, excluding the query's own id.

    Candidates are selected by a matrix product, whose rounding depends on the block shape. Their
    scores are then recomputed in index order so that identical vectors always get identical scores.
    """
    batch_size = max(_CELLS_PER_BLOCK // len(vectors.ids), 1)
    effective_k = min(k, len(vectors.ids))
    tolerance = 1e-12 * np.linalg.norm(vectors.matrix, axis=1).max()
    for start in range(0, len(queries.ids), batch_size):
        query_ids, query_matrix = (
            field[start : start + batch_size] for field in queries
        )
        approx_scores = query_matrix @ vectors.matrix.T
        is_self_match = query_ids[:, None] == vectors.ids
        approx_scores[is_self_match] = -np.inf
        margin = tolerance * np.linalg.norm(query_matrix, axis=1)
        cutoff = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - margin
        )
        query_idx, vector_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & ~is_self_match
        )
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(query_matrix.T, vectors.matrix.T):
            scores += query_component[query_idx] * vector_component[vector_idx]
        yield Hits(query_ids[query_idx], vectors.ids[vector_idx], scores)


def select_top_hits(stream: Iterable[Hits], k: int) -> Iterator[Columns]:
    """Yield the top ``k`` hits per query as ``HITS_SCHEMA`` rows.

    A long stream may flush the buffer early, producing several rows for the same query.
    """
    buffer, num_buffered = [], 0
    for hits in stream:
        buffer = [*buffer, hits]
        num_buffered = num_buffered + len(hits.scores)
        if num_buffered > 4 * _MAX_BUFFERED_HITS:
            buffer = [_merge_top_k(buffer, k)]
            num_buffered = len(buffer[0].scores)
            if num_buffered > _MAX_BUFFERED_HITS:
                yield _hits_to_columns(buffer.pop())
                num_buffered = 0
    if buffer:
        yield _hits_to_columns(_merge_top_k(buffer, k))


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge ``HITS_SCHEMA`` rows into ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            (vec_ids, offsets), (scores, _) = flatten_lists(
                batch["vec_ids"]
            ), flatten_lists(batch["scores"])
            query_ids = batch["query_id"].to_numpy()[parent_indices(offsets)]
            batch_hits = Hits(query_ids, vec_ids.to_numpy(), scores.to_numpy())
            top_hits = _merge_top_k([*pending, batch_hits], k)
            is_last_query = top_hits.query_ids == query_ids[-1]
            pending = [Hits(*(field[is_last_query] for field in top_hits))]
            yield _hits_to_columns(Hits(*(field[~is_last_query] for field in top_hits)))
        yield from map(_hits_to_columns, pending)

    partitioned_df = hits.repartition("query_id").sortWithinPartitions("query_id")
    return (
        map_partitions(partitioned_df, merge_partition, HITS_SCHEMA)
        .select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
        .selectExpr(
            "query_id",
            "pos + 1 AS rank",
            "col.vec_ids AS vec_id",
            "col.scores AS score",
        )
    )


def _merge_top_k(partial_hits: list[Hits], k: int) -> Hits:
    """Return each query's top ``k`` distinct hits by score, breaking ties by ascending vector id."""
    hits = Hits(*map(np.concatenate, zip(*partial_hits)))
    order = np.lexsort((hits.vec_ids, -hits.scores, hits.query_ids))
    order = order[
        run_start_mask(hits.query_ids[order]) | run_start_mask(hits.vec_ids[order])
    ]
    query_ids = hits.query_ids[order]
    order = order[np.arange(len(order)) - query_ids.searchsorted(query_ids) < k]
    return Hits(*(field[order] for field in hits))


def _hits_to_columns(hits: Hits) -> Columns:
    offsets = np.append(
        np.flatnonzero(run_start_mask(hits.query_ids)), len(hits.query_ids)
    )
    return {
        "query_id": hits.query_ids[offsets[:-1]],
        "vec_ids": to_list_array(hits.vec_ids, offsets),
        "scores": to_list_array(hits.scores, offsets),
    }
