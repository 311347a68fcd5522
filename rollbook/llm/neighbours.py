"""Maximum inner product nearest-neighbour search over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Centroids of roughly balanced clusters are fitted on a bounded
sample and held in memory as a graph. Each vector is assigned to its nearest posting list, and
boundary vectors are replicated to several. A query searches the graph for its nearest centroids,
prunes those much farther than the closest, and is scored exactly against the remaining lists. Search
parameters are tuned by measuring recall against brute force on a sample of the queries.

That recall is an average, so an outlier query can still miss all of its neighbours. An exact
verification pass therefore also scans the lists whose upper bound is at least the query's k-th best
score. Clustered data leaves few such lists; unclustered data requires scanning nearly all of them.

An extra coordinate gives all vectors the same norm, so that maximising the inner product is
equivalent to minimising distance. Skewed lists (for example, from many duplicates of one vector) and
large groups of queries are scanned in blocks; nothing is truncated.

Inputs have ``vec_id`` and ``embedding`` columns; others are ignored. A row is dropped if its id is
null, or its vector is null, zero, non-finite, contains a null, or lacks the most common dimension.
Duplicate ids resolve to the lexicographically smallest vector. A query never matches its own id.
Ties are broken by the smaller id. The result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
)
from rollbook.llm.centroids import CentroidGraph
from rollbook.llm.vector_scan import (
    HITS_SCHEMA,
    VectorBlock,
    select_top_hits,
    rank_hits,
    scan_top_k,
)
from rollbook.llm.workers import Columns, map_batches, map_partitions
from rollbook.operators.frames import literal_frame
from rollbook.operators.sampling import bounded_sample
from rollbook.runtime import get_shuffle_partitions, materialize_as_parquet

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_SAMPLE_PER_LIST = 8
_INITIAL_SEARCH_WIDTH = 8
# Keeps the distance ratio finite when a query coincides with a centroid.
_MIN_DISTANCE = 1e-4
# Verification scans lists in buckets, to avoid replicating a query once per list.
_LISTS_PER_BUCKET = 8
_BOUNDS_PER_BLOCK = 2**20
_ROUNDING_TOLERANCE = 1e-9


class SearchParams(NamedTuple):
    """Search parameters and the recall they achieved on the tuning queries.

    Of ``width`` centroids, those within ``ratio`` times the smallest squared distance are probed.
    """

    width: int
    ratio: float
    recall: float = math.nan


class ListBounds(NamedTuple):
    """Bounding sphere and maximum norm of the vectors, grouped by their primary posting list."""

    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def may_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, per query and list, whether a vector in the list could meet the score threshold."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        norm_bounds = norms * self.lengths
        upper_bounds = np.minimum(
            queries @ self.centres.T + norms * self.radii, norm_bounds
        )
        return (self.lengths > 0) & (
            upper_bounds + _ROUNDING_TOLERANCE * norm_bounds >= thresholds[:, None]
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, recall: float = 0.96
) -> DataFrame:
    """Return each query's top ``count`` vectors as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``recall`` is the target for the graph search; verification finds the remaining neighbours.
    """
    index = PostingIndex.build(vectors)
    if index is None:
        return literal_frame(vectors.sparkSession, [], _RESULT_SCHEMA)
    return index.search(queries, count, index.tune(queries, count, recall))


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index holding the centroid graph and each vector's assigned posting ``lists``.

    ``home`` is a vector's primary (nearest) list, and ``extents`` bounds each primary list's vectors.
    """

    graph: Broadcast
    extents: Broadcast
    postings: DataFrame
    dimension: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        list_size: int = 128,
        replicas: int = 4,
        slack: float = 0.15,
        max_sample_values: int = 2**24,
    ) -> PostingIndex | None:
        """Build an index of all valid vectors, or return None if there are none.

        Centroids are fitted on a sample of at most ``max_sample_values`` scalars. There is one centroid
        per ``list_size`` vectors, up to a limit set by the sample size; beyond that, the lists grow.
        """
        valid_vectors = materialize_as_parquet(_prepare_vectors(vectors), "vectors")
        squared_norm = F.expr(
            "aggregate(embedding, 0d, (sum, x) -> sum + double(x) * x)"
        )
        dimension_stats = (
            valid_vectors.groupBy(F.size("embedding").alias("dimension"))
            .agg(F.count("*").alias("rows"), F.sqrt(F.max(squared_norm)))
            .orderBy(F.desc("rows"), "dimension")
            .first()
        )
        if dimension_stats is None:
            return None
        dimension, num_rows, max_norm = dimension_stats
        valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
        sample_size = max(max_sample_values // dimension, 1)
        sample = _collect_block(
            bounded_sample(valid_vectors, sample_size, ["vec_id"], total=num_rows)
        )
        num_lists = max(
            min(num_rows // list_size, len(sample.ids) // _SAMPLE_PER_LIST), 1
        )
        fitted_graph = CentroidGraph.fit(
            _to_unit_sphere(sample.matrix, max_norm), num_lists
        )
        graph = vectors.sparkSession.sparkContext.broadcast(fitted_graph)

        def assign_to_lists(batch: pa.RecordBatch) -> Iterator[Columns]:
            matrix = VectorBlock.of(*batch.columns).matrix
            centroids = _unproject_centroids(graph.value, max_norm)
            list_ids = graph.value.closure(
                _to_unit_sphere(matrix, max_norm), replicas, slack
            )
            distances = np.column_stack(
                [np.linalg.norm(matrix - centroids[ids], axis=1) for ids in list_ids.T]
            )
            distances[list_ids < 0] = np.inf
            yield {
                **_with_lists(batch, list_ids, list_ids >= 0),
                "home": list_ids[np.arange(len(list_ids)), distances.argmin(axis=1)],
                "radius": distances.min(axis=1),
                "length": np.linalg.norm(matrix, axis=1),
            }

        schema = (
            f"{_postings_schema(valid_vectors)}, home int, radius double, length double"
        )
        postings = materialize_as_parquet(
            map_batches(valid_vectors, assign_to_lists, schema), "postings"
        )
        list_bounds = _compute_list_bounds(
            postings, _unproject_centroids(fitted_graph, max_norm)
        )
        return cls(
            graph,
            vectors.sparkSession.sparkContext.broadcast(list_bounds),
            postings,
            dimension,
        )

    def tune(
        self, queries: DataFrame, count: int, recall: float, trials: int = 256
    ) -> SearchParams:
        """Find the narrowest search parameters that achieve ``recall`` on ``trials`` sampled queries."""
        sample = _collect_block(
            bounded_sample(self._fitting(queries), trials, ["vec_id"])
        )
        ground_truth = [] if sample is None else self._true_lists(sample, count)
        if not ground_truth:
            return SearchParams(_INITIAL_SEARCH_WIDTH, math.inf)
        query_ids, true_lists = zip(*ground_truth)
        query_indices = sample.ids.searchsorted(query_ids)
        width = _INITIAL_SEARCH_WIDTH
        while True:
            list_ids, ratios = _probe_lists(self.graph.value, sample.matrix, width)
            required_ratios = np.sort(
                [
                    ratios[i, np.isin(list_ids[i], neighbour_lists)].min(initial=np.inf)
                    for i, neighbour_lists in zip(query_indices, true_lists)
                ]
            )
            # Split the allowed recall loss evenly between the width and the ratio.
            if np.isfinite(required_ratios).mean() >= (1 + recall) / 2:
                ratio = float(
                    required_ratios[math.ceil(recall * len(required_ratios)) - 1]
                )
                return SearchParams(
                    width, ratio, float((required_ratios <= ratio).mean())
                )
            width += width // 2

    def search(
        self,
        queries: DataFrame,
        count: int,
        params: SearchParams,
        block_size: int = 1024,
    ) -> DataFrame:
        """Return each query's top ``count`` vectors, using approximate search then exact verification."""
        graph = self.graph
        valid_queries = self._fitting(queries)

        def route_queries(batch: pa.RecordBatch) -> Iterator[Columns]:
            list_ids, ratios = _probe_lists(
                graph.value, VectorBlock.of(*batch.columns).matrix, params.width
            )
            yield _with_lists(batch, list_ids, ratios <= params.ratio)

        routed = materialize_as_parquet(
            map_batches(valid_queries, route_queries, _postings_schema(valid_queries)),
            "routed-queries",
        )
        hits = self._scanned(routed, self.postings, count, block_size)
        candidates = materialize_as_parquet(rank_hits(hits, count), "neighbours")

        queries_to_verify = materialize_as_parquet(
            self._unsettled(routed, candidates.filter(F.col("rank") == count)),
            "unsettled",
        )
        if queries_to_verify.isEmpty():
            return candidates
        bucket_id = (F.col("home") / _LISTS_PER_BUCKET).cast("int")
        bucketed_postings = self.postings.withColumn("lists", F.array(bucket_id))
        candidate_hits = candidates.select(
            "query_id", F.array("vec_id"), F.array("score")
        )
        return rank_hits(
            self._scanned(
                queries_to_verify, bucketed_postings, count, block_size
            ).union(candidate_hits),
            count,
        )

    @property
    def lists(self) -> int:
        """The number of posting lists."""
        return len(self.graph.value.centroids)

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _prepare_vectors(queries).filter(F.size("embedding") == self.dimension)

    def _true_lists(
        self, queries: VectorBlock, count: int
    ) -> list[tuple[int, list[int]]]:
        """Return a (query id, posting lists) pair for each true neighbour, found by brute force."""

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            blocks = (VectorBlock.of(*batch.columns) for batch in batches)
            block_hits = (
                hits for block in blocks for hits in scan_top_k(queries, block, count)
            )
            return select_top_hits(block_hits, count)

        vectors = self.postings.select("vec_id", "embedding")
        exact_hits = rank_hits(
            map_partitions(vectors, scan_partition, HITS_SCHEMA), count
        )
        neighbour_postings = self.postings.join(F.broadcast(exact_hits), "vec_id")
        return neighbour_postings.select("query_id", "lists").collect()

    def _unsettled(self, routed: DataFrame, kth_hits: DataFrame) -> DataFrame:
        """Return queries that an unprobed list could improve, with ``lists`` set to the buckets to scan."""
        list_bounds, num_lists = self.extents, self.lists
        queries_per_block = max(_BOUNDS_PER_BLOCK // num_lists, 1)

        def find_candidate_buckets(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start in range(0, len(batch), queries_per_block):
                block = batch.slice(start, queries_per_block)
                queries = VectorBlock.of(block["vec_id"], block["embedding"]).matrix
                list_mask = list_bounds.value.may_reach(
                    queries, block["score"].to_numpy()
                )
                probed_lists, offsets = flatten_lists(block["lists"])
                list_mask[parent_indices(offsets), probed_lists.to_numpy()] = False
                bucket_mask = np.logical_or.reduceat(
                    list_mask, range(0, num_lists, _LISTS_PER_BUCKET), axis=1
                )
                yield _with_lists(block, np.indices(bucket_mask.shape)[1], bucket_mask)

        # A query with fewer than k hits has no score threshold.
        thresholds = kth_hits.selectExpr("query_id AS vec_id", "score")
        with_thresholds = routed.join(thresholds, "vec_id", "left").fillna(
            -math.inf, "score"
        )
        return map_batches(
            with_thresholds, find_candidate_buckets, _postings_schema(routed)
        ).filter(F.size("lists") > 0)

    @staticmethod
    def _scanned(
        routed: DataFrame, postings: DataFrame, count: int, block_size: int
    ) -> DataFrame:
        """Score every query block against every vector block of the same list and return the top hits."""
        sides = {"queries": routed, "vectors": postings}
        exploded = {
            name: sides[name].withColumn("list", F.explode("lists")) for name in sides
        }
        query_block_counts, vector_block_counts = (
            side.groupBy("list").agg(
                F.ceil(F.count("*") / block_size).alias(f"{name}_blocks")
            )
            for name, side in exploded.items()
        )
        # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
        block_counts = F.broadcast(query_block_counts.join(vector_block_counts, "list"))
        join_keys = ["list", "queries_block", "vectors_block"]

        def build_blocks(name: str, other_name: str) -> DataFrame:
            return (
                exploded[name]
                .join(block_counts, "list")
                .withColumn(
                    f"{name}_block", F.pmod(F.xxhash64("vec_id"), f"{name}_blocks")
                )
                .withColumn(
                    f"{other_name}_block",
                    F.expr(f"explode(sequence(0, {other_name}_blocks - 1))"),
                )
                .repartition(get_shuffle_partitions(routed.sparkSession), *join_keys)
                .groupBy(*join_keys)
                .agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name))
            )

        def scan_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            arrow_pairs = (
                pair
                for batch in batches
                for pair in zip(batch["queries"], batch["vectors"])
            )
            pairs = (
                [VectorBlock.of(*side.values.flatten()) for side in pair]
                for pair in arrow_pairs
            )
            return select_top_hits(
                (hits for pair in pairs for hits in scan_top_k(*pair, count)), count
            )

        block_pairs = build_blocks("queries", "vectors").join(
            build_blocks("vectors", "queries"), join_keys
        )
        return map_partitions(block_pairs, scan_block_pairs, HITS_SCHEMA)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(is_valid)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _collect_block(sample: DataFrame) -> VectorBlock | None:
    table = sample.toArrow().sort_by("vec_id")
    return (
        VectorBlock.of(*(column.combine_chunks() for column in table.columns))
        if len(table)
        else None
    )


def _postings_schema(vectors: DataFrame) -> str:
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    return f"vec_id long, embedding array<{element_type}>, lists array<int>"


def _with_lists(
    batch: pa.RecordBatch, list_ids: np.ndarray, mask: np.ndarray
) -> Columns:
    selected_lists = to_list_array(list_ids[mask], lengths_to_offsets(mask.sum(axis=1)))
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "lists": selected_lists,
    }


def _to_unit_sphere(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    """Project the vectors onto the unit sphere by scaling them and adding one dimension."""
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _unproject_centroids(graph: CentroidGraph, max_norm: float) -> np.ndarray:
    """Map the centroids back to the original vector space."""
    return graph.centroids[:, :-1].astype(float) * max_norm


def _compute_list_bounds(postings: DataFrame, centroids: np.ndarray) -> ListBounds:
    radii, max_norms = np.zeros((2, len(centroids)))
    for list_id, radius, max_norm in (
        postings.groupBy("home").max("radius", "length").collect()
    ):
        radii[list_id], max_norms[list_id] = (
            radius * (1 + _ROUNDING_TOLERANCE),
            max_norm,
        )
    return ListBounds(centroids, radii, max_norms)


def _probe_lists(
    graph: CentroidGraph, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest lists and their squared distances relative to the closest list."""
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    list_ids, distances = graph.search(np.pad(unit_queries, ((0, 0), (0, 1))), width)
    distances = np.maximum(distances, _MIN_DISTANCE)
    return list_ids, distances / distances[:, :1]
