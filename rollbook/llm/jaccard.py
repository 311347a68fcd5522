"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts. Prune any text with too many shingles unique to it to reach the
   similarity threshold.
2. Partition the remaining texts into groups by their minimum token (MinHash), splitting oversized
   groups. Each group stores the union of its tokens; the unions are the columns of a sparse
   token-group matrix.
3. Apply prefix filtering: each text probes the matrix with just enough of its rarest tokens that
   any match must share one. Probes are batched by group, so a cluster of near duplicates produces
   pairs of groups rather than pairs of texts.
4. For each candidate group, the text's overlap with the union gives an upper bound on its
   similarity to any member. Only groups that pass this filter are compared exactly.
5. Each comparison emits link counts and a spanning forest, used to compute connected components.

There are no false negatives, barring collisions of 64-bit shingle hashes. Counting all links within
a cluster of distinct near duplicates is quadratic in its number of groups, but the work is
distributed across executors.

A null or empty text has no shingles and no links, even to another such text. Exact duplicates,
including repeated rows, are linked to each other. A component in which every id is null has a null
``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
)
from rollbook.llm.components import connected_components
from rollbook.llm.frames import NULL_ID, sortable_id, sanitize_text, unpack_row
from rollbook.llm.token_groups import (
    GROUP_TYPE,
    TokenGroup,
    shingle_sets,
    find_component_roots,
    max_unshared_tokens,
)
from rollbook.llm.workers import Columns, map_batches
from rollbook.operators.joins import lookup_join, bloom_semi_join, with_group_aggregates
from rollbook.runtime import materialize_as_parquet, workspace

_TOKENS_PER_GROUP = 2**18
_TEXT_BYTES_PER_GROUP = 2**23
_GROUPS_PER_CHUNK = 64
# Unshared tokens are counted in a fraction of the hash range: this factor times (1 - similarity).
_PREFILTER_FACTOR = 1.6


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    group_size: int = 256,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the smallest id in the row's connected component, including its own.
    """
    texts = _cluster_texts(documents, shingle_words, similarity, group_size)
    digests = materialize_as_parquet(
        documents.select(sortable_id().alias("id"), _text_digest()), "digests"
    )
    is_empty = F.col("size") == 0
    return lookup_join(digests, texts, "digest", ["id"]).select(
        F.nullif("id", F.lit(NULL_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(F.expr("if(size = 0, id, component_id)"), F.lit(NULL_ID)).alias(
            "component_id"
        ),
        F.when(is_empty, 0)
        .otherwise(F.col("links") + F.col("copies") - 1)
        .alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    group_size: int = 256,
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows that contain no words."""
    texts = _cluster_texts(documents, shingle_words, similarity, group_size)
    representatives = texts.filter("leads").select(
        F.col("first_id").alias("id"), "digest", "leads"
    )
    keyed_rows = documents.select(
        sortable_id().alias("id"), _text_digest(), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    has_words = sanitize_text("row.text").rlike(r"[^\x20\x09-\x0D]")
    ranked_rows = keyed_rows.join(representatives, ["id", "digest"], "left").withColumn(
        "repeat", row_number
    )
    return unpack_row(ranked_rows.filter(F.expr("leads AND repeat = 1") | ~has_words))


def _cluster_texts(
    documents: DataFrame, width: int, similarity: float, group_size: int
) -> DataFrame:
    """Return each distinct text with its component and count of ``links`` to rows of other texts."""
    if width < 1 or group_size < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles and groups cannot be empty, and similarity must lie in (0, 1]"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    with workspace(documents.sparkSession) as persist_result:
        texts = materialize_as_parquet(
            _get_distinct_texts(documents, width, threshold), "texts"
        )
        members = materialize_as_parquet(
            _assign_groups(_filter_candidate_texts(texts), group_size), "members"
        )
        groups = materialize_as_parquet(
            _build_token_groups(documents, members, width), "token-groups"
        )
        pairs = _find_candidate_group_pairs(
            groups,
            materialize_as_parquet(_select_probe_tokens(groups, threshold), "probes"),
            threshold,
        )
        forests = materialize_as_parquet(
            _compare_group_pairs(groups, pairs, threshold), "forests"
        )
        return persist_result(_classes(texts, members, forests), "classes")


def _classes(texts: DataFrame, members: DataFrame, forests: DataFrame) -> DataFrame:
    """Assign texts to components. ``leads`` flags the text with the smallest id in each."""
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        connected_components(forests.select("node", "root"))
        .join(link_counts, "node")
        .join(
            members.select("node", F.struct("first_id", "digest").alias("claim")),
            "node",
        )
    )
    representative = F.min("claim").alias("lead")
    components = with_group_aggregates(
        materialize_as_parquet(linked_nodes, "linked"), ["root"], "node", representative
    )
    return texts.join(components, "node", "left").select(
        "digest",
        "size",
        "copies",
        "first_id",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("lead.first_id", "first_id").alias("component_id"),
        F.expr("(lead.digest = digest) IS NOT FALSE").alias("leads"),
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(sanitize_text())).alias("digest")


def _get_distinct_texts(
    documents: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Return each distinct text's ``node`` id, shingle count and sample of ``lowest`` tokens."""
    sample_fraction = min(1.0, _PREFILTER_FACTOR * float(1 - similarity))
    hash_cutoff = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def compute_shingle_stats(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_sets = shingle_sets(batch["text"], width)
        sizes = np.array([len(tokens) for tokens in token_sets])
        samples = [tokens[: tokens.searchsorted(hash_cutoff)] for tokens in token_sets]
        yield {
            **{name: batch[name] for name in ("id", "digest", "bytes")},
            "size": sizes,
            "spare": max_unshared_tokens(sizes, similarity),
            "smallest": [tokens[0] if len(tokens) else 0 for tokens in token_sets],
            "lowest": to_list_array(
                np.concatenate(samples),
                lengths_to_offsets([len(sample) for sample in samples]),
            ),
        }

    texts = documents.select(
        sortable_id().alias("id"), _text_digest(), sanitize_text().alias("text")
    )
    stat_cols = ["bytes", "size", "spare", "smallest"]
    schema = (
        f"id long, digest binary, {' long, '.join(stat_cols)} long, lowest array<long>"
    )
    return (
        map_batches(
            texts.withColumn("bytes", F.octet_length("text")),
            compute_shingle_stats,
            schema,
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in (*stat_cols, "lowest")),
        )
        .sortWithinPartitions("digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _filter_candidate_texts(texts: DataFrame) -> DataFrame:
    """Drop texts that are empty or have too many unshared tokens to match any other text.

    Counting only the lowest token hashes gives a lower bound, so no text with a match is dropped.
    """
    unshared_counts = (
        texts.select("node", F.explode("lowest").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    texts_with_counts = texts.drop("lowest").join(unshared_counts, "node", "left")
    return materialize_as_parquet(
        texts_with_counts.filter("size > 0 AND coalesce(own, 0) <= spare"), "candidates"
    )


def _assign_groups(texts: DataFrame, group_size: int) -> DataFrame:
    """Assign each text a ``group`` by MinHash, whose collision probability is the Jaccard similarity."""
    load_factor = F.greatest(
        F.count("*") / group_size,
        F.sum("size") / _TOKENS_PER_GROUP,
        F.sum("bytes") / _TEXT_BYTES_PER_GROUP,
    )
    with_split_counts = with_group_aggregates(
        texts, ["smallest"], "node", F.ceil(load_factor).alias("parts")
    )
    group_id = F.xxhash64("smallest", F.pmod(F.xxhash64("digest"), "parts"))
    return with_split_counts.select(
        "node", "digest", "first_id", "copies", group_id.alias("group")
    )


def _build_token_groups(
    documents: DataFrame, members: DataFrame, width: int
) -> DataFrame:
    """Build the ``content`` of each ``group``. Only the texts of group members are shuffled."""

    def build_groups(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts, offsets = flatten_lists(batch["members"])
        nodes, copies = (texts.field(name).to_numpy() for name in ("node", "copies"))
        token_sets = shingle_sets(texts.field("text"), width)
        group_slices = map(slice, offsets, offsets[1:])
        serialized_groups = [
            TokenGroup.of(nodes[rows], copies[rows], token_sets[rows]).as_cell()
            for rows in group_slices
        ]
        yield {"group": batch["group"], "content": serialized_groups}

    join_keys = ["first_id", "digest"]
    texts = documents.select(
        sortable_id().alias("first_id"), _text_digest(), sanitize_text().alias("text")
    )
    grouped_members = (
        bloom_semi_join(texts, members, ["first_id"])
        .dropDuplicates(join_keys)
        .join(members, join_keys)
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "copies", "text")).alias("members"))
    )
    return map_batches(
        grouped_members, build_groups, f"group long, content {GROUP_TYPE}"
    )


def _select_probe_tokens(groups: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the (group, token) entries that are in some member's prefix of rarest tokens.

    Tokens are ordered by group frequency. Those in only one group cannot match another group.
    """

    def extract_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
        probe_tokens = []
        probe_frequencies = []
        min_sizes = []
        max_sizes = []
        for cell, shared_tokens in zip(batch["content"], batch["shared"]):
            group = TokenGroup.from_cell(cell)
            frequencies = np.ones(len(group.tokens), np.int64)
            shared_rows = group.tokens.searchsorted(
                shared_tokens.values.field("token").to_numpy()
            )
            frequencies[shared_rows] = shared_tokens.values.field("spread").to_numpy()
            rows = group.prefix_rows(np.argsort(frequencies, kind="stable"), similarity)
            rows = rows[frequencies[rows] > 1]
            probe_tokens.append(group.tokens[rows])
            probe_frequencies.append(frequencies[rows])
            min_sizes.append(group.sizes.min())
            max_sizes.append(group.sizes.max())
        group_indices = parent_indices(
            lengths_to_offsets([len(tokens) for tokens in probe_tokens])
        )
        yield {
            "group": batch["group"].take(group_indices),
            "token": np.concatenate(probe_tokens),
            "spread": np.concatenate(probe_frequencies),
            "min_size": np.take(min_sizes, group_indices),
            "max_size": np.take(max_sizes, group_indices),
        }

    matrix = groups.select("group", F.explode("content.tokens").alias("token"))
    token_frequencies = (
        matrix.groupBy("token").agg(F.count("*").alias("spread")).filter("spread > 1")
    )
    shared_tokens = (
        lookup_join(
            matrix,
            materialize_as_parquet(token_frequencies, "shared-tokens"),
            "token",
            ["group"],
        )
        .groupBy("group")
        .agg(F.collect_list(F.struct("token", "spread")).alias("shared"))
    )
    schema = "group long, token long, spread long, min_size long, max_size long"
    return map_batches(groups.join(shared_tokens, "group"), extract_probes, schema)


def _find_candidate_group_pairs(
    groups: DataFrame, probes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair groups that share a probe and pass the length filter; self-pair multi-member groups."""
    num_salts = F.ceil(F.col("spread") / _GROUPS_PER_CHUNK)
    group_stats = F.struct("group", "min_size", "max_size")
    salted_probes = probes.select(
        "token", F.pmod("group", num_salts).alias("piece"), group_stats.alias("a")
    )
    replicated_probes = probes.select(
        "token",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("piece"),
        group_stats.alias("b"),
    )
    numerator, denominator = similarity.as_integer_ratio()
    cross_group_pairs = (
        salted_probes.join(replicated_probes, ["token", "piece"])
        .filter("a.group < b.group")
        .filter(f"a.min_size * {numerator} <= b.max_size * {denominator}")
        .filter(f"b.min_size * {numerator} <= a.max_size * {denominator}")
        .selectExpr("a.group AS asking", "b.group AS asked")
        .distinct()
    )
    return cross_group_pairs.union(
        groups.filter(F.size("content.nodes") > 1).select("group", "group")
    )


def _compare_group_pairs(
    groups: DataFrame, pairs: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the linked nodes of each group pair, with their ``links`` count and local ``root``."""

    def compare_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = []
        for cells in zip(batch["queries"], batch["opened"]):
            queries, candidates = map(TokenGroup.from_cell, cells)
            adjacency = queries.links_to(candidates, similarity)
            if adjacency.any():
                query_roots, candidate_roots = find_component_roots(
                    adjacency, queries.nodes, candidates.nodes
                )
                # Within one group the adjacency matrix is symmetric, so avoid counting links twice.
                is_cross_group = queries.nodes[0] != candidates.nodes[0]
                results.append(
                    [queries.nodes, query_roots, adjacency @ candidates.copies]
                )
                results.append(
                    [
                        candidates.nodes,
                        candidate_roots,
                        queries.copies @ adjacency * is_cross_group,
                    ]
                )
        if results:
            nodes, roots, link_counts = np.concatenate(results, axis=1)
            should_emit = (link_counts > 0) | (nodes != roots)
            yield {
                "node": nodes[should_emit],
                "root": roots[should_emit],
                "links": link_counts[should_emit],
            }

    paired_groups = pairs.join(groups.toDF("asking", "queries"), "asking").join(
        groups.toDF("asked", "opened"), "asked"
    )
    return map_batches(paired_groups, compare_batch, "node long, root long, links long")
