"""Shingle sets, and groups of them stored as one token union with a membership bit matrix."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    split_words,
    window_hashes,
)

GROUP_TYPE = (
    "struct<nodes: array<long>, copies: array<long>, sizes: array<long>,"
    " tokens: array<long>, holders: binary>"
)

# Number of bit matrix rows (one per token) to unpack at a time.
_TOKENS_PER_BLOCK = 2**13


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit tokens, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.fingerprints()
    shingles = window_hashes(hashes, width)
    token_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            tokens = shingles[start : end - width + 1]
        else:
            tokens = window_hashes(hashes[start:end], max(end - start, 1))
        tokens = np.sort(tokens.view(np.int64))
        token_sets.append(tokens[run_start_mask(tokens)])
    return token_sets


def max_unshared_tokens(sizes, threshold: Fraction):
    """Return, per set size, how many tokens can be unmatched while meeting the Jaccard threshold."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


class TokenGroup(NamedTuple):
    """A group of texts with their duplicate counts, set sizes and sorted token union.

    Row ``i`` of ``holders`` has one bit per member, which is set if the member has ``tokens[i]``.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, copies: np.ndarray, token_sets: list[np.ndarray]
    ) -> TokenGroup:
        """Build a group from its members' node ids, duplicate counts and token sets."""
        sizes = np.array([len(token_set) for token_set in token_sets])
        tokens, token_idx = np.unique(np.concatenate(token_sets), return_inverse=True)
        member_idx = parent_indices(lengths_to_offsets(sizes))
        membership_bits = np.zeros((len(tokens), -(-len(token_sets) // 8)), np.uint8)
        np.bitwise_or.at(
            membership_bits,
            (token_idx, member_idx // 8),
            (128 >> member_idx % 8).astype(np.uint8),
        )
        return cls(nodes, copies, sizes, tokens, membership_bits)

    @classmethod
    def from_cell(cls, cell: pa.StructScalar) -> TokenGroup:
        """Deserialise a group from a ``GROUP_TYPE`` struct."""
        *member_fields, tokens = (
            cell[name].values.to_numpy() for name in cls._fields[:-1]
        )
        membership_bits = np.frombuffer(cell["holders"].as_buffer(), np.uint8).reshape(
            len(tokens), -1
        )
        return cls(*member_fields, tokens, membership_bits)

    def as_cell(self) -> dict:
        """Serialise the group as a ``GROUP_TYPE`` value."""
        return {**self._asdict(), "holders": self.holders.tobytes()}

    def prefix_rows(self, token_order: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the row indices of the tokens in any member's prefix, for prefix filtering.

        A set similar to a member must share at least one token of that member's prefix.
        """
        remaining = max_unshared_tokens(self.sizes, threshold) + 1
        prefix_blocks = []
        for rows in _split_into_blocks(token_order):
            membership = self._held(rows)
            prefix_blocks.append(
                rows[
                    (
                        membership
                        & (membership.cumsum(axis=0, dtype=np.int32) <= remaining)
                    ).any(axis=1)
                ]
            )
            remaining = remaining - membership.sum(axis=0)
            if remaining.max() <= 0:
                break
        return np.concatenate(prefix_blocks)

    def links_to(self, other: TokenGroup, threshold: Fraction) -> np.ndarray:
        """Return the adjacency matrix of member pairs that meet the Jaccard threshold.

        Each member of this group is a query against ``other``. Its overlap with the other group's
        token union is an upper bound on its overlap with any member, so exact overlaps are only
        computed for queries whose bound can reach the threshold.
        """
        _, self_rows, other_rows = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        max_overlap = sum(
            self._held(rows).sum(axis=0) for rows in _split_into_blocks(self_rows)
        )
        min_union = self.sizes + np.maximum(other.sizes.min() - max_overlap, 0)
        is_candidate = (
            max_overlap * threshold.denominator >= threshold.numerator * min_union
        )

        adjacency = np.zeros((len(self.nodes), len(other.nodes)), bool)
        if is_candidate.any():
            overlap = np.zeros((is_candidate.sum(), len(other.nodes)), np.int64)
            for self_block, other_block in zip(
                _split_into_blocks(self_rows), _split_into_blocks(other_rows)
            ):
                queries = self._held(self_block)[:, is_candidate].astype(np.float32)
                overlap += (
                    queries.T @ other._held(other_block).astype(np.float32)
                ).astype(np.int64)
            union = self.sizes[is_candidate, None] + other.sizes - overlap
            adjacency[is_candidate] = (
                overlap * threshold.denominator >= threshold.numerator * union
            )
        return adjacency & (self.nodes[:, None] != other.nodes)

    def _held(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.holders[rows], axis=1, count=len(self.nodes)).view(
            bool
        )


def find_component_roots(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest node id in the connected component of each row node and column node."""
    sentinel = np.iinfo(np.int64).max
    while True:
        column_roots = np.minimum(
            column_nodes, np.where(adjacency, row_nodes[:, None], sentinel).min(axis=0)
        )
        row_roots = np.minimum(
            row_nodes, np.where(adjacency, column_roots, sentinel).min(axis=1)
        )
        if np.array_equal(row_roots, row_nodes):
            return row_roots, column_roots
        row_nodes, column_nodes = row_roots, column_roots


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_TOKENS_PER_BLOCK, len(rows), _TOKENS_PER_BLOCK))
