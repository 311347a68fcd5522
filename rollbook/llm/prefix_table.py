"""Byte-level BPE using a prefix table, for batch encoding and incremental re-encoding after edits.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes. Of all tokens that end at a given byte, only one can therefore follow the encoding of
the preceding bytes. The table stores that last token for every byte prefix, and token ids are
recovered by backtracking. Each pre-token (a match of the split pattern) is encoded independently.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
)
from rollbook.llm.vocabularies import SPLIT_PATTERN

# Unlike the regex package, this engine agrees with tiktoken on which characters are letters.
_PRE_TOKENIZER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
_PAIR_CACHE_SIZE = 600_000
# Each vectorized step advances all pre-tokens by one byte; the few longer ones finish individually.
_VECTORIZED_STEPS = 48
_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            self.tokens.get(rank, b"") for rank in range(max(self.tokens) + 1)
        ]
        self.sizes = np.array([len(token) for token in token_bytes])
        self._shorter = np.array(
            [self._longest_at_end(token[1:]) for token in token_bytes]
        )
        self._longest_ending_in = {
            token[-2:]: len(token) for token in sorted(ranks, key=len)
        }

        # Trie: the transition at index n - 1 packs the parent node and byte that lead to node n.
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._token_at = np.array(
            [ranks.get(prefix or None, _NO_TOKEN) for prefix in prefixes]
        )
        self._valid_pairs: dict[int, bool] = {}

    @classmethod
    def read(cls, ranks_file: str | os.PathLike[str]) -> Vocabulary:
        """Load a vocabulary from a file with a base64 token and its rank on each line."""
        entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, entries)
            }
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokenized = pa.array(
            map(_pre_tokenize, texts.to_pylist()), pa.list_(pa.large_string())
        )
        pre_tokens, text_offsets = flatten_lists(pre_tokenized)
        data, offsets = flatten_bytes(pre_tokens)
        longest_ids = self._longest_tokens(data, offsets)
        table = self._tables(longest_ids, offsets)

        # A pre-token in the vocabulary encodes as one token, even if no merge order produces it.
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        lengths = np.diff(offsets)
        single_token_ends = positions[self.sizes[longest_ids[positions]] == lengths]
        table[single_token_ends] = longest_ids[single_token_ends]
        output_mask = np.zeros(len(data), bool)
        is_long = lengths > _VECTORIZED_STEPS
        for start, length in zip(starts[is_long], lengths[is_long]):
            partial_table = table[start : start + _VECTORIZED_STEPS].tolist()
            ids = self.extend(partial_table, data[start : start + length].tobytes())
            table[start : start + len(ids)], output_mask[start : start + len(ids)] = (
                ids,
                True,
            )
        is_active = ~is_long
        while is_active.any():
            starts = starts[is_active]
            positions = positions[is_active]
            output_mask[positions] = True
            positions = positions - self.sizes[table[positions]]
            is_active = positions >= starts
        return to_list_array(
            table[output_mask], lengths_to_offsets(output_mask)[offsets[text_offsets]]
        )

    def extend(self, table: list[int], pre_token: bytes) -> list[int]:
        """Complete a pre-token's prefix table in place and return its token ids."""
        for end in range(len(table) + 1, len(pre_token) + 1):
            max_length = self._longest_ending_in.get(
                pre_token[max(end - 2, 0) : end], 1
            )
            for start in range(max(end - max_length, 0), end):
                token_id = self.ranks.get(pre_token[start:end])
                prev_id = table[start - 1] if start else _NO_TOKEN
                if token_id is not None and self._is_valid(
                    prev_id * len(self.sizes) + token_id
                ):
                    table.append(token_id)
                    break
        if pre_token in self.ranks:
            return [self.ranks[pre_token]]
        ids, end = [], len(pre_token)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def edit(
        self, text: str, table: list[int] | None, start: int, end: int, replacement: str
    ) -> tuple[str, list[int], list[int]]:
        """Apply an edit and return the updated text, prefix table and token ids.

        A table entry is reused if the bytes from the start of its pre-token up to it are unchanged.
        """
        edited_text = text[:start] + replacement + text[end:]
        edit_start = len(text[:start].encode())
        edit_end = edit_start + len(replacement.encode())
        shift = edit_end - len(text[:end].encode())
        old_starts = (
            {offset for offset, _ in _pre_tokenize_with_offsets(text)}
            if table
            else set()
        )
        new_table, ids = [], []
        for offset, pre_token in _pre_tokenize_with_offsets(edited_text):
            entries = []
            if offset < edit_start and offset in old_starts:
                entries = table[offset : min(offset + len(pre_token), edit_start)]
                old_boundaries = (
                    i for i in range(1, len(entries)) if offset + i in old_starts
                )
                del entries[next(old_boundaries, len(entries)) :]
            elif offset >= edit_end and offset - shift in old_starts:
                entries = table[offset - shift : offset - shift + len(pre_token)]
            ids += self.extend(entries, pre_token)
            new_table += entries
        return edited_text, new_table, ids

    def _longest_at_end(self, data: bytes) -> int:
        suffixes = (data[start:] for start in range(len(data)))
        return next(
            (self.ranks[suffix] for suffix in suffixes if suffix in self.ranks),
            _NO_TOKEN,
        )

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest token ending at each byte using a vectorized trie traversal."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        longest_ids, nodes = np.zeros((2, len(data)), np.int64)
        positions = np.arange(len(data))
        while len(positions):
            nodes = self._steps.get_indexer(nodes * 256 + data[positions]) + 1
            token_ids = self._token_at[nodes]
            longest_ids[positions[token_ids != _NO_TOKEN]] = token_ids[
                token_ids != _NO_TOKEN
            ]
            is_active = (nodes > 0) & ~is_boundary[positions + 1]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return longest_ids

    def _tables(self, longest_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build concatenated prefix tables, trying the tokens ending at each byte longest first."""
        table = np.zeros(len(longest_ids), np.int32)
        lengths = np.diff(offsets)
        for step in range(_VECTORIZED_STEPS):
            positions = offsets[:-1][lengths > step] + step
            token_ids = longest_ids[positions]
            while len(positions):
                sizes = self.sizes[token_ids]
                prev_ids = np.where(
                    sizes > step, np.int64(_NO_TOKEN), table[positions - sizes]
                )
                codes, pair_keys = pd.factorize(prev_ids * len(self.sizes) + token_ids)
                is_valid = np.fromiter(map(self._is_valid, pair_keys.tolist()), bool)[
                    codes
                ]
                table[positions[is_valid]] = token_ids[is_valid]
                positions = positions[~is_valid]
                token_ids = self._shorter[token_ids[~is_valid]]
        return table

    def _is_valid(self, pair_key: int) -> bool:
        """Return whether the two tokens packed in ``pair_key`` re-encode to the same pair."""
        is_valid = self._valid_pairs.get(pair_key)
        if is_valid is None:
            if len(self._valid_pairs) >= _PAIR_CACHE_SIZE:
                self._valid_pairs.clear()
            ids = divmod(pair_key, len(self.sizes))
            tokens = [
                self.tokens[token_id] for token_id in ids if token_id != _NO_TOKEN
            ]
            is_valid = self._valid_pairs[pair_key] = (
                self._merged(b"".join(tokens)) == tokens
            )
        return is_valid

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply standard BPE: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            ranks = map(self.ranks.get, map(bytes.__add__, parts, parts[1:]))
            candidates = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
            if not candidates:
                return parts
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _pre_tokenize(text: str) -> list[str]:
    return [pre_token for pre_token, _ in _PRE_TOKENIZER.pre_tokenize_str(text)]


def _pre_tokenize_with_offsets(text: str) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and UTF-8 bytes of each pre-token."""
    offset = 0
    for pre_token in map(str.encode, _pre_tokenize(text)):
        yield offset, pre_token
        offset += len(pre_token)
