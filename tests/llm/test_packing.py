"""Test bin packing against exhaustive search, and packed pieces against tokenizer output."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import packing, queries
from rollbook.llm.bin_packing import best_fit_decreasing, fix_dominant_bins, plan_bins
from rollbook.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder

EOS_TOKEN_ID = 2


def optimal_bin_count(items, capacity):
    @cache
    def search(remaining, free_space):
        if not remaining:
            return len(free_space)
        choices = [(*free_space, capacity - remaining[0])]
        for i, available in enumerate(free_space):
            if available >= remaining[0]:
                choices.append(
                    (*free_space[:i], available - remaining[0], *free_space[i + 1 :])
                )
        return min(search(remaining[1:], tuple(sorted(choice))) for choice in choices)

    return search(tuple(sorted(items, reverse=True)), ())


def expand_bins(batches):
    contents = (batch.content for batch in batches for _ in range(batch.bins))
    return [list(Counter(dict(content)).elements()) for content in contents]


def make_token_encoder(filename):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@given(items=st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = fix_dominant_bins(Counter(items), 30)
    assert len(expand_bins(fixed)) + optimal_bin_count(
        remaining.elements(), 30
    ) == optimal_bin_count(items, 30)


@given(items=st.lists(st.integers(1, 20), max_size=80))
def test_batched_best_fit_matches_sequential_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(items), 20)))
    ) == sorted(loads)
    planned_bins = expand_bins(plan_bins(Counter(items), 20))
    assert sorted(item for bin_items in planned_bins for item in bin_items) == sorted(
        items
    )
    assert all(sum(bin_items) <= 20 for bin_items in planned_bins)


def test_fixes_dominant_bins_with_up_to_three_items():
    fixed, remaining = fix_dominant_bins(Counter([99, 70, 30, 40, 33, 26]), 100)
    assert (expand_bins(fixed), remaining) == ([[99], [70, 30], [40, 33, 26]], {})


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(0)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert sum(len(batch.content) for batch in plan_bins(histogram, 1024)) < 20_000


@pytest.mark.parametrize("tokenizer", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>  b\n c",
        *(generate_text(rng, size) for size in range(40)),
    ]
    ids = [*range(len(texts)), None, 9]
    texts += ["no id", texts[9]]
    documents_df = with_clashing_columns(make_corpus(spark, texts, ids))
    packed_df = packing.pack_documents(
        documents_df, vocabulary_path(tokenizer), 32, EOS_TOKEN_ID
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, tokens in zip(ids, map(make_token_encoder(tokenizer), texts)):
        for piece, end in enumerate(
            range((len(tokens) - 1) % 32 + 1, len(tokens) + 1, 32)
        ):
            start = max(end - 32, 0)
            expected[doc_id, piece, start, tuple(tokens[start:end])] += 1
    assert (
        Counter((p.doc_id, p.piece, p.start, tuple(p.token_ids)) for p in pieces)
        == expected
    )
    sequences = dict(row[:2] for row in packing.assemble_sequences(packed_df).collect())
    assert len(sequences) == assert_contiguous(pieces, 32)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id][piece.offset :][: piece.length]
            == piece.token_ids
        )


def test_handles_empty_corpus(spark):
    tokenizer_path = vocabulary_path(queries.TOKENIZER_FILE)
    assert (
        packing.pack_documents(
            make_corpus(spark, []), tokenizer_path, 32, EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_manifest_matches_tokenizer_and_packs_efficiently(spark):
    folder = data_folder("sf0.001")
    encode = make_token_encoder(queries.TOKENIZER_FILE)
    documents = queries.read_table(spark, folder, "documents").collect()
    token_ids = {row.doc_id: np.array(encode(row.text), "<u4") for row in documents}
    pieces = queries.packing_manifest(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_contiguous(pieces, 1024) <= 1.02 * total_tokens / 1024 + 1
