"""Test byte-level BPE against tiktoken, using synthetic and real vocabularies."""

import base64
import hashlib
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import bpe, queries
from rollbook.llm.prefix_table import Vocabulary
from rollbook.llm.vocabularies import (
    SPLIT_PATTERN,
    encode_by_word,
    vocabulary_path,
    build_word_encoder,
)
from rollbook.llm.workers import MemoizedFunction
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    with_clashing_columns,
)
from tests.support import data_folder, rows

TEXT_FRAGMENTS = [*"ab 'sl1.\n\té日  \x1c\x85՘", "'ll", "  ", " the"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_file():
    return vocabulary_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    return Vocabulary.read(ranks_file)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary.ranks).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS | st.text(), max_size=4))
def test_word_encoder_matches_tiktoken(vocabulary, expected, texts):
    actual = build_word_encoder(vocabulary.encode_all, vocabulary.sizes)(
        pa.array(texts, pa.string())
    )
    assert actual.to_pylist() == [expected(text) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(values) for size in (2, 3, 4, 5) for values in product(b"ab", repeat=size)
    ]
    tokens = [
        *(bytes([value]) for value in range(256)),
        *rng.sample(multibyte_tokens, 25),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(200)]
    actual = Vocabulary(ranks).encode_all(pa.array(texts)).to_pylist()
    assert actual == make_tiktoken_encoder(ranks).encode_ordinary_batch(texts)


@settings(max_examples=400, deadline=None)
@given(
    text=TEXTS, start=st.integers(0, 40), length=st.integers(0, 5), replacement=TEXTS
)
def test_incremental_edit_matches_full_encoding(
    vocabulary, expected, text, start, length, replacement
):
    _, prefix_table, _ = vocabulary.edit("", [], 0, 0, text)
    edited_text = text[:start] + replacement + text[start + length :]
    actual = vocabulary.edit(text, prefix_table, start, start + length, replacement)
    assert actual == vocabulary.edit("", [], 0, 0, edited_text)
    assert actual[2] == expected(edited_text)


def test_edit_reprocesses_only_nearby_bytes(ranks_file):
    vocabulary = Vocabulary.read(ranks_file)
    text, prefix_table, _ = vocabulary.edit(
        "", [], 0, 0, "several ordinary words " * 500
    )
    checked_pairs, is_valid = [], vocabulary._is_valid
    vocabulary._is_valid = lambda pair: checked_pairs.append(pair) or is_valid(pair)
    vocabulary.edit(text, prefix_table, 5000, 5002, "xy")
    assert 0 < len(checked_pairs) < 60


def test_full_cache_does_not_change_results(vocabulary, expected):
    cached_encode = MemoizedFunction(vocabulary.encode_all, max_bytes=400)
    for start in range(0, 60, 4):
        texts = [f"w{i} and w{i // 2}" for i in range(start, start + 5)]
        assert encode_by_word(pa.array(texts), cached_encode).to_pylist() == list(
            map(expected, texts)
        )


def test_edge_case_documents_round_trip(spark, ranks_file, expected):
    texts = [*EDGE_CASE_TEXTS, "it's  <|endoftext|> 12", "twice", "twice"]
    ids = [*range(len(texts) - 3), None, 99, 99]
    encoded_df = bpe.encode_documents(
        with_clashing_columns(make_corpus(spark, texts, ids)), ranks_file
    )
    actual = bpe.decode_documents(encoded_df, ranks_file).collect()
    assert len(actual) == len(texts)
    assert_clashing_columns_survive(actual)
    for row in actual:
        assert row.token_ids == expected(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.encode_documents(make_corpus(spark, []), ranks_file).collect() == []


def test_unknown_and_null_ids_decode_to_replacement_character(
    spark, ranks_file, vocabulary
):
    records = [([vocabulary.ranks[b"a"], None, 10**6],), (None,)]
    decoded_df = bpe.decode_documents(
        literal_frame(spark, records, "token_ids array<int>"), ranks_file
    )
    assert rows(decoded_df.select("decoded")) == [("a\ufffd\ufffd".encode(),), (b"",)]


def test_append_and_replace_update_text_and_token_ids(spark, ranks_file, expected):
    prefix_df = bpe.with_prefix_table(
        make_corpus(spark, ["we token", None, "ção  "]), ranks_file
    )
    appended_df = bpe.append_text(prefix_df, ranks_file, F.lit("ise"))
    edited_df = bpe.replace_text(
        appended_df, ranks_file, F.lit(0), F.lit(2), F.lit("they'll")
    )
    texts = ["they'll tokenise", "they'lle", "they'llo  ise"]
    actual = rows(edited_df.orderBy("doc_id").select("text", "token_ids"))
    assert actual == [(text, expected(text)) for text in texts]


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.read(tmp_path / "ranks")


def test_round_trip_report_matches_tiktoken(spark, expected):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    folder = data_folder("sf0.001")
    expected_rows = []
    documents_df = queries.read_table(spark, folder, "documents")
    for doc_id, text in rows(documents_df.select("doc_id", "text")):
        ids = expected(text)
        expected_rows.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        )
    assert sorted(rows(queries.token_round_trip(spark, folder))) == sorted(
        expected_rows
    )
