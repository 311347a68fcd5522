"""Packing tokenised documents into as few fixed-length training sequences as possible.

Spark tokenises and chunks the documents and counts the chunks of each length. That histogram has at
most ``capacity`` rows, and :mod:`rollbook.llm.bin_packing` plans all sequences from it. Spark then
numbers the chunks in length order and joins them to the plan. The whole corpus is therefore packed
as a single bin-packing problem, with no wasted space at partition boundaries.

A null or empty text produces one chunk containing only the end token. Duplicate rows and rows with
a null id are packed like any other. Ties in length are broken by ``doc_id``. Results have one row per
chunk, and other input columns are dropped. An empty corpus produces no chunks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    concat_ranges,
)
from rollbook.llm.bin_packing import BinGroup, plan_bins
from rollbook.llm.frames import with_row_index, sanitize_text, unpack_row
from rollbook.llm.vocabularies import Encoder, build_word_encoder
from rollbook.llm.workers import Columns, map_batches
from rollbook.operators.frames import literal_frame
from rollbook.runtime import materialize, materialize_as_parquet

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>"
_PLAN_SCHEMA = "length long, first long, items long, first_sequence long, each long, first_offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike[str],
    capacity: int,
    end_id: int,
) -> DataFrame:
    """Assign the chunks from :func:`chunk_documents` to sequences, shuffling token ids only once."""
    chunks = chunk_documents(documents, tokenizer_file, capacity, end_id)
    stored_chunks = materialize_as_parquet(
        chunks.withColumn("handle", F.monotonically_increasing_id()), "pieces"
    )
    assignments = assign_chunks_to_sequences(stored_chunks.drop("token_ids"), capacity)
    return assignments.join(stored_chunks.select("handle", "token_ids"), "handle").drop(
        "handle"
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike[str],
    capacity: int,
    end_id: int,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each chunk has an index (``piece``), a ``start`` and
    ``length`` within the document's tokens, its ``token_ids``, and their checksum as little-endian
    32-bit integers. Special-token strings in the input are encoded as ordinary text.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = documents.sparkSession.sparkContext.broadcast(
        _build_encoder(tokenizer_file)
    )

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_ids, doc_offsets = flatten_lists(encoder.value(batch["text"]))
        token_ids = np.insert(token_ids.to_numpy(), doc_offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(lengths_to_offsets(chunk_counts))
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        chunk_offsets = lengths_to_offsets(ends - starts)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ],
            "token_ids": to_list_array(token_ids, chunk_offsets),
        }

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return map_batches(texts, chunk_batch, _CHUNK_SCHEMA)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` in that sequence."""
    rows = materialize(chunks.select("length", F.struct("*").alias("row")))
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    # There are only a few bin groups per length, so the plan's size is bounded by the capacity.
    plan = literal_frame(
        rows.sparkSession,
        _generate_plan_rows(plan_bins(histogram, capacity)),
        _PLAN_SCHEMA,
    )

    indexed = with_row_index(
        rows, ["length", "row.doc_id", "row.piece", "row.ids_crc32"], "position"
    )
    relative_index = F.col("position") - F.col("first")
    assigned = indexed.join(F.broadcast(plan), "length").filter(
        (relative_index >= 0) & (relative_index < F.col("items"))
    )
    return unpack_row(
        assigned.withColumn("turn", relative_index),
        sequence_id=F.expr("first_sequence + turn div each"),
        offset=F.expr("first_offset + turn % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.token_ids").alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _generate_plan_rows(bin_groups: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield one plan row per bin group and chunk length, with its assigned range of chunk indices."""
    assignments, sequence_id = [], 0
    for group in bin_groups:
        offset = 0
        for length, chunks_per_bin in group.content:
            assignments.append(
                (
                    length,
                    group.bins * chunks_per_bin,
                    sequence_id,
                    chunks_per_bin,
                    offset,
                )
            )
            offset += length * chunks_per_bin
        sequence_id += group.bins
    first_index = 0
    for length, num_chunks, *placement in sorted(assignments):
        yield length, first_index, num_chunks, *placement
        first_index += num_chunks


def _build_encoder(tokenizer_file: str | os.PathLike[str]) -> Encoder:
    """Build an encoder from texts to token ids, encoding word by word when that gives the same ids."""
    tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    can_encode_by_word = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not can_encode_by_word:
        return partial(_encode, tokenizer)
    # A byte-level token string has one character per byte.
    token_lengths = [
        len(tokenizer.id_to_token(token_id) or "")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    return build_word_encoder(partial(_encode, tokenizer), np.array(token_lengths))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # Spark already runs one task per core, and encode_special_tokens does not survive pickling.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array(
        [encode([text])[0].ids for text in texts.to_pylist()], pa.list_(pa.int32())
    )
