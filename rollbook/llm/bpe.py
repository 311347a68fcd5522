"""Byte-level BPE by prefix dynamic programming: encoding, decoding, appends and edits.

The *prefix table* (see :mod:`rollbook.llm.prefix_table`) stores the unique valid last token of each
byte prefix. No entry depends on later bytes, which makes appends exact and keeps the effect of an
edit local. Token ids match those of ``tiktoken`` without special tokens.

None of these operations shuffle. Null or empty text encodes to an empty array, and null or empty
id arrays decode to empty bytes. Running time is linear in the text length, even for a single very
long word. Duplicate rows are preserved.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_string_array, flatten_bytes, flatten_lists
from rollbook.llm.frames import sanitize_text, unpack_row
from rollbook.llm.prefix_table import Vocabulary
from rollbook.llm.vocabularies import build_word_encoder
from rollbook.llm.workers import make_batch_udf

RanksFile = str | os.PathLike[str]

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_documents(documents: DataFrame, ranks_file: RanksFile) -> DataFrame:
    """Add ``token_ids``. The ranks file has a base64 token and its rank on each line."""
    spark = documents.sparkSession
    vocabulary = Vocabulary.read(ranks_file)
    encoder_bc = spark.sparkContext.broadcast(
        build_word_encoder(vocabulary.encode_all, vocabulary.sizes)
    )

    def encode(texts: pa.Array) -> pa.Array:
        return encoder_bc.value(texts)

    return documents.withColumn(
        "token_ids", make_batch_udf(spark, encode, "array<int>")(sanitize_text())
    )


def decode_documents(encoded_df: DataFrame, ranks_file: RanksFile) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null or unknown ids become U+FFFD."""
    spark = encoded_df.sparkSession
    tokens = Vocabulary.read(ranks_file).tokens
    token_lookup_bc = spark.sparkContext.broadcast(
        (
            pa.array(list(tokens)),
            pa.array([*tokens.values(), _REPLACEMENT_BYTES], pa.large_binary()),
        )
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        vocab_ids, token_bytes = token_lookup_bc.value
        ids, id_offsets = flatten_lists(id_lists)
        indices = pc.index_in(ids, value_set=vocab_ids.cast(ids.type)).fill_null(
            len(vocab_ids)
        )
        data, byte_offsets = flatten_bytes(token_bytes.take(indices))
        decoded = to_string_array(data, byte_offsets[id_offsets]).view(
            pa.large_binary()
        )
        return pa.StructArray.from_arrays([id_lists, decoded], ["token_ids", "decoded"])

    # Passing the ids through lets Spark chain this UDF with an upstream encoder in one worker.
    decode_udf = make_batch_udf(
        spark, decode, "struct<token_ids: array<int>, decoded: binary>"
    )
    decoded_df = encoded_df.withColumn("token_ids", decode_udf("token_ids"))
    return decoded_df.withColumns(
        {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    )


def with_prefix_table(documents: DataFrame, ranks_file: RanksFile) -> DataFrame:
    """Add ``token_ids`` and the prefix table ``last_tokens`` to support incremental edits."""
    return _apply_edit(
        documents, ranks_file, F.lit(""), F.array(), F.lit(0), F.lit(0), F.col("text")
    )


def append_text(
    encoded_df: DataFrame, ranks_file: RanksFile, suffix: Column
) -> DataFrame:
    """Extend ``text``, ``last_tokens`` and ``token_ids``, processing only the appended bytes."""
    end = F.length(sanitize_text())
    return replace_text(encoded_df, ranks_file, end, end, suffix)


def replace_text(
    encoded_df: DataFrame,
    ranks_file: RanksFile,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the code points in ``[start, end)`` and re-encode only the affected region.

    Offsets are clamped to the text. A null ``start`` defaults to 0, and a null ``end`` to ``start``.
    """
    return _apply_edit(
        encoded_df,
        ranks_file,
        F.col("text"),
        F.col("last_tokens"),
        start,
        end,
        replacement,
    )


def _apply_edit(
    df: DataFrame,
    ranks_file: RanksFile,
    text: Column,
    prefix_table: Column,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    spark = df.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(Vocabulary.read(ranks_file))

    def edit(*columns: pa.Array) -> list[tuple]:
        return [
            vocabulary_bc.value.edit(*row)
            for row in zip(*(column.to_pylist() for column in columns))
        ]

    return_type = "struct<text: string, last_tokens: array<int>, token_ids: array<int>>"
    start = F.greatest(start, F.lit(0))
    edited = make_batch_udf(spark, edit, return_type)(
        sanitize_text(text),
        prefix_table.cast("array<int>"),
        start,
        F.greatest(start, end),
        sanitize_text(replacement),
    )
    updates = {
        name: F.col("edited")[name] for name in ("text", "last_tokens", "token_ids")
    }
    return unpack_row(
        df.select(F.struct("*").alias("row"), edited.alias("edited")), **updates
    )
