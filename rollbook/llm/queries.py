"""Queries that run the corpus operators with production parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
for a subset of the documents, and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    bpe,
    jaccard,
    line_runs,
    neighbours,
    packing,
    passages,
    pii,
    quality,
    sharding,
    toxicity,
)
from rollbook.llm.frames import sanitize_text
from rollbook.llm.pii_examples import generate_examples
from rollbook.llm.pii_spans import BASE_KINDS
from rollbook.llm.vocabularies import vocabulary_path
from rollbook.sources import files
from rollbook.sources.parquet import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
NUM_SHARDS = 40

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, folder: files.Path, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_training_labels(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Read the labels, excluding the 25% of document ids in the holdout set."""
    return read_table(spark, folder, "labels").filter(~F.expr(_HOLDOUT_CONDITION))


def deduplicated_passages(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping first occurrences, and report removals."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(documents)


def toxicity_scores(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Score each document for toxicity and flag holdout rows for unbiased evaluation."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.ToxicityModel.fit(documents, read_training_labels(spark, folder))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        F.expr(_HOLDOUT_CONDITION).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity of 3-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard.jaccard_components(documents, shingle_words=3, similarity=0.9)


def token_round_trip(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Encode and decode each text; return its token count and digests of ids and decoded bytes."""
    ranks_path = vocabulary_path(RANKS_FILE)
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), ranks_path)
    return bpe.decode_documents(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), count=20
    )


def deduplicated_lines(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and report removals."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(documents)


def quality_verdicts(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of good documents per language."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(documents, labels)


def shard_manifest(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Return each document's shard, slot, record size and checksum."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + 16).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        "source",
    )
    return sharding.assign_shards(records, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def personal_data(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Return each document's base span counts and digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    documents = read_table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_pii(
        documents, pii.PiiModel.fit(generate_examples(documents))
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packing_manifest(spark: SparkSession, folder: files.Path) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_table(spark, folder, "documents")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE)
    chunks = packing.chunk_documents(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return packing.assign_chunks_to_sequences(chunks.drop("token_ids"), SEQUENCE_LENGTH)


QUERIES = (
    deduplicated_passages,
    deduplicated_lines,
    near_duplicate_classes,
    toxicity_scores,
    quality_verdicts,
    personal_data,
    token_round_trip,
    packing_manifest,
    shard_manifest,
    nearest_embeddings,
)
