"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the directory containing the corpus tables. Every stage except the last
preserves its input columns and updates ``n_chars`` where the text changed.

Null and empty texts pass through every stage and are packed as a single end-of-document token. The
third stage deduplicates identical texts that contain at least one word. Null ids sort last. Extra
columns pass through regardless of their names, and an empty corpus produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import jaccard, line_runs, packing, pii, queries, toxicity
from rollbook.llm.frames import unpack_row
from rollbook.llm.pii_examples import generate_examples
from rollbook.llm.vocabularies import vocabulary_path
from rollbook.runtime import materialize_as_parquet


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    model = toxicity.ToxicityModel.fit(
        docs, queries.read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    deduped_df = line_runs.remove_repeated_lines(_pack_row(docs))
    return _unpack_row(
        deduped_df.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the earliest."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    model = pii.PiiModel.fit(generate_examples(docs))
    return _unpack_row(pii.redact_pii(_pack_row(docs), model))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents: one row per chunk, with its token ids, sequence and offset."""
    tokenizer_path = vocabulary_path(queries.TOKENIZER_FILE)
    return packing.pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_LENGTH, queries.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns so operators cannot overwrite them."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select(
        "doc_id", "text", F.xxhash64("text").alias("original"), row_struct.alias("row")
    )


def _unpack_row(edited_df: DataFrame) -> DataFrame:
    """Restore the columns nested by :func:`_pack_row`, with updated ``text`` and ``n_chars``."""
    updates = {"text": F.col("text")}
    row_schema = edited_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = F.xxhash64("text") == F.col("original")
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    return unpack_row(edited_df, **updates)
