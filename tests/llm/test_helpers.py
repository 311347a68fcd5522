"""Test the helpers shared by all corpus operators."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import workers
from rollbook.llm.arrays import split_words
from rollbook.llm.frames import pack_row, with_row_index, sanitize_text, unpack_row
from rollbook.llm.suffix_array import with_ranks
from tests.support import assert_same_rows, rows


@given(
    texts=st.lists(
        st.text("ab é😀\t\n\v\f\r\x1c\x85", max_size=12), min_size=1, max_size=6
    )
)
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    strings = words.strings.to_pylist()
    bounds = words.bounds
    actual = [strings[start:end] for start, end in zip(bounds, bounds[1:])]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert len(set(words.fingerprints())) == len(set(strings))


def test_split_batch_limits_slice_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(workers, "_SLICE_BYTES", 100)
    batch = pa.record_batch({"text": ["x" * size for size in (0, 500, *range(40))]})
    slices = list(workers._slices(batch))
    assert all(
        batch_slice.nbytes <= 100 or len(batch_slice) == 1 for batch_slice in slices
    )
    assert pa.concat_batches(slices) == batch


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xff").cast("string").alias("text"))
    assert rows(invalid_df.select(sanitize_text())) == [("a\N{REPLACEMENT CHARACTER}",)]


def test_pack_and_unpack_row_handle_arbitrary_column_names(spark):
    documents_df = spark.sql(
        "SELECT 1 AS doc_id, 't' AS text, 2 AS id, 3 AS `a.b`, 4 AS Shard"
    )
    restored_df = unpack_row(pack_row(documents_df), shard=F.lit(9))
    assert restored_df.first().asDict() == {
        "doc_id": 1,
        "text": "t",
        "id": 2,
        "a.b": 3,
        "shard": 9,
    }


def test_ranking_spreads_skewed_key_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    for ranked_df in (
        with_row_index(skewed_df, ["key", "id"], "rank"),
        with_ranks(skewed_df, ["key"], "id"),
    ):
        ranked_pdf = ranked_df.select(
            "id", "rank", F.spark_partition_id().alias("task")
        ).toPandas()
        assert ranked_pdf.task.value_counts().max() < 8000 / 3
        sorted_pdf = ranked_pdf.assign(
            key=ranked_pdf.id * (ranked_pdf.id % 2)
        ).sort_values(["key", "id"])
        assert len(ranked_pdf) == 8000 and sorted_pdf["rank"].is_monotonic_increasing


def test_ranks_are_stable_after_shuffle_output_loss(spark, as_on_a_cluster):
    keys_df = spark.range(5000).selectExpr("id", "pmod(hash(id), 700) AS key")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for ranked_df in (
        with_row_index(keys_df, ["key", "id"], "rank"),
        with_ranks(keys_df, ["key"], "id"),
    ):
        original_rows = rows(ranked_df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(ranked_df, original_rows)
