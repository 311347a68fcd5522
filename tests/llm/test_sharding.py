"""Tests that shards are balanced, have contiguous slots and preserve the source distribution."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.sharding import assign_shards, write_shards
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    with_clashing_columns,
)
from tests.support import data_folder, rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def records():
    sources = Random(0).choices(
        ["web", "books", "", None, "code"], [50, 25, 10, 10, 5], k=500
    )
    regular = [
        (doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)
    ]
    return [
        *regular,
        regular[0],
        regular[0],
        *((None, text, "rare") for text in EDGE_CASE_TEXTS),
    ]


def test_rows_are_ordered_by_fractional_rank(spark, records, as_on_a_cluster):
    shuffle_key = F.xxhash64(F.lit(0), "doc_id")
    documents = literal_frame(spark, records, SCHEMA).withColumn("lot", shuffle_key)
    actual = (
        assign_shards(with_clashing_columns(documents), 7)
        .orderBy("shard", "slot")
        .collect()
    )
    assert_clashing_columns_survive(actual)
    assert Counter(row[:3] for row in actual) == Counter(records)

    totals = Counter(row.source for row in actual)
    seen = Counter()
    fractional_ranks = []
    for row in actual:
        fractional_ranks.append((seen[row.source] + 0.5) / totals[row.source])
        seen[row.source] += 1
    assert fractional_ranks == sorted(fractional_ranks)
    for source in totals:
        shuffle_keys = [row.lot for row in actual if row.source == source]
        assert shuffle_keys == sorted(shuffle_keys)

    for shard in range(7):
        shard_rows = [row for row in actual if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(len(shard_rows) - len(actual) / 7) < 1
        source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / 7) < 2
            for source, total in totals.items()
        )


def test_assignments_depend_on_seed_but_not_partitioning(spark, records):
    def get_assignments(num_partitions, seed):
        documents = literal_frame(spark, records, SCHEMA).repartition(num_partitions)
        return Counter(rows(assign_shards(documents, 4, seed=seed)))

    assert (
        get_assignments(1, seed=1)
        == get_assignments(5, seed=1)
        != get_assignments(5, seed=2)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, records, count):
    sharded_df = assign_shards(literal_frame(spark, records[:count], SCHEMA), 5)
    assert sorted(rows(sharded_df.select("shard", "slot"))) == [
        (i, 0) for i in range(count)
    ]


def test_written_shards_contain_all_rows_in_slot_order(spark, records, tmp_path):
    write_shards(literal_frame(spark, records, SCHEMA), tmp_path / "shards", 3)
    written = []
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row
            for path in part_files
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row.pop("slot") for row in shard_rows] == list(range(len(shard_rows)))
        written += [tuple(row.values()) for row in shard_rows]
    assert Counter(written) == Counter(records)


def test_manifest_has_forty_balanced_shards(spark):
    manifest = queries.shard_manifest(spark, data_folder("sf0.001")).collect()
    sizes = Counter(row.shard for row in manifest)
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.law, row.grown_shard) for row in manifest} == {("rows", None)}
