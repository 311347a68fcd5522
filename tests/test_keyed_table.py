"""Test KeyedTable upserts against a reference dictionary that receives the same changes."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.operators.frames import literal_frame
from rollbook.runtime import checkpoint_folder
from rollbook.sources import files
from rollbook.sources.keyed_table import BATCH_COLUMN, KeyedTable
from tests.support import assert_same_rows, rows, count_shuffled_rows

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "table", SCHEMA, ["key"])


def make_frame(spark, **amounts):
    return literal_frame(spark, amounts.items(), SCHEMA)


def read_sorted_rows(table):
    return sorted(rows(table.read().drop(BATCH_COLUMN)))


def test_new_table_is_empty(table):
    assert read_sorted_rows(table) == rows(table.last_changes()) == []
    assert table.last_batch() == -1


def test_batches_are_compacted_into_fewer_directories(spark, table):
    rng, expected = random.Random(7), {}
    for batch_id in [*range(10), 12, 15, 16, 63, 64]:
        changes = {
            key: batch_id for key in rng.sample([None, "", *"abcdefghijklmnopqrst"], 3)
        }
        table.upsert(literal_frame(spark, changes.items(), SCHEMA), batch_id)
        expected |= changes
        assert_same_rows(
            table.read(),
            [(key, last_batch, last_batch) for key, last_batch in expected.items()],
        )
        assert_same_rows(table.last_changes().drop(BATCH_COLUMN), list(changes.items()))
    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert active_dirs == {"batches-00000000-00000063", "batches-00000064-00000064"}
    superseded_dirs = {Path(path).name for path in table.superseded_folders()}
    assert len(superseded_dirs) == 13 and superseded_dirs.isdisjoint(active_dirs)


def test_add_is_idempotent_for_replayed_batch(spark, table):
    table.add(make_frame(spark, a=1, b=2), 0)
    for _ in range(2):
        table.add(make_frame(spark, a=10, c=5).union(make_frame(spark, a=100)), 1)
    assert read_sorted_rows(table) == [("a", 111), ("b", 2), ("c", 5)]


def test_add_does_not_leak_checkpoints(spark, table):
    existing_checkpoints = set(files.list_names(spark, checkpoint_folder(spark)))
    table.add(make_frame(spark, a=1), 0)
    assert (
        set(files.list_names(spark, checkpoint_folder(spark))) <= existing_checkpoints
    )


def test_read_after_small_batch_does_not_shuffle_base_data(
    spark, table, as_on_a_cluster
):
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "1L AS amount"), 0)
    table.upsert(make_frame(spark, **{"7": 2, "new": 3}), 1)
    snapshot_df = table.read()
    assert sum(row.amount for row in snapshot_df.collect()) == 50_004
    assert 0 < count_shuffled_rows(snapshot_df) < 20


def test_out_of_order_batch_raises(spark, table):
    table.upsert(make_frame(spark, a=1), 3)
    with pytest.raises(ValueError, match="out of order"):
        table.upsert(make_frame(spark, b=1), 2)


def test_failed_write_preserves_previous_state(spark, table):
    table.upsert(make_frame(spark, a=1), 0)
    failing_df = (
        make_frame(spark, a=2)
        .repartition(1)
        .withColumn("amount", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert read_sorted_rows(table) == [("a", 1)]
    table.upsert(make_frame(spark, a=2), 1)
    assert read_sorted_rows(table) == [("a", 2)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, table):
    table.upsert(make_frame(spark, a=1), 0)
    table.upsert(make_frame(spark, a=2, half_written=2), 1)
    (table.folder / "batches-00000001-00000001" / "_SUCCESS").unlink()
    assert read_sorted_rows(table) == [("a", 1)]
    table.upsert(make_frame(spark, a=2), 1)
    assert read_sorted_rows(table) == [("a", 2)]
