"""Tests for deduplication, joins, ordering and numeric helpers."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rollbook.functions.measures import Bands, distinct_estimate, round_half_even
from rollbook.operators.dedup import (
    drop_marked,
    find_upserts,
    keep_first,
    keep_first_low_shuffle,
    summarize_duplicate_keys,
)
from rollbook.operators.frames import literal_frame
from rollbook.operators.joins import (
    flag_matches,
    find_hot_keys,
    join_null_safe,
    lookup_join,
    bloom_semi_join,
    with_group_aggregates,
)
from rollbook.operators.ordering import (
    first_and_last,
    running_total,
    top_per_group,
    with_position,
)
from rollbook.plans.cleaned import clean_attendance
from rollbook.runtime import materialize
from rollbook.school.tables import ATTENDANCE
from rollbook.sources.parquet import rebalance_by_key
from tests.support import (
    assert_same_rows,
    physical_plan,
    make_raw_school,
    rows,
    count_shuffled_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 90,000 fact rows (a third with key 0) and a lookup table missing keys >= 900."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    fact_df = spark.range(90_000, numPartitions=4).withColumn("key", key)
    return fact_df, spark.range(900).selectExpr("id AS key", "id * 2 AS twice")


def get_partition_sizes(df):
    return [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]


def test_keep_first_returns_entire_earliest_row_per_key(spark):
    records = [
        ("a", 7, "late"),
        ("a", 2, None),
        (None, 5, "x"),
        (None, 3, "y"),
        ("A", 9, "z"),
    ]
    df = literal_frame(spark, records, "key string, position int, cell string")
    expected = [("a", 2, None), (None, 3, "y"), ("A", 9, "z")]
    assert_same_rows(keep_first(df.repartition(3), ["key"], "position"), expected)


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    plan = physical_plan(keep_first(skewed[0], ["key"], "id"))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_keep_first_low_shuffle_handles_hot_null_and_rare_duplicate_keys(spark):
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN id + 1 WHEN id > 20 THEN id END"
    df = spark.range(9000, numPartitions=4).selectExpr("id", f"string({key}) AS key")
    deduped_df = keep_first_low_shuffle(df, ["key"], "id", keys_per_task=2000)
    assert_same_rows(deduped_df, keep_first(df, ["key"], "id"))


def test_clean_attendance_deduplicates_with_minimal_shuffle(spark):
    records = [{"presenca_id": str(n % 2000), "aula_id": str(n)} for n in range(2020)]
    cleaned_df = clean_attendance(spark, make_raw_school(spark, {ATTENDANCE: records}))
    assert sorted(int(row[1]) for row in rows(cleaned_df)) == list(range(2000))
    assert count_shuffled_rows(cleaned_df) < 200


def test_drop_marked_ignores_case_spacing_and_punctuation(spark):
    notes = ["Cadastro duplicado?", "CADASTRO  DUPLICADO", "", None, "duplicado"]
    df = literal_frame(spark, zip(notes), "note string")
    assert_same_rows(
        drop_marked(df, "note", "Cadastro duplicado?"), list(zip(notes[2:]))
    )


def test_summarize_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    records = zip([1, 5, 2, 3, 9, 4], "aabbbc", "xxxXxy", strict=True)
    df = literal_frame(spark, records, "position int, key string, cell string")
    assert_same_rows(
        summarize_duplicate_keys(df, "key", "position"),
        [("a", 2, 1, 5, 1), ("b", 3, 2, 9, 2)],
    )


def test_find_upserts_returns_only_new_keys_and_earlier_rows(spark):
    schema = "key string, position int"
    existing_df = literal_frame(spark, [("a", 5), ("b", 5), ("c", 5)], schema)
    incoming_df = literal_frame(spark, [("a", 4), ("b", 5), ("c", 6), ("d", 7)], schema)
    upserts_df = find_upserts(incoming_df, existing_df, "key", "position")
    assert sorted(rows(upserts_df)) == [("a", 4, (5,)), ("d", 7, None)]


def test_flag_matches_does_not_duplicate_rows(spark):
    df = literal_frame(spark, [("a",), ("b",), ("",)], "key string")
    lookup_df = literal_frame(spark, [("a",), ("a",), ("",), ("z",)], "key string")
    expected = [("a", True), ("b", False), ("", True)]
    assert_same_rows(flag_matches(df, lookup_df, ["key"], "found"), expected)


def test_join_null_safe_matches_null_keys(spark):
    left_df = literal_frame(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = literal_frame(spark, [(None, 3)], "key string, y int")
    assert rows(join_null_safe(left_df, right_df, ["key"])) == [(None, 1, 3)]


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    key = F.nullif("id", F.lit(0))
    df = spark.range(1_000_000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 1_000_000, 50).select(key.cast("int").alias("key"))
    filtered_df = bloom_semi_join(df, lookup_df, ["key"])
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == df.columns
    assert set(ids) >= set(range(0, 1_000_000, 50))
    assert len(ids) == len(set(ids)) < 20_100


def test_group_aggregates_are_added_to_every_row_without_partition_skew(
    skewed, as_on_a_cluster
):
    skewed_df = skewed[0].withColumn("team", F.when(F.col("id") < 10, "few"))
    joined_df = with_group_aggregates(
        skewed_df, ["team"], "id", F.max("id").alias("top")
    )
    expected = [("few", 9, 10), (None, 89_999, 89_990)]
    assert_same_rows(joined_df.groupBy("team", "top").count(), expected)
    assert max(get_partition_sizes(joined_df)) < 90_000 / 2


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert list(find_hot_keys(skewed[0], "key")) == [0]
    assert find_hot_keys(skewed[0].limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_reduces_skew_and_matches_regular_join(
    skewed, as_on_a_cluster, how
):
    fact_df, lookup_df = skewed
    joined_df = lookup_join(fact_df, lookup_df, "key", ["id"], how)
    expected_df = fact_df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(joined_df).isEmpty()
    )
    assert max(get_partition_sizes(joined_df)) < 90_000 / 4


def test_lookup_join_broadcasts_small_lookup_table(skewed):
    plan = physical_plan(lookup_join(*skewed, "key", ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rebalance_by_key_splits_skewed_partition(skewed, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    rebalanced_df = materialize(rebalance_by_key(skewed[0], "key"))
    assert max(get_partition_sizes(rebalanced_df)) < 90_000 / 4


def test_running_total_accumulates_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(2)
    group_sizes = {"big": 3000, None: 300, "one": 1}
    weights = {
        group: [rng.randint(0, 9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, index, weight, cumsum - weight, sum(group_weights))
        for group, group_weights in weights.items()
        for index, (weight, cumsum) in enumerate(
            zip(group_weights, accumulate(group_weights), strict=True)
        )
    ]
    records = rng.sample([row[:3] for row in expected], len(expected))
    df = literal_frame(spark, records, "team string, index int, weight int")
    assert_same_rows(running_total(df, ["team"], ["index"], F.col("weight")), expected)


def test_positions_are_consecutive_without_single_partition_shuffle(
    spark, as_on_a_cluster
):
    numbered_df = with_position(spark.range(0, 15_000, 3).repartition(5), ["id"])
    assert sorted(rows(numbered_df)) == [(3 * n, n) for n in range(5000)]
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_first_and_last_sorts_null_dates_last_and_skips_null_values(spark):
    records = [
        ("a", None, "r1", 40.0),
        ("a", 2, "r2", 70.0),
        ("a", 1, "r4", 60.0),
        ("a", 1, "r3", 50.0),
        ("a", 0, "r0", None),
        ("b", 1, "r5", None),
    ]
    df = literal_frame(spark, records, "who string, day int, id string, score double")
    assert rows(first_and_last(df, ["who"], "score", ["day", "id"])) == [
        ("a", 4, 50.0, 40.0)
    ]


def test_top_per_group(spark):
    df = spark.range(10).withColumn("odd", F.col("id") % 2)
    expected = [(9, 1, 1), (7, 1, 2), (8, 0, 1), (6, 0, 2)]
    assert_same_rows(top_per_group(df, ["odd"], [F.desc("id")], 2), expected)


def test_bands_include_upper_bound(spark):
    bands = Bands((0, 8, 10), ("low", "high"))
    df = literal_frame(spark, zip([0.0, 8.0, 8.01, 10.0, 11.0, None]), "x double")
    actual = rows(df.select(bands.label(F.col("x")), bands.order(F.col("x"))))
    unmatched = (None, None)
    assert actual == [
        unmatched,
        ("low", 1),
        ("high", 2),
        ("high", 2),
        unmatched,
        unmatched,
    ]
    with pytest.raises(ValueError, match="rising edges"):
        Bands((1, 0), ("backwards",))


def test_round_half_even_rounds_ties_to_even(spark):
    df = literal_frame(spark, zip([31.25, 31.75, -0.25, None]), "x double")
    assert rows(df.select(round_half_even(F.col("x"), 1))) == list(
        zip([31.2, 31.8, -0.2, None])
    )


@pytest.mark.parametrize("distinct", [0, 1, 40, 5_000, 300_000])
def test_distinct_estimate_is_within_tolerance_and_ignores_order_and_duplicates(
    spark, distinct
):
    df = spark.range(distinct, numPartitions=1)
    variants = [df, df.sortWithinPartitions(F.desc("id")), df.union(df).repartition(7)]
    estimates = {
        variant_df.agg(distinct_estimate("id")).first()[0] for variant_df in variants
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(distinct, rel=0.02)
