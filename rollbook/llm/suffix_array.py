"""A distributed suffix array with longest common prefixes (LCP), using only Spark built-ins.

The input is a set of symbol sequences, one row per symbol:

- ``at``: a position, globally unique and consecutive within a sequence;
- ``symbol``: a non-negative integer;
- ``remaining``: the number of symbols from this position to the end of the sequence, inclusive.

No step collects all suffixes with a common prefix. Each window partition holds a single sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from rollbook.llm.frames import with_row_index
from rollbook.operators.frames import union_by_name
from rollbook.runtime import get_shuffle_partitions, materialize_as_parquet


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Return each suffix's position, sorted index (``slot``) and ``lcp`` with the previous slot.

    A suffix sorts before any longer suffix it is a prefix of. Ties are broken by position.
    """
    return _with_lcp(
        with_row_index(_rank_by_prefix_doubling(symbols_df), ["ranks", "at"], "slot"),
        symbols_df,
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], salt_by: str, least: int = 1
) -> DataFrame:
    """Replace the key columns with an order-preserving ``rank`` and add each key's ``occurrences``.

    Keys with fewer than ``least`` rows are dropped. Distinct keys are ranked by a range sort. To
    avoid join skew, rows are salted by a hash of ``salt_by`` and each rank is replicated per salt.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("piece", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    ranks_df = (
        salted_df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"), F.collect_set("piece").alias("piece"))
        .filter(F.col("occurrences") >= least)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("new_rank", F.monotonically_increasing_id())
        .withColumn("piece", F.explode("piece"))
    )
    joined_df = salted_df.join(ranks_df, [*keys, "piece"]).drop(*keys, "piece")
    return joined_df.withColumnRenamed("new_rank", "rank")


def _rank_by_prefix_doubling(symbols_df: DataFrame) -> DataFrame:
    """Compute each suffix's sort key: the ``ranks`` of its first 1, 2, 4, ... symbols.

    A suffix stays ``open``, and gains a rank each iteration, while its rank is tied and it has
    symbols left. Sequences with no open suffix leave the loop, so later iterations only process
    those with long repeats.
    """
    state_df = symbols_df.select(
        "at",
        "remaining",
        F.lag("symbol").over(_sequence_window().orderBy("at")).alias("preceding"),
        F.col("symbol").alias("rank"),
        F.array("symbol").alias("ranks"),
        (F.col("remaining") > 1).alias("open"),
    )
    finished_dfs, prefix_length = [], 1
    while True:
        window_cols = {
            "next_rank": F.lead("rank", prefix_length, -1).over(
                _sequence_window().orderBy("at")
            ),
            "active": F.max("open").over(_sequence_window()),
        }
        state_df = materialize_as_parquet(state_df.withColumns(window_cols), "doubling")
        finished_dfs.append(
            state_df.filter("NOT active").select(
                "at", "remaining", "preceding", "ranks"
            )
        )
        active_df = state_df.filter("active")
        if active_df.count() == 0:
            return union_by_name(finished_dfs)
        prefix_length *= 2
        state_df = with_ranks(active_df, ["rank", "next_rank"], "at").select(
            "at",
            "remaining",
            "preceding",
            "rank",
            F.expr("if(open, array_append(ranks, rank), ranks)").alias("ranks"),
            F.expr(f"open AND occurrences > 1 AND remaining > {prefix_length}").alias(
                "open"
            ),
        )


def _with_lcp(suffixes_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Compute the LCP of each suffix with its predecessor in sorted order.

    If both are preceded by the same symbol, the match continues the one at the previous position
    in the sequence and has the same end. Only the remaining, left-maximal matches are measured.
    Their ranks bound the length within a factor of two, and symbols are compared in that range.
    """
    predecessors_df = suffixes_df.select(
        (F.col("slot") + 1).alias("slot"), F.struct("*").alias("other")
    )
    equal_rank_count_sql = (
        "size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), same -> same))"
    )
    pairs_df = materialize_as_parquet(
        suffixes_df.join(predecessors_df, "slot", "left")
        .withColumn(
            "width", F.expr(f"if(other IS NULL, 1L, 1L << {equal_rank_count_sql})")
        )
        .select(
            "at",
            "remaining",
            "slot",
            F.col("other.at").alias("other_at"),
            F.expr("(preceding = other.preceding) IS NOT TRUE").alias("left_maximal"),
            F.expr("width div 2").alias("at_least"),
            F.least(F.col("width") - 1, "remaining", "other.remaining").alias(
                "at_most"
            ),
        ),
        "neighbours",
    )

    def build_symbol_lookup(join_key: str) -> DataFrame:
        return symbols_df.select(
            F.col("at").alias(join_key), F.col("symbol").alias(f"{join_key}_symbol")
        )

    mismatches_df = (
        pairs_df.filter("left_maximal AND at_least < at_most")
        .select(
            "at",
            "other_at",
            F.expr("explode(sequence(at_least, at_most - 1))").alias("step"),
        )
        .selectExpr("at", "step", "at + step AS here", "other_at + step AS there")
        .join(build_symbol_lookup("here"), "here")
        .join(build_symbol_lookup("there"), "there")
        .filter("here_symbol != there_symbol")
        .groupBy("at")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.when(
        F.col("left_maximal"), F.col("at") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(
        _sequence_window().orderBy("at")
    ) - F.col("at")
    return pairs_df.join(mismatches_df, "at", "left").select(
        "at", "slot", lcp.alias("lcp")
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(F.col("at") + F.col("remaining"))
