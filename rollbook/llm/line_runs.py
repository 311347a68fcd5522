"""Line-level deduplication of repeated runs, using only built-in Spark functions.

Each line is mapped to an id, and each document to sequences of ids. A unique line ends a sequence,
since no repeated run can cross it. In the suffix array of those sequences, the occurrences of a run
form an interval whose longest common prefixes (LCPs) are all at least that run's length. For each
long or frequent run, the first occurrence is kept and the rest are marked as duplicates.
Overlapping duplicates are merged into maximal runs, which are removed.

Lines are split on ``\\n`` and matched exactly, using a 96-bit fingerprint. A blank line has no
characters. Duplicates within a document are also removed. Null or empty texts are unchanged. Rows
with the same id and text count as one document, not as duplicates of each other. Texts are shuffled
once, for the join with their runs; all other steps shuffle only a few numbers per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.frames import KEY, pack_row, evaluate_once, sanitize_text, unpack_row
from rollbook.llm.suffix_array import build_suffix_array, with_ranks
from rollbook.operators.joins import with_group_aggregates
from rollbook.operators.ordering import running_total
from rollbook.runtime import materialize_as_parquet, workspace


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 1,
    min_chars: int = 40,
    min_documents: int = 3,
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts at an earlier position in the corpus.

    A run must have at least ``min_lines`` lines, and either have ``min_chars`` characters (excluding
    padding) or be non-blank and occur in ``min_documents`` documents. This removes boilerplate of any
    length, while blank lines and short, infrequent lines are only removed as part of a longer run.
    Adds ``removed_lines``, and ``removed_runs`` as zero-based line ranges with an exclusive ``end``.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    rows = pack_row(documents)
    with workspace(documents.sparkSession) as persist_result:
        lines = materialize_as_parquet(
            _find_repeated_lines(rows, min_lines, min_chars), "repeated-lines"
        )
        suffixes = build_suffix_array(lines.select("at", "symbol", "remaining"))
        duplicate_runs = persist_result(
            _merged(_find_duplicate_runs(suffixes, lines, min_documents)),
            "repeated-runs",
        )

    rows_with_runs = rows.join(duplicate_runs, KEY, "left")
    runs = F.col("runs")
    return unpack_row(
        rows_with_runs,
        text=F.coalesce(
            F.when(runs.isNotNull(), _remove_runs(sanitize_text("row.text"), runs)),
            "row.text",
        ),
        removed_lines=F.coalesce("removed", F.lit(0)),
        removed_runs=F.coalesce(runs, F.array()),
    )


def _find_repeated_lines(rows: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, as input for the suffix array.

    For runs starting at each line, ``long_runs`` lists the lengths that are removed whenever they
    repeat, and ``nonblank_runs`` the lengths that are removed if they occur in enough documents.
    """
    split_lines = F.split(sanitize_text("row.text"), "\n")
    lines = rows.select(*KEY, F.posexplode(split_lines).alias("line", "text"))
    fingerprints = lines.select(
        *KEY,
        "line",
        F.length(F.btrim("text", F.lit(" \t\r"))).alias("chars"),
        F.xxhash64("text").alias("hash"),
        F.crc32("text").alias("checksum"),
    )
    ranked = with_ranks(fingerprints, ["hash", "checksum"], "id", least=2)
    repeated = ranked.drop("occurrences").repartition(*KEY).distinct()

    # Gaps and islands: line number minus row number is constant across consecutive lines.
    island_id = F.col("line") - F.row_number().over(
        Window.partitionBy(*KEY).orderBy("line")
    )
    island_window = Window.partitionBy(*KEY, "gap")
    line_window = island_window.orderBy("line")
    chars_before = F.sum("chars").over(line_window) - F.col("chars")
    remaining_lines = F.max("line").over(island_window) - F.col("line") + 1
    remaining_chars = F.sum("chars").over(island_window) - F.col("chars_before")

    def min_run_length(required_chars: int) -> Column:
        """Return the shortest run length from this line that meets both size thresholds, or null."""
        char_window = island_window.orderBy("chars_before").rangeBetween(
            Window.unboundedPreceding, required_chars - 1
        )
        required_lines = F.greatest(
            F.max("line").over(char_window) - F.col("line") + 1, F.lit(min_lines)
        )
        return F.when(
            (remaining_lines >= min_lines) & (remaining_chars >= required_chars),
            required_lines,
        )

    def candidate_lengths(min_length_col: str) -> Column:
        """List run lengths from the minimum up, deferring to the next line runs that qualify without this one."""
        max_length = F.greatest(
            min_length_col,
            F.coalesce(F.lead(min_length_col).over(line_window), "remaining"),
        )
        return F.when(
            F.isnotnull(min_length_col), F.sequence(min_length_col, max_length)
        ).otherwise(F.array())

    return (
        repeated.withColumn("gap", island_id)
        .withColumn("chars_before", chars_before)
        .select(
            *KEY,
            "gap",
            "line",
            F.col("rank").alias("symbol"),
            remaining_lines.alias("remaining"),
            min_run_length(min_chars).alias("long"),
            min_run_length(1).alias("nonblank"),
        )
        .withColumns(
            {
                "long_runs": candidate_lengths("long"),
                "nonblank_runs": candidate_lengths("nonblank"),
            }
        )
        .drop("gap", "long", "nonblank")
        .sortWithinPartitions(*KEY, "line")
        .withColumn("at", F.monotonically_increasing_id())
    )


def _find_duplicate_runs(
    suffixes: DataFrame, lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return every occurrence of a long or frequent run except the first in its LCP interval.

    There are at most four runs per line. Among runs of the same length, a new interval starts
    wherever the LCP with the previous suffix is shorter than that length.
    """
    runs = materialize_as_parquet(
        suffixes.join(lines.filter("size(nonblank_runs) > 0"), "at")
        .withColumn("length", F.explode(F.array_union("long_runs", "nonblank_runs")))
        .select(
            "slot",
            "lcp",
            F.struct(*KEY, "line").alias("place"),
            "length",
            F.array_contains("long_runs", F.col("length")).alias("is_long"),
        ),
        "runs",
    )
    starts_interval = F.expr("int(lcp < length)")
    intervals = running_total(runs, [], ["length", "slot"], starts_interval).select(
        "place",
        "length",
        "is_long",
        (F.col("before") + starts_interval).alias("interval"),
    )
    # Long runs are removed regardless of document frequency, so only count it for short runs.
    document_key = F.when(~F.col("is_long"), F.col("place").dropFields("line"))
    aggregates = F.min("place").alias("earliest"), F.count_distinct(document_key).alias(
        "holders"
    )
    return (
        with_group_aggregates(
            materialize_as_parquet(intervals, "intervals"),
            ["interval"],
            "place",
            *aggregates,
        )
        .filter("place > earliest")
        .filter(F.col("is_long") | (F.col("holders") >= min_documents))
        .select("place.*", F.expr("place.line + length").alias("end"))
    )


def _merged(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicates into maximal ``runs``."""
    line_window = Window.partitionBy(*KEY).orderBy("line")
    previous_max_end = F.max("end").over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("apart", F.col("line") > previous_max_end)
        .withColumn("run", F.count_if("apart").over(line_window))
        .groupBy(*KEY, "run")
        .agg(F.min("line").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"),
            F.sum(F.col("end") - F.col("start")).alias("removed"),
        )
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    """Remove the lines covered by ``runs`` and rejoin the remaining lines."""

    def get_retained_segments(lines: Column) -> Column:
        # Inside a lambda, slice() would copy all the lines for every segment.
        def slice_lines(start: Column, end: Column) -> Column:
            return F.transform(
                F.array_remove(F.sequence(start, end), end), lambda i: lines[i]
            )

        starts = F.array_prepend(runs["end"], 0)
        ends = F.array_append(runs["start"], F.size(lines))
        return F.zip_with(starts, ends, slice_lines)

    return F.array_join(
        F.flatten(evaluate_once(F.split(text, "\n"), get_retained_segments)), "\n"
    )
