"""Passage-level deduplication using a sparse suffix array over words.

In each window of ``min_words`` words, the minimiser is the n-gram of ``head_words`` words (a *head*)
with the smallest hash. It depends only on the content, so identical windows select the same head.
Only suffixes that start at a minimiser are kept: about one in eighteen.

The array is sorted in two steps. Suffixes are bucketed by head, and those with a unique head are
dropped. The rest are joined to their context words, and each bucket is sorted. Comparing adjacent
suffixes gives the match length to the right, and doing the same on the reversed text gives it to the
left. A window is a duplicate if an earlier suffix matches far enough in both directions.

Very frequent heads are salted across several buckets. Each such bucket's first occurrences are then
compared across buckets by fingerprint, so the result equals that of comparing all windows globally.

Words are split on ASCII whitespace and matched exactly, by hash. Duplicates within a document are
also removed. Null, empty and short texts are unchanged. Rows with the same id and text count as one
document, not as duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    concat_ranges,
    split_words,
    window_hashes,
)
from rollbook.llm.frames import KEY, pack_row, sanitize_text, unpack_row
from rollbook.llm.workers import Columns, make_batch_udf, map_batches
from rollbook.operators.joins import lookup_join, bloom_semi_join
from rollbook.runtime import materialize_as_parquet, workspace

# A suffix is the minimiser of the windows that start from min_left to max_left words before it.
_SUFFIX_SCHEMA = (
    "id long, version long, head long, position int, min_left int, max_left int"
)
_SPAN_SCHEMA = "id long, version long, start int, end int, head long, fingerprint long"
_REMOVAL_RESULT_TYPE = (
    "struct<text: string, words: long, spans: array<struct<start: int, end: int>>>"
)
_SUFFIXES_PER_BLOCK = 2**15


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    head_words: int = 16,
    bucket_size: int = 512,
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that also starts earlier.

    Adds ``removed_words``, and ``removed_spans`` as code point ranges in the original text with an
    exclusive ``end``. ``head_words`` and ``bucket_size`` affect performance but never the result.
    """
    if not 1 <= head_words <= min_words or bucket_size < 1:
        raise ValueError(
            "a head must have from 1 to min_words words, and a bucket cannot be empty"
        )
    rows = pack_row(documents)
    texts = rows.select(*KEY, sanitize_text("row.text").alias("text"))
    with workspace(documents.sparkSession) as persist_result:
        spans = materialize_as_parquet(
            _find_matching_spans(texts, min_words, head_words, bucket_size), "stretches"
        )
        span_list = F.collect_list(F.struct("start", "end")).alias("cuts")
        duplicate_spans = persist_result(
            _find_duplicate_spans(spans).groupBy(*KEY).agg(span_list), "cuts"
        )

    remove_spans_udf = make_batch_udf(
        documents.sparkSession, _remove_spans, _REMOVAL_RESULT_TYPE
    )
    affected_text = sanitize_text(F.when(F.isnotnull("cuts"), F.col("row.text")))
    return unpack_row(
        rows.join(duplicate_spans, KEY, "left").withColumn(
            "cut", remove_spans_udf(affected_text, "cuts")
        ),
        text=F.coalesce("cut.text", "row.text"),
        removed_words=F.col("cut.words"),
        removed_spans=F.col("cut.spans"),
    )


def _find_matching_spans(
    texts: DataFrame, min_words: int, head_words: int, bucket_size: int
) -> DataFrame:
    """Sample suffixes, attach context to those with a repeated head, and match them per bucket."""
    window_params = {"min_words": min_words, "reach": min_words - head_words}
    suffixes = materialize_as_parquet(
        map_batches(texts, partial(_sample_suffixes, **window_params), _SUFFIX_SCHEMA),
        "suffixes",
    )
    heads = suffixes.groupBy("head").count().filter("count > 1")
    heads = heads.select("head", F.ceil(F.col("count") / bucket_size).alias("buckets"))
    candidates = materialize_as_parquet(
        lookup_join(
            suffixes, materialize_as_parquet(heads, "heads"), "head", ["id", "position"]
        )
        .repartition(*KEY)
        .distinct()
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct(*suffixes.columns, "buckets")).alias("suffixes")),
        "repeated-heads",
    )
    candidate_texts = (
        bloom_semi_join(texts, candidates, ["id"])
        .dropDuplicates(KEY)
        .join(candidates, KEY)
    )
    context_schema = f"{_SUFFIX_SCHEMA}, buckets long, context binary"
    with_context = map_batches(
        candidate_texts, partial(_attach_context_words, **window_params), context_schema
    )
    buckets = (
        with_context.withColumn("bucket", F.pmod(F.hash("id", "position"), "buckets"))
        .repartition("head", "bucket")
        .groupBy("head", "bucket")
        .agg(F.collect_list(F.struct(*with_context.columns)).alias("suffixes"))
    )
    return map_batches(buckets, partial(_match_suffixes, **window_params), _SPAN_SCHEMA)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return within-bucket duplicates, plus all but the first occurrence of each unresolved window."""
    unresolved = spans.filter("fingerprint IS NOT NULL")
    position_cols = [*KEY, "start"]
    first_occurrences = unresolved.groupBy("head", "fingerprint").agg(
        F.min(F.struct(*position_cols)).alias("place")
    )
    cross_bucket_duplicates = unresolved.join(
        first_occurrences.select("place.*"), position_cols, "anti"
    )
    return spans.filter("fingerprint IS NULL").unionByName(cross_bucket_duplicates)


def _sample_suffixes(
    batch: pa.RecordBatch, min_words: int, reach: int
) -> Iterator[Columns]:
    """Yield the suffixes that start at a window's minimiser, breaking ties by the leftmost head."""
    words = split_words(batch["text"])
    head_hashes = window_hashes(words.fingerprints(), min_words - reach)
    # Store the position in each hash's low 32 bits, so the sliding minimum also gives the argmin.
    position_mask = np.uint64(2**32 - 1)
    minima = head_hashes & ~position_mask | np.arange(len(head_hashes), dtype=np.uint64)
    width = 1
    while step := min(width, reach + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    minimiser_positions = (minima[window_starts] & position_mask).astype(np.int64)
    is_first = run_start_mask(minimiser_positions)
    suffix_starts = minimiser_positions[is_first]
    doc_indices = words.bounds.searchsorted(suffix_starts, side="right") - 1
    yield {
        **{name: batch[name].take(doc_indices) for name in KEY},
        "head": head_hashes[suffix_starts].view(np.int64),
        "position": suffix_starts - words.bounds[doc_indices],
        "min_left": suffix_starts - window_starts[np.roll(is_first, -1)],
        "max_left": suffix_starts - window_starts[is_first],
    }


def _attach_context_words(
    batch: pa.RecordBatch, min_words: int, reach: int
) -> Iterator[Columns]:
    """Attach 32-bit hashes of the surrounding words to each suffix, zeroed outside its windows."""
    words = split_words(batch["text"])
    word_hashes = words.fingerprints().astype(np.uint32)
    suffixes, offsets = flatten_lists(batch["suffixes"])
    doc_starts = words.bounds[parent_indices(offsets)]
    relative_positions = np.arange(-reach, min_words)
    context_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(word_hashes, (reach, min_words)), len(relative_positions)
    )

    # Process in blocks to bound memory: a text that repeats one word has a suffix at every word.
    for start in range(0, len(suffixes), _SUFFIXES_PER_BLOCK):
        block = slice(start, start + _SUFFIXES_PER_BLOCK)
        columns = {
            name: suffixes[block].field(name).to_numpy() for name in suffixes.type.names
        }
        context = context_windows[doc_starts[block] + columns["position"]]
        context[relative_positions < -columns["max_left"][:, None]] = 0
        context[relative_positions >= min_words - columns["min_left"][:, None]] = 0
        yield {**columns, "context": [row.tobytes() for row in context]}


def _match_suffixes(
    batch: pa.RecordBatch, min_words: int, reach: int
) -> Iterator[Columns]:
    """Yield duplicate spans, plus fingerprinted windows that still need a cross-bucket comparison."""
    suffixes = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
    suffixes = suffixes.sort_by([(name, "ascending") for name in (*KEY, "position")])
    positions, min_left, max_left, bucket_counts = (
        suffixes[name].to_numpy()
        for name in ("position", "min_left", "max_left", "buckets")
    )
    context = np.frombuffer(b"".join(suffixes["context"].to_pylist()), np.uint32)
    context = context.reshape(len(suffixes), reach + min_words)
    right_context = _SortedRows(context[:, reach:])
    left_context = _SortedRows(context[:, reach::-1])

    def build_spans(rows: np.ndarray, start, end, fingerprints) -> Columns:
        key_columns = {name: suffixes[name].take(rows) for name in (*KEY, "head")}
        suffix_starts = positions[rows]
        return {
            **key_columns,
            "start": suffix_starts + start,
            "end": suffix_starts + end,
            "fingerprint": fingerprints,
        }

    is_duplicate = np.zeros((len(suffixes), reach + 1), bool)
    for left in range(reach + 1):
        rows = np.flatnonzero((min_left <= left) & (left <= max_left))
        left_ids = left_context.interval(left + 1)
        right_ids = right_context.interval(min_words - left)
        window_ids = left_ids * len(suffixes) + right_ids
        first_occurrences = rows[np.unique(window_ids[rows], return_index=True)[1]]
        is_duplicate[rows, left] = True
        is_duplicate[first_occurrences, left] = False
        if len(unresolved := first_occurrences[bucket_counts[first_occurrences] > 1]):
            window_words = context[unresolved, reach - left : reach - left + min_words]
            fingerprints = window_hashes(window_words, min_words).ravel().view(np.int64)
            yield build_spans(unresolved, -left, min_words - left, fingerprints)

    # All windows of a suffix contain its head, so its duplicate windows merge into one span.
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    min_offsets = is_duplicate[rows].argmax(axis=1)
    max_offsets = reach - is_duplicate[rows, ::-1].argmax(axis=1)
    yield build_spans(rows, -max_offsets, min_words - min_offsets, pa.nulls(len(rows)))


class _SortedRows:
    """Sort order of a matrix's rows, with the longest common prefix (LCP) length of adjacent rows."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
        is_equal = rows[order[1:]] == rows[order[:-1]]
        self._common = np.append(
            0, np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        )
        self._slot = np.argsort(order)

    def interval(self, length: int) -> np.ndarray:
        """Return each row's LCP interval id, shared by rows with the same first ``length`` words."""
        return np.cumsum(self._common < length)[self._slot]


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> list[tuple]:
    """Remove the word spans in ``cuts``, returning (text, removed word count, removed spans) per row."""
    words = split_words(texts)
    word_spans, span_offsets = flatten_lists(cuts)
    doc_starts = words.bounds[parent_indices(span_offsets)]
    start_counts, end_counts = (
        np.bincount(
            doc_starts + word_spans.field(name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0

    text_bytes, text_offsets = flatten_bytes(texts)
    results = [(None, 0, [])] * len(texts)
    for i in np.flatnonzero(np.diff(span_offsets)):
        doc_slice = slice(words.bounds[i], words.bounds[i + 1])
        boundaries = np.flatnonzero(
            np.diff(is_removed[doc_slice], prepend=False, append=False)
        )
        byte_offsets = np.column_stack(
            [
                words.starts[doc_slice][boundaries[::2]],
                words.ends[doc_slice][boundaries[1::2] - 1],
            ]
        )
        byte_offsets = [text_offsets[i], *byte_offsets.ravel(), text_offsets[i + 1]]
        segments = [
            text_bytes[start:end].tobytes().decode()
            for start, end in pairwise(byte_offsets)
        ]
        char_spans = np.cumsum([len(segment) for segment in segments[:-1]]).reshape(
            -1, 2
        )
        results[i] = (
            "".join(segments[::2]),
            int(is_removed[doc_slice].sum()),
            list(map(tuple, char_spans.tolist())),
        )
    return results
