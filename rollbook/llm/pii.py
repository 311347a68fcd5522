"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict base patterns match plain emails, IPv4 addresses, card numbers and international phone
numbers, and those spans are always kept. Looser patterns also generate overlapping candidates,
which boosted trees score on format and context features. Candidates are filtered by per-kind
thresholds calibrated on a holdout set, and overlaps are resolved by highest probability.

Detection does not shuffle. A null or empty text has no spans and is unchanged by redaction.
Duplicate rows produce duplicate results. Probability ties are broken by longest span, then earliest
start. Without training examples, only base spans are detected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import run_start_mask
from rollbook.llm.boosting import BoostedTrees
from rollbook.llm.frames import sanitize_text
from rollbook.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    extract_span_features,
)
from rollbook.llm.workers import Columns, make_batch_udf, map_batches
from rollbook.operators.sampling import bounded_sample
from rollbook.runtime import materialize_as_parquet

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_CANDIDATE_SCHEMA = "lot long, kind string, label boolean, features array<float>"
_HOLDOUT_MODULUS = 3
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class PiiModel:
    """A candidate span classifier with a minimum redaction probability for each PII kind."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.98,
        max_training_rows: int = 50_000,
    ) -> PiiModel:
        """Train on texts whose ``spans`` (kind, start, end) are fully labelled.

        A candidate is positive if it exactly matches a labelled span. At most ``max_training_rows``
        candidates are used. Candidates from a third of the texts are held out to calibrate the
        probabilities and select the lowest threshold per kind that meets ``min_precision``.
        """
        texts = examples.select(
            sanitize_text().alias("text"), "spans", F.xxhash64("text").alias("lot")
        )
        candidates = materialize_as_parquet(
            map_batches(texts, _extract_labelled_candidates, _CANDIDATE_SCHEMA),
            "pii-candidates",
        )
        keys = ["lot", "features"]
        sample = (
            bounded_sample(candidates, max_training_rows, keys).orderBy(*keys).toArrow()
        )
        is_holdout = sample["lot"].to_numpy() % _HOLDOUT_MODULUS == 0
        if is_holdout.all():
            return cls(None, {})

        features = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
        )
        labels = sample["label"].to_numpy()
        kinds = sample["kind"].to_numpy()
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        trees = trees.calibrated(features[is_holdout], labels[is_holdout])
        probs = trees.probabilities(features)
        holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
        thresholds = {
            kind: _select_threshold(probs[mask], labels[mask], min_precision)
            for kind, mask in holdout_masks.items()
        }
        return cls(trees, thresholds)

    def spans(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return PII spans sorted by start and kind; ``base`` flags base pattern matches."""

        def find_spans(texts: pa.Array) -> list[list[tuple]]:
            return self._find(texts)

        return make_batch_udf(spark, find_spans, SPANS_TYPE)(sanitize_text(text))

    def redacted(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Replace each span with a tag such as ``[EMAIL]``; overlapping spans share one tag."""

        def redact(texts: pa.Array) -> list[str | None]:
            texts_with_spans = zip(texts, self._find(texts))
            return [
                _replace_spans_with_tags(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]

        return F.coalesce(
            make_batch_udf(spark, redact, "string")(sanitize_text(text)), text
        )

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        texts_by_index = dict(
            zip(matched_indices, texts.take(matched_indices).to_pylist())
        )
        accepted = {i: [] for i in texts_by_index}
        for i, span, prob in self._accepted(texts_by_index) if self.trees else ():
            accepted[i].append((prob, span))
        spans_per_text = [[]] * len(texts)
        for i, text in texts_by_index.items():
            spans_per_text[i] = _resolve_overlaps(
                len(text), list(find_base_spans(text)), accepted[i]
            )
        return spans_per_text

    def _accepted(
        self, texts_by_index: dict[int, str]
    ) -> Iterator[tuple[int, Span, float]]:
        """Score candidates from all texts in batches and yield those that meet their threshold."""
        candidates = (
            (i, span)
            for i, text in texts_by_index.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            features = np.array(
                [extract_span_features(texts_by_index[i], span) for i, span in batch],
                np.float32,
            )
            for (i, span), prob in zip(batch, self.trees.probabilities(features)):
                if prob >= self.thresholds[span.kind]:
                    yield i, span, prob


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each document."""
    return documents.withColumn("spans", model.spans(documents.sparkSession))


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in the ``text`` column with tags."""
    return documents.withColumn("text", model.redacted(documents.sparkSession))


def _extract_labelled_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
    rows = []
    for example in batch.to_pylist():
        text = example["text"]
        labelled_spans = {
            Span(*map(span.get, Span._fields))
            for span in example["spans"] or ()
            if span
        }
        for span in find_candidate_spans(text):
            features = np.array(extract_span_features(text, span), np.float32)
            rows.append((example["lot"], span.kind, span in labelled_spans, features))
    if rows:
        yield dict(zip(("lot", "kind", "label", "features"), map(list, zip(*rows))))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold above 0.5 that meets the holdout precision target, or ``inf``."""
    order = np.argsort(-probs)[: np.count_nonzero(probs >= 0.5)]
    sorted_probs = np.append(probs[order], 0.5)
    precisions = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    valid_indices = np.flatnonzero(
        (precisions >= min_precision) & run_start_mask(sorted_probs)[1:]
    )
    if len(valid_indices) == 0:
        return np.inf
    return float(np.nextafter(sorted_probs[valid_indices[-1] + 1], 1))


def _resolve_overlaps(
    text_length: int, base_spans: list[Span], candidates: list[tuple[float, Span]]
) -> list[tuple]:
    """Return all base spans plus non-overlapping candidates, selected greedily by probability.

    Candidates fully covered by base spans are omitted.
    """
    base_mask, selected_mask = np.zeros((2, text_length), bool)
    for span in base_spans:
        base_mask[span.start : span.end] = True
    spans = [(*span, True) for span in base_spans]
    for _, span in sorted(
        candidates, key=lambda x: (-x[0], x[1].start - x[1].end, x[1].start)
    ):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            if not base_mask[span.start : span.end].all():
                spans.append((*span, False))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _replace_spans_with_tags(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
