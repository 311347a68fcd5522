"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Labelled documents are split in two by text hash. The *design* split estimates the mean and standard
deviation of each signal over each stratum's good documents. These define the candidate cutoffs: the
mean plus a margin in standard deviations, shared by all rules. The *holdout* split tests each
candidate. If it rejects ``k`` of ``n`` good documents, the exact binomial tail
``P(Bin(n, risk) <= k)`` is the p-value for the null hypothesis that its false rejection rate exceeds
``risk``. Candidates are nested, so testing them from loosest to strictest needs no multiple-testing
correction, and a Bonferroni correction is applied across strata. With the stated confidence, all
certified candidates in all strata therefore meet the risk bound simultaneously, and each stratum
uses the one with the fewest misclassified examples. The guarantee covers good documents that pass
the base rules.

Only built-in Spark functions are used, and texts are never shuffled.

A null or empty text has no words and fails the base rules. Null is treated as a separate stratum.
If there are too few labels to certify a candidate, only the base rules apply. Null labels and labels
without a matching document are ignored. Duplicate texts count as one observation, which is good if
any of its labels is good. A signal equal to its cutoff passes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import evaluate_once, sanitize_text
from rollbook.operators.frames import column
from rollbook.operators.joins import lookup_join
from rollbook.runtime import materialize_as_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACE = r"\x20\x09-\x0D"
# Candidate cutoff margins, in standard deviations above the mean.
_MARGINS = (16.0, 12.0, 10.0, 8.0, 7.0, 6.0, 5.0, 4.5, 4.0, 3.5, 3.0, 2.5, 2.0)
_DESIGN_SPLIT_MODULUS = 4


class Rule(NamedTuple):
    """A quality signal (higher is worse), as SQL over the counts from :func:`measure_quality`.

    ``least_spread`` is a floor on the standard deviation, for signals that barely vary across good
    documents, such as the symbol ratio.
    """

    name: str
    signal: str
    least_spread: float


RULES = (
    Rule("symbols", "n_symbols / word_chars", 0.005),
    Rule("capitals", "n_capitals / word_chars", 0.02),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.05),
    Rule("repeated_passages", "n_repeat_words / n_words", 0.03),
    Rule("repeated_words", "1 - n_distinct_words / n_words", 0.03),
    Rule("long_words", "word_chars / n_words", 0.25),
    Rule("short_words", "n_words / word_chars", 0.01),
)


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute quality metrics, calibrate cutoffs and flag the documents to keep.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good).
    """
    metrics = materialize_as_parquet(
        measure_quality(documents, stratum_col), "quality-measures"
    )
    return apply_cutoffs(
        metrics,
        materialize_as_parquet(calibrate(metrics, labels, risk, confidence), "cutoffs"),
    )


def measure_quality(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return only the id, stratum, text hash, counts and ``base_failed`` flag of each document.

    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = documents.select(
        "doc_id",
        column(stratum_col).cast("string").alias("stratum"),
        sanitize_text().alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": F.array_remove(F.split(text, f"[{_SPACE}]"), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
            ),
        }
    ).withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("hashes")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return tokenized.select(
        "doc_id",
        "stratum",
        F.xxhash64(text).alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", F.expr(base_failed_sql))


def calibrate(
    metrics: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Return each certified stratum's ``cutoffs`` (in ``RULES`` order) and test statistics."""
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie strictly between 0 and 1")
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").cast("int") == 1).alias("good")
    )
    examples = materialize_as_parquet(
        metrics.filter(~F.col("base_failed"))
        .join(doc_labels.dropna(), "doc_id")
        .groupBy("stratum", "text_hash", _compute_signals().alias("signals"))
        .agg(F.max("good").alias("good"))
        .withColumn("key", _stratum_key())
        .withColumn("held_out", F.pmod("text_hash", F.lit(_DESIGN_SPLIT_MODULUS)) != 0),
        "quality-examples",
    )
    candidate_cutoffs = materialize_as_parquet(
        _build_candidate_cutoffs(examples.filter("good AND NOT held_out")), "ladders"
    )

    is_rejected = F.size(_failed_rules(F.col("signals"), F.col("cutoffs"))) > 0
    is_good_holdout = F.col("good") & F.col("held_out")
    p_value = binomial_cdf(F.col("holdout_rejected"), F.col("holdout_good"), risk)
    candidate_stats = (
        lookup_join(examples, candidate_cutoffs, "key", ["text_hash"])
        .select("stratum", "signals", "good", "held_out", F.inline("ladder"))
        .groupBy("stratum", "margin", "cutoffs")
        .agg(
            F.count_if(is_good_holdout).alias("holdout_good"),
            F.count_if(is_good_holdout & is_rejected).alias("holdout_rejected"),
            F.count_if(F.col("good") == is_rejected).alias("mistakes"),
        )
        .withColumn("p_value", p_value)
    )
    certified = candidate_stats.filter(
        F.col("p_value") <= (1 - confidence) / max(candidate_cutoffs.count(), 1)
    )
    best = F.min_by(
        F.struct(*candidate_stats.columns), F.struct("mistakes", -F.col("margin"))
    )
    return certified.groupBy("stratum").agg(best.alias("best")).select("best.*")


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each document's base counts, ``base_failed``, ``kept`` and ``failed_rules`` names."""
    evaluated = lookup_join(
        metrics.withColumn("key", _stratum_key()),
        cutoffs.select(_stratum_key().alias("key"), "cutoffs"),
        "key",
        ["doc_id", "text_hash"],
        how="left",
    ).withColumn("failed_rules", _failed_rules(_compute_signals(), F.col("cutoffs")))
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        "failed_rules",
    )


def binomial_cdf(successes: Column, trials: Column, prob: float) -> Column:
    """Compute the exact ``P(X <= successes)``, summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k + 1) / k) + math.log(prob / (1 - prob))
        total = F.greatest(acc["total"], term) + F.log1p(
            F.exp(-F.abs(acc["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * math.log1p(-prob)
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    initial = F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return F.aggregate(counts, initial, add_term, lambda acc: F.exp(acc["total"]))


def _build_candidate_cutoffs(design_split: DataFrame) -> DataFrame:
    """Build each stratum's candidate cutoffs, rounded to be independent of summation order."""

    def compute_cutoff(rule_index: int, margin: float) -> Column:
        signal = F.col("signals")[rule_index]
        stddev = F.greatest(F.stddev_pop(signal), F.lit(RULES[rule_index].least_spread))
        return F.round(F.avg(signal) + margin * stddev, 6)

    def build_candidate(margin: float) -> Column:
        cutoffs = F.array(*(compute_cutoff(i, margin) for i in range(len(RULES))))
        return F.struct(F.lit(margin).alias("margin"), cutoffs.alias("cutoffs"))

    return design_split.groupBy("key").agg(
        F.array(*map(build_candidate, _MARGINS)).alias("ladder")
    )


def _compute_signals() -> Column:
    return F.when(
        F.col("n_words") > 0, F.array(*(F.expr(rule.signal) for rule in RULES))
    )


def _stratum_key() -> Column:
    return F.to_json(F.array("stratum"))


def _failed_rules(signals: Column, cutoffs: Column) -> Column:
    failures = (
        F.when(signals[i] > cutoffs[i], rule.name) for i, rule in enumerate(RULES)
    )
    return F.array_compact(F.array(*failures))


def _window_at(items: Column, start: Column) -> list[Column]:
    # Inside a lambda, slice() would copy the whole array for every window.
    return [F.get(items, start + offset) for offset in range(REPEAT_WINDOW)]


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashing rules out duplicates in most texts; for the rest, n-grams are sorted and compared.
    """
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(*_window_at(hashes, start))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window_at(words, start)).alias("content"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["content"] == prev_ngram["content"]) | (
                ngram["content"] == next_ngram["content"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    exact_count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(ngram_hashes)) == num_ngrams
    return F.when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)
