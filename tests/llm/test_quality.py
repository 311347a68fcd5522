"""Tests for quality counts against pure Python and the false rejection bound on held-out data."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import quality, queries
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder, physical_plan, rows

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_counts_match_reference(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "#😀\t", "\r\n", " "]
    texts = [
        "".join(rng.choices(fragments, [9, 6, 2, 1, 1, 1], k=size))
        for size in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        generate_text(rng, 60_000) + " y" * 20,
        "twice",
        "twice",
    ]
    documents = with_clashing_columns(make_corpus(spark, texts)).withColumn(
        "lang", F.lit(None)
    )
    metrics_df = quality.measure_quality(documents)
    actual = rows(
        metrics_df.orderBy("doc_id").select(*quality.COUNT_COLUMNS, "base_failed")
    )
    assert actual == [reference_quality_counts(text or "") for text in texts]
    assert not re.search("Python|Arrow|Pandas", physical_plan(metrics_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (20, 20), (900, 20_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in rows(
        literal_frame(spark, cases, "k long, n long").select("*", cdf)
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_rejects_low_quality_within_false_rejection_bound_per_stratum(spark):
    rng = Random(1)

    def generate_document(symbol_rate):
        words = generate_words(rng, 60)
        return " ".join(word + "#" * (rng.random() < symbol_rate) for word in words)

    # Symbols are normal in code but signal low quality elsewhere. One stratum has very few labels.
    baseline_rates = {"prose": 0.03, "code": 0.4, None: 0.03, "rare": 0.03}
    records = []
    labels = [(10**6, 1), (None, 1), (1, None)]
    held_out = {}
    for lang, rate in baseline_rates.items():
        for i in range(1000):
            doc_id, is_good = len(records), i % 5 > 0
            records.append(
                (doc_id, generate_document(rate if is_good else rate + 0.5), lang)
            )
            if i < (10 if lang == "rare" else 500):
                labels += [(doc_id, int(is_good))] * 2
            else:
                held_out[doc_id] = lang, is_good
    documents = literal_frame(
        spark, [*records, records[0], (None, None, None)], DOCUMENTS
    )
    actual = quality.filter_by_quality(
        documents, literal_frame(spark, labels, LABELS)
    ).collect()

    assert len(actual) == len(records) + 2
    assert [row.kept for row in actual if row.doc_id is None] == [False]
    rejected = Counter(
        held_out[r.doc_id] for r in actual if r.doc_id in held_out and not r.kept
    )
    for lang in ("prose", "code", None):
        assert rejected[lang, True] <= 0.05 * 400 and rejected[lang, False] >= 95
    assert rejected["rare", True] == rejected["rare", False] == 0


def test_calibration_counts_duplicate_texts_once(spark):
    texts = [generate_text(Random(i % 12), 50) for i in range(600)]
    metrics_df = quality.measure_quality(
        make_corpus(spark, texts).withColumn("lang", F.lit("en"))
    )
    labels_df = metrics_df.select("doc_id", F.lit(1).alias("quality"))
    assert quality.calibrate(metrics_df, labels_df).isEmpty()


def test_empty_inputs_return_no_rows(spark):
    empty_dfs = (literal_frame(spark, [], schema) for schema in (DOCUMENTS, LABELS))
    assert quality.filter_by_quality(*empty_dfs).collect() == []


def test_filter_accuracy_on_sample_corpus(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    labelled = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in labelled if row.base_failed)
    passed = {
        label: [row.kept for row in labelled if row.quality == label]
        for label in (0, 1)
    }
    assert sum(passed[1]) > 0.95 * len(passed[1]) and sum(passed[0]) < 0.4 * len(
        passed[0]
    )
