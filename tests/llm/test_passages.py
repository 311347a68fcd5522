"""Tests for sparse suffix array passage deduplication against a brute-force reference."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from rollbook.llm import queries
from rollbook.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    generate_words,
    mutate_words,
    with_clashing_columns,
)
from tests.support import data_folder, rows


def reference_deduplicate_passages(texts, min_words):
    """Remove previously seen n-grams, returning (text, removed word count, spans) per text."""
    seen, results = set(), []
    for text in texts:
        words, removed = list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")), set()
        for start in range(len(words) - min_words + 1):
            ngram = tuple(word[0] for word in words[start : start + min_words])
            if ngram in seen:
                removed.update(range(start, start + min_words))
            seen.add(ngram)
        runs = [
            list(run)
            for drop, run in groupby(range(len(words)), removed.__contains__)
            if drop
        ]
        spans = tuple((words[run[0]].start(), words[run[-1]].end()) for run in runs)
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        results.append((text, len(removed), spans))
    return results


def count_results(results):
    return Counter(
        (
            row.doc_id,
            (row.text, row.removed_words, tuple(map(tuple, row.removed_spans))),
        )
        for row in results
    )


@pytest.mark.parametrize(("head_words", "bucket_size"), [(4, 512), (2, 3), (12, 5)])
def test_deduplication_matches_brute_force(
    spark, as_on_a_cluster, head_words, bucket_size
):
    rng = Random(head_words)
    passage = [*generate_words(rng, 58), "ção", "😀"]
    word_lists = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(40)]
    word_lists += [mutate_words(rng, passage, rng.randint(0, 6)) for _ in range(30)]
    word_lists += [passage[:11], passage[-12:], ["x"] * 40_000]
    word_lists += [generate_words(rng, 20_000) + passage]
    separators = [" ", "\n", " \t"]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    ]
    texts += [*EDGE_CASE_TEXTS, texts[50]]
    ids = [*range(len(texts) - 1), None]
    expected = list(zip(ids, reference_deduplicate_passages(texts, 12)))

    documents = with_clashing_columns(
        make_corpus(spark, [*texts, texts[40]], [*ids, 40])
    )
    actual = remove_repeated_passages(documents, 12, head_words, bucket_size).collect()
    assert_clashing_columns_survive(actual)
    assert count_results(actual) == Counter([*expected, expected[40]])


@pytest.mark.parametrize("texts", [[], [None, "too short", "too short"]])
def test_corpus_without_ngrams_is_unchanged(spark, texts):
    result_df = remove_repeated_passages(make_corpus(spark, texts))
    assert sorted(rows(result_df)) == [
        (doc_id, text, 0, []) for doc_id, text in enumerate(texts)
    ]


def test_sample_corpus_matches_reference(spark):
    data_dir = data_folder("sf0.001")
    documents = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    ids, texts = zip(*sorted(rows(documents)))
    actual = queries.deduplicated_passages(spark, data_dir).collect()
    assert count_results(actual) == Counter(
        zip(ids, reference_deduplicate_passages(texts, 50))
    )
    assert any(row.removed_words for row in actual)
