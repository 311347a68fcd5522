"""Tests for base PII spans against reference regexes, and for the classifier on held-out data.

All addresses, numbers and credentials in this module are synthetic.
"""

import hashlib
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.boosting import BoostedTrees
from rollbook.llm.pii import PiiModel, find_pii, redact_pii
from rollbook.llm.pii_examples import generate_examples
from rollbook.llm.pii_spans import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    with_clashing_columns,
)
from tests.support import data_folder, rows

TEXT_FRAGMENTS = [
    *"a_@.-+ (é10",
    "255",
    "256",
    "1.2.3",
    "x.y",
    "4111111111111111",
    "+1 ",
    "555 0100",
]
OBFUSCATED_FRAGMENTS = [
    "ana",
    "ção",
    "ana at ção",
    " AT ",
    "(at)",
    ".com",
    " dot ",
    " [dot] ",
    "{ DOT }",
]
OBFUSCATED_FRAGMENTS += [*" \n-=:", "ABCDEFGH"]


def reference_pii_spans(text):
    def digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn(numbers):
        reversed_digits = enumerate(reversed(numbers))
        return (
            sum(2 * n - 9 * (n > 4) if i % 2 else n for i, n in reversed_digits) % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 11 < len(digits(s)) < 20 and is_luhn(digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def documents(spark):
    return queries.read_table(spark, data_folder("sf0.001"), "documents")


@pytest.fixture(scope="module")
def model(documents):
    return PiiModel.fit(generate_examples(documents))


@settings(max_examples=2000, deadline=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == reference_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_candidate_spans(text)


@settings(max_examples=2000, deadline=None)
@given(text=st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=8).map("".join))
@example(text="ana at example [dot] com")
@example(text="ana at example(dot)com")
@example(text="ana at example.com")
def test_prefilter_matches_every_text_with_candidate_spans(text):
    assert pc.match_substring_regex(
        text, PREFILTER_PATTERN
    ).as_py() or not find_candidate_spans(text)


def test_redacts_obfuscated_emails_without_other_prefilter_matches(spark, model):
    texts = ["write to ana at example [dot] com", "write to ana at example(dot)com"]
    actual = redact_pii(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["write to [EMAIL]"] * 2


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1.", "+1", "A", "= ", "0:", "a-"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 60_000 + " ana@example.com"
    email_span = ("email", len(text) - 15, len(text))
    assert email_span in find_base_spans(text) and email_span in find_candidate_spans(
        text
    )


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 4)).astype(np.float32)
    true_probs = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.9, 0.1)
    labels = rng.random(9000) < true_probs
    trees = BoostedTrees.fit(features[:4000], labels[:4000], trees=20)
    trees = trees.calibrated(features[4000:7000], labels[4000:7000])
    assert (
        np.abs(trees.probabilities(features[7000:]) - true_probs[7000:]).mean() < 0.06
    )


def test_precision_and_recall_on_held_out_examples(documents, model):
    examples = generate_examples(documents, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    true_pos = false_neg = false_pos = 0
    for row in find_pii(examples, model).collect():
        for _, start, end in row.truth:
            covered = any(span.start <= start and end <= span.end for span in row.spans)
            true_pos = true_pos + covered
            false_neg = false_neg + (not covered)
        false_pos += not row.truth and any(not span.base for span in row.spans)
    assert false_neg < 0.04 * true_pos and false_pos < 0.02 * true_pos


def test_redaction_depends_on_context(spark, model):
    value = "0f3a9c1d5e7b2468ace013579bdf2468ace01357"
    redactions = {
        "mail ana@example.com or ana [at] example [dot] com": "mail [EMAIL] or [EMAIL]",
        "from 10.0.0.1 with 4111 1111 1111 1111": "from [IP] with [CARD]",
        "ção 😀 ring (212) 555-0100 today": "ção 😀 ring [PHONE] today",
        f'the token = "{value}" is new': 'the token = "[SECRET]" is new',
        "the number 078-05-1120 is theirs": "the number [NATIONAL_ID] is theirs",
    }
    non_pii = [
        f"see commit {value} for it",
        "on 2021-03-15 at 12:30:05",
        "order 123456789 left",
    ]
    non_pii += ["a 4111111111111112 fails its check", "and 300.400.1.20 is no address"]
    expected = [*redactions.values(), *non_pii, *EDGE_CASE_TEXTS]
    documents = with_clashing_columns(
        make_corpus(spark, [*redactions, *non_pii, *EDGE_CASE_TEXTS])
    )
    actual = redact_pii(documents.union(documents), model).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [text for text in expected for _ in range(2)]
    assert_clashing_columns_survive(actual)


def test_detects_base_spans_without_training_examples(spark):
    model = PiiModel.fit(generate_examples(make_corpus(spark, [])))
    redacted_df = redact_pii(
        make_corpus(spark, ["10.0.0.1 or (212) 555-0100"], [None]), model
    )
    assert rows(redacted_df) == [(None, "[IP] or (212) 555-0100")]
    assert find_pii(make_corpus(spark, []), model).collect() == []


def test_pii_report_matches_reference_on_sample_corpus(spark, documents):
    texts = dict(rows(documents.select("doc_id", "text")))
    report = queries.personal_data(spark, data_folder("sf0.001")).collect()
    assert len(report) == len(texts)
    for row in report:
        base_spans = sorted(
            reference_pii_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
