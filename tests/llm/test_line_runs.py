"""Test suffix array construction and line run deduplication against brute force."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from rollbook.llm.line_runs import remove_repeated_lines
from rollbook.llm.suffix_array import build_suffix_array
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    with_clashing_columns,
)
from tests.support import rows


def reference_deduplicate_line_runs(texts, min_lines, min_chars, min_documents):
    """Drop repeats of long or frequent line runs; return each text and its removed line indices."""

    def iter_line_runs(text):
        lines = (text or "").split("\n")
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                yield tuple(lines[start:end]), range(start, end)

    document_frequency = Counter(
        run for text in texts for run in dict(iter_line_runs(text))
    )
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        for run, line_indices in iter_line_runs(text):
            char_threshold = (
                1 if document_frequency[run] >= min_documents else min_chars
            )
            if (
                run in seen
                and sum(len(line.strip(" \t\r")) for line in run) >= char_threshold
            ):
                removed.update(line_indices)
            seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((deduplicated_text if removed else text, tuple(sorted(removed))))
    return results


def test_suffix_array_is_sorted_with_exact_lcp_lengths(spark, as_on_a_cluster):
    rng = Random(0)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [[0] * 16, sequences[0], sequences[1] + [2], [2] + sequences[2]]
    symbols, suffixes = [], []
    for sequence in sequences:
        for start, symbol in enumerate(sequence):
            suffixes.append((sequence[start:], len(symbols)))
            symbols.append((len(symbols), symbol, len(sequence) - start))
    suffixes.sort()
    expected = [
        (
            position,
            slot,
            len(commonprefix([suffix, suffixes[slot - 1][0]])) if slot else 0,
        )
        for slot, (suffix, position) in enumerate(suffixes)
    ]
    result_df = build_suffix_array(
        literal_frame(spark, symbols, "at long, symbol long, remaining int")
    )
    assert rows(result_df.orderBy("slot")) == expected


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "min_documents"),
    [(1, 12, 1000), (3, 1, 3), (1, 12, 3), (2, 40, 4)],
)
def test_line_deduplication_matches_brute_force(
    spark, min_lines, min_chars, min_documents
):
    rng = Random(min_lines)
    common_lines = ["", "}", " ok\r", "short", "ção 😀", "a long line of boilerplate"]

    def generate_line():
        return (
            rng.choice(common_lines) if rng.random() < 0.8 else f"only {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[3], "again\n" * 7, texts[5]]
    ids = [*range(len(texts) - 1), None]
    expected = list(
        zip(
            ids,
            reference_deduplicate_line_runs(texts, min_lines, min_chars, min_documents),
        )
    )

    documents_df = with_clashing_columns(
        make_corpus(spark, [*texts, texts[40]], [*ids, 40])
    )
    actual = remove_repeated_lines(
        documents_df, min_lines, min_chars, min_documents
    ).collect()
    assert_clashing_columns_survive(actual)
    actual_counts = Counter()
    for row in actual:
        removed = tuple(i for run in row.removed_runs for i in range(*run))
        assert row.removed_lines == len(removed)
        assert all(
            a.end < b.start for a, b in zip(row.removed_runs, row.removed_runs[1:])
        )
        actual_counts[row.doc_id, (row.text, removed)] += 1
    assert actual_counts == Counter([*expected, expected[40]])


def test_removes_frequent_short_footer_but_keeps_incidental_repeats(spark):
    pages = [f"top {i}\n\nbody {i}\nAll rights reserved.\nend {i}" for i in range(30)]
    incidental_repeats = [
        "first\nYes.\nsecond\nYes.\nthird\nYes.",
        "fourth\nYes.",
        "fourth\nYes.",
    ]
    documents_df = make_corpus(
        spark, [*pages, *incidental_repeats], [*range(30), 30, 31, 31]
    )
    actual = remove_repeated_lines(documents_df).orderBy("doc_id").collect()
    pages_without_footer = [
        page.replace("All rights reserved.\n", "") for page in pages[1:]
    ]
    assert [row.text for row in actual] == [
        pages[0],
        *pages_without_footer,
        *incidental_repeats,
    ]


def test_handles_empty_corpus(spark):
    result_df = remove_repeated_lines(make_corpus(spark, []))
    assert result_df.columns == ["doc_id", "text", "removed_lines", "removed_runs"]
    assert result_df.collect() == []
