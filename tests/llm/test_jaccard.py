"""Test the token-group similarity join and connected components against all-pairs comparison."""

import re
import string
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rollbook.llm.components import connected_components
from rollbook.llm.jaccard import drop_near_duplicates, jaccard_components
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    generate_words,
    mutate_words,
    with_clashing_columns,
)
from tests.support import rows

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    root = {node: node for node in nodes}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def reference_similarity_join(texts, width, threshold_percent):
    """Return the index, distinct shingle count, component and node degree of each text."""
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    root = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(sum(edges, ()))
    return [
        (i, len(shingle_sets[i]), root[i], degrees[i]) for i in range(len(shingle_sets))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    base_words, chain_words, long_doc = (
        generate_words(rng, size) for size in (120, 200, 12_000)
    )
    distinct_words = [f"w{i}" for i in range(12)]
    word_lists = [
        *(mutate_words(rng, base_words, rng.randint(0, 4)) for _ in range(50)),
        *(chain_words[start : start + 80] for start in range(0, 120, 4)),
        *(
            base_words[:100] + generate_words(rng, rng.randint(1, 40))
            for _ in range(15)
        ),
        *(rng.choices("ab", k=rng.randint(1, 9)) for _ in range(40)),
        *(generate_words(rng, 50) for _ in range(20)),
        *(long_doc, mutate_words(rng, long_doc, 30)),
        # With three-word shingles, this pair has a Jaccard similarity of exactly 0.9.
        *(distinct_words, distinct_words[:-1]),
    ]
    corpus = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One\tTWO",
        "one two",
        "É",
        "é",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("width", "percent", "group_size"), [(3, 90, 256), (2, 70, 4)])
def test_degrees_and_components_match_brute_force(
    spark, texts, width, percent, group_size
):
    components_df = jaccard_components(
        make_corpus(spark, texts), width, percent / 100, group_size
    )
    assert sorted(rows(components_df)) == reference_similarity_join(
        texts, width, percent
    )


def test_deduplication_keeps_one_row_per_component(spark, texts):
    reference_rows = reference_similarity_join(texts, 5, 80)
    expected_ids = [doc_id for doc_id, _, root, _ in reference_rows if doc_id == root]
    duplicate_id = next(
        doc_id for doc_id, size, root, _ in reference_rows if doc_id == root and size
    )
    documents_df = make_corpus(
        spark,
        texts=[*texts, texts[duplicate_id], texts[duplicate_id], "no id"],
        ids=[*range(len(texts)), duplicate_id, None, None],
    )
    actual = drop_near_duplicates(
        with_clashing_columns(documents_df), group_size=9
    ).collect()
    assert_clashing_columns_survive(actual)
    assert Counter(row.doc_id for row in actual) == Counter([*expected_ids, None])


def test_handles_empty_corpus(spark):
    assert jaccard_components(make_corpus(spark, [])).collect() == []


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = Random(0).sample(range(100, 200), 30)
    star = [(50, leaf) for leaf in range(10, 30)]
    cycles = [(1, 2), (2, 1), (2, 2)]
    edges = [*zip(chain, chain[1:]), *star, *cycles]
    components_df = connected_components(literal_frame(spark, edges, "a long, b long"))
    assert sorted(rows(components_df)) == sorted(
        reference_connected_components(sum(edges, ()), edges).items()
    )
