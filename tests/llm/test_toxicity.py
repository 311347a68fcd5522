"""Tests for text deobfuscation and for toxicity scoring on held-out documents.

The insults and their obfuscated variants are synthetic test data.
"""

from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import deobfuscation, queries, toxicity
from rollbook.llm.character_model import BOUNDARY, to_symbols
from rollbook.llm.deobfuscation import Deobfuscator, deobfuscate
from rollbook.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from rollbook.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder, rows

INSULTS = ["idiot", "loser", "stupid", "fool"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    toxic_flags = [i % 5 == 0 for i in range(400)]
    suffixes = [
        rng.choice(INSULTS) if is_toxic else "a good" for is_toxic in toxic_flags
    ]
    texts = [f"{generate_text(rng, 30)} {suffix} day" for suffix in suffixes]
    labels = [
        *enumerate(map(int, toxic_flags)),
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    documents = make_corpus(spark, [*texts, *EDGE_CASE_TEXTS])
    return ToxicityModel.fit(
        with_clashing_columns(documents), literal_frame(spark, labels, LABEL_SCHEMA)
    )


def restore(model, *texts):
    return Deobfuscator(model.characters)(pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("L0$3R!", "loser!"),
        ("good i d i o t, day", "good idiot, day"),
        ("s.t.u.p.i.d", "stupid"),
        ("stuuuupiiid", "stupid"),
        ("f00000l", "fool"),
        ("st*pid", "stupid"),
        ("5 t u p 1 d", "stupid"),
        ("A good day, 2024: $15!!\n\nção 😀", "a good day, 2024: $15!!\n\nção 😀"),
    ],
)
def test_deobfuscates_words_and_preserves_plain_text(model, disguised, plain):
    assert restore(model, "", disguised, " ") == ["", plain, " "]


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(arcs):
        history, total = np.array([BOUNDARY]), 0.0
        for output, cost in (*arcs, (ord(" "), 0.0)):
            if output >= 0:
                char_costs, history = model.characters.step(
                    history, to_symbols(np.array([output]))
                )
                total += char_costs[0]
            elif history[0] == BOUNDARY:
                return np.inf
            total += cost
        return total

    rng = Random(1)
    words = ["".join(["d", *rng.choices("io10t.$", k=4)]) for _ in range(25)]
    for word, restored in zip(words, restore(model, *words)):
        offsets, *arcs = deobfuscation._build_lattice(
            np.array([*map(ord, word)]), np.array([0])
        )
        arcs, min_costs = list(zip(*arcs)), {}
        for path in product(
            *(arcs[start:end] for start, end in zip(offsets, offsets[1:]))
        ):
            text = "".join(chr(output) for output, _ in path if output >= 0)
            min_costs[text] = min(min_costs.get(text, np.inf), path_cost(path))
        assert min_costs[restored] == pytest.approx(min(min_costs.values()))


def test_deobfuscates_insult_at_any_offset_in_long_letter_spaced_text(model):
    texts = [
        f"{'a ' * num_letters}d a y, i d i o t, d a y" for num_letters in range(38, 100)
    ]
    assert [text for text in restore(model, *texts) if "idiot," not in text] == []


def test_chunked_decoding_matches_unchunked(model, monkeypatch):
    rng = Random(3)
    tokens = [
        "1d10t",
        "good",
        "loser",
        "s.t.u.p.1.d",
        "fooool",
        "st*pid",
        ",",
        "-",
        "2024" * 30,
    ]
    texts = ["".join(rng.choices(tokens, k=60)) for _ in range(30)]
    texts += [" ".join(generate_text(rng, 80).replace(" ", "")) for _ in range(10)]
    chunked = restore(model, *texts)
    monkeypatch.setattr(deobfuscation, "_STRETCH", max(map(len, texts)))
    assert chunked == restore(model, *texts)


def test_detects_obfuscated_insults_in_long_documents(spark, model):
    rng = Random(2)
    insults = ["idiot", "1d10t", "l o s e r", "fooool"]
    toxic = [f"{generate_text(rng, 20_000)} {insult}" for insult in insults]
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 200) for _ in range(30)),
        "twice",
        "twice",
    ]
    ids = [*range(len(toxic) + len(clean) - 2), None, None]
    documents = with_clashing_columns(make_corpus(spark, toxic + clean, ids))
    scored = score_toxicity(documents, model).collect()
    assert len(scored) == len(ids) and all(0 <= row.score <= 1 for row in scored)
    assert {row.text for row in scored if row.score >= THRESHOLD} == set(toxic)

    filtered = drop_toxic(documents.withColumn("score", F.lit(1)), model).collect()
    assert len(filtered) == len(clean) and {row.score for row in filtered} == {1}
    assert_clashing_columns_survive(filtered)


def test_drops_near_duplicates_but_keeps_examples_sharing_a_passage(spark):
    rng = Random(4)
    passage = generate_text(rng, 30)
    original = generate_text(rng, 200)
    unrelated = [(True, f"{generate_text(rng, 60)}\n{passage}") for _ in range(40)]
    near_duplicates = [(True, f"{original} {suffix}") for suffix in INSULTS]
    labelled = [*unrelated, (False, original), *near_duplicates]
    records = [(i, *example) for i, example in enumerate(labelled)]
    examples = literal_frame(spark, records, "lot long, toxic boolean, restored string")
    assert (
        sorted(rows(toxicity._drop_near_duplicate_examples(examples))) == records[:42]
    )


def test_empty_training_set_yields_zero_scores(spark):
    model = ToxicityModel.fit(
        make_corpus(spark, []), literal_frame(spark, [], LABEL_SCHEMA)
    )
    documents = make_corpus(spark, [None, "Idiot"])
    scores_df = score_toxicity(deobfuscate(documents, model.characters), model)
    assert sorted(rows(scores_df)) == [(0, None, "", 0.0), (1, "Idiot", "idiot", 0.0)]
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in labelled)
    outcomes = [(row.toxic, row.predicted) for row in labelled if row.held_out]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    # Allow for label noise: some low-quality texts labelled toxic no longer contain an insult,
    # and some clean texts contain one by chance.
    assert true_pos > 0.9 * (true_pos + false_neg) and true_pos > 0.9 * (
        true_pos + false_pos
    )
