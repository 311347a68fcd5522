"""Test the five pipeline stages with an injected case each. Texts and addresses are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.vocabularies import vocabulary_path
from rollbook.operators.frames import literal_frame
from rollbook.sources.parquet import write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_corpus,
    generate_text,
    with_clashing_columns,
)

FOOTER = "This footer is long enough to be removed wherever it comes again."
_RANDOM = Random(0)
_BODY = generate_text(_RANDOM, 200)
_OTHER_BODY = generate_text(_RANDOM, 50)
LABELLED_TEXTS = {
    doc_id: generate_text(_RANDOM, 30) + " idiot" * (doc_id % 4 == 0)
    for doc_id in range(80)
}
INJECTED_TEXTS = {
    100: f"{generate_text(_RANDOM, 40)} 1d10t",
    101: f"{_BODY}\n{FOOTER}",
    102: f"{_BODY}\n{FOOTER}",
    103: f"{_BODY} and a little more",
    104: f"{_OTHER_BODY}\n{FOOTER}",
    105: "write to ana@example.com today",
    None: "a text without an id",
    **dict(enumerate(EDGE_CASE_TEXTS, start=200)),
}
TEXTS = LABELLED_TEXTS | INJECTED_TEXTS


def write_tables(spark, folder, records, labels):
    documents_df = make_corpus(
        spark, [text for _, text in records], [doc_id for doc_id, _ in records]
    )
    extra_columns = {
        "n_chars": F.length("text"),
        "removed_lines": F.lit(-1),
        "score": F.lit(-1),
    }
    write_table(
        with_clashing_columns(documents_df.withColumns(extra_columns)),
        folder,
        "documents",
    )
    write_table(
        literal_frame(spark, labels, "doc_id long, toxic int"), folder, "labels"
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows of each stage, followed by the pipeline's output rows."""
    folder = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in LABELLED_TEXTS]
    write_tables(spark, folder, [*TEXTS.items(), (105, TEXTS[105])], labels)

    def capture_input(stage):
        return lambda *args: stage_inputs.append(args[1].collect()) or stage(*args)

    with pytest.MonkeyPatch.context() as patch:
        wrapped_stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
        result = corpus_pipeline.run(spark, str(folder)).collect()
    return [*stage_inputs, result]


def get_stage_changes(stages, index):
    """Return the document IDs that a stage dropped and the texts that it changed."""
    before, after = (
        {row.doc_id: row.text for row in rows} for rows in stages[index : index + 2]
    )
    changed = {doc_id: text for doc_id, text in after.items() if text != before[doc_id]}
    return before.keys() - after.keys(), changed


def test_drops_toxic_documents(stages):
    assert get_stage_changes(stages, 0) == ({100, *range(0, 80, 4)}, {})


def test_removes_repeated_lines_and_drops_emptied_documents(stages):
    assert get_stage_changes(stages, 1) == ({102}, {104: _OTHER_BODY})


def test_drops_near_duplicates_and_duplicate_rows(stages):
    assert get_stage_changes(stages, 2) == ({103}, {})
    assert len(stages[3]) == len(stages[2]) - 2


def test_redacts_pii(stages):
    assert get_stage_changes(stages, 3) == (set(), {105: "write to [EMAIL] today"})


def test_preserves_columns_and_updates_text_lengths(stages):
    for rows in stages[1:-1]:
        assert rows[0].__fields__ == stages[0][0].__fields__
        assert_clashing_columns_survive(rows)
        assert {(row.removed_lines, row.score) for row in rows} == {(-1, -1)}
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_packed_pieces_decode_to_cleaned_texts(stages):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.TOKENIZER_FILE)))
    pieces = sorted(stages[-1], key=lambda piece: piece.start)
    for row in stages[-2]:
        *ids, eos_id = (
            token
            for piece in pieces
            if piece.doc_id == row.doc_id
            for token in piece.token_ids
        )
        assert (tokenizer.decode(ids), eos_id) == (
            row.text or "",
            queries.END_OF_DOCUMENT,
        )


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
