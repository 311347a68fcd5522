"""Text deobfuscation with a noisy-channel model.

Each character has a few lattice *arcs*, one per candidate output: the character itself, a lookalike
letter (``1d10t``), or a deletion if it is a separator (``i d i o t``) or a repeated letter
(``idiooot``). Each arc has a channel cost. Viterbi decoding finds the path through the lattice that
minimizes the sum of channel and character language model costs. Decoding is vectorized across words
with NumPy and memoized, so each distinct word is decoded only once.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    split_words,
    split_at_offsets,
)
from rollbook.llm.character_model import (
    BOUNDARY,
    CONTEXT_LENGTH,
    CharacterModel,
    to_code_points,
    to_symbols,
)
from rollbook.llm.frames import sanitize_text
from rollbook.llm.workers import MemoizedFunction, make_batch_udf

# Leetspeak characters mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
SEPARATORS = " .-_*/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"
MASK, MASKED = "*", "aeiou"

# Channel costs: the negative log probability of a writer producing each pattern.
_SIGN, _SAME_SIGN_AGAIN = 3.0, 0.5
_LOOKALIKE, _MASKED_VOWEL = 4.0, 6.0
_SEPARATOR_COST = 3.5
_DOUBLED, _STRETCHED = 7.0, 1.5

# Three or more consecutive words of at most two characters may be a single spaced-out word.
_FRAGMENT_CHARS, _FRAGMENTS = 2, 3
# Target span length for long units, which are split only where decoding is unaffected.
_STRETCH = 96
_CHARS_PER_BLOCK = 2**16
_NO_OUTPUT = -1


def deobfuscate(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text (empty for null text)."""
    spark = documents.sparkSession
    broadcast_deobfuscator = spark.sparkContext.broadcast(Deobfuscator(model))

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        return broadcast_deobfuscator.value(texts)

    return documents.withColumn(
        "restored", make_batch_udf(spark, deobfuscate_batch, "string")(sanitize_text())
    )


class Deobfuscator:
    """Callable that deobfuscates an Arrow array of texts."""

    def __init__(self, model: CharacterModel):
        self._decode = MemoizedFunction(partial(_decode, model))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        is_fragment = pc.utf8_length(words.strings).to_numpy() <= _FRAGMENT_CHARS
        is_run_start = run_start_mask(is_fragment) | run_start_mask(
            parent_indices(words.bounds)
        )
        run_ids = np.cumsum(is_run_start)
        is_continuation = (
            is_fragment & ~is_run_start & (np.bincount(run_ids)[run_ids] >= _FRAGMENTS)
        )

        units, unit_offsets = split_at_offsets(
            *flatten_bytes(texts), words.starts[~is_continuation]
        )
        decoded_bytes, byte_offsets = flatten_bytes(self._decode(units))
        return to_string_array(decoded_bytes, byte_offsets[unit_offsets])


class _Lattice(NamedTuple):
    """Arcs grouped by input character, each with an output code point and a channel cost."""

    bounds: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray


def _decode(model: CharacterModel, units: pa.Array) -> pa.Array:
    """Return each unit's most likely original. Letterless or unambiguous units are only lowercased."""
    if len(units) == 0:
        return units
    code_points, offsets = to_code_points(pc.utf8_lower(units))
    starts, lengths = _find_ambiguous_spans(code_points, offsets)
    # Batch spans of similar length to reduce the number of Viterbi steps per block.
    by_length = np.argsort(lengths, kind="stable")
    block_starts = np.flatnonzero(
        run_start_mask(lengths[by_length].cumsum() // _CHARS_PER_BLOCK)
    )
    decoded = code_points.astype(np.int32)
    for block in np.split(by_length, block_starts)[1:]:
        positions = concat_ranges(starts[block], lengths[block])
        decoded[positions] = _decode_block(model, decoded[positions], lengths[block])

    has_output = decoded != _NO_OUTPUT
    text = decoded[has_output].astype("<u4").tobytes().decode("utf-32-le")
    output_offsets = lengths_to_offsets(has_output)[offsets].tolist()
    return pa.array(
        [text[start:end] for start, end in zip(output_offsets, output_offsets[1:])],
        pa.large_string(),
    )


def _find_ambiguous_spans(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of ambiguous spans that can be decoded independently.

    After ``CONTEXT_LENGTH`` unambiguous characters, all paths converge to the same state. Units are
    split only at such runs, and both adjacent spans include the run, so the later span reaches that
    state too. A unit with no such run, e.g. a spaced-out sentence, is one span whatever its length.
    """
    unit_lengths = np.diff(offsets)
    has_letter = np.logical_or.reduceat(
        to_symbols(code_points) != BOUNDARY, offsets[:-1]
    )
    ambiguous_cumsum = lengths_to_offsets(
        _may_be_ambiguous(code_points, offsets[:-1])
        & np.repeat(has_letter, unit_lengths)
    )
    positions = concat_ranges(
        offsets[:-1] + _STRETCH, np.maximum(unit_lengths - _STRETCH - CONTEXT_LENGTH, 0)
    )
    safe_positions = positions[
        ambiguous_cumsum[positions + CONTEXT_LENGTH] == ambiguous_cumsum[positions]
    ]
    split_points = safe_positions[run_start_mask(safe_positions // _STRETCH)]
    starts = np.sort(np.append(offsets[:-1], split_points))
    ends = np.sort(np.append(offsets[1:], split_points + CONTEXT_LENGTH))
    is_ambiguous = ambiguous_cumsum[ends] > ambiguous_cumsum[starts]
    return starts[is_ambiguous], (ends - starts)[is_ambiguous]


def _may_be_ambiguous(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Cheaply flag every character with multiple arcs, allowing a few false positives."""
    is_lookalike = np.isin(code_points, [*map(ord, LOOKALIKES)], kind="table")
    is_noninitial_letter = is_lookalike | (to_symbols(code_points) != BOUNDARY)
    is_noninitial_letter[starts] = False
    return (
        is_lookalike
        | np.isin(code_points, [*map(ord, SEPARATORS + MASK)], kind="table")
        & np.roll(is_noninitial_letter, -1)
        | is_noninitial_letter & (code_points == np.roll(code_points, 1))
    )


def _decode_block(
    model: CharacterModel, code_points: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode consecutive spans of the given lengths, returning one output per input character."""
    starts = lengths_to_offsets(lengths)[:-1]
    outputs = code_points.copy()
    lattice = _build_lattice(code_points, starts)
    is_ambiguous = lattice.bounds[starts + lengths] - lattice.bounds[starts] > lengths
    _viterbi(model, lattice, starts[is_ambiguous], lengths[is_ambiguous], outputs)
    return outputs


def _build_lattice(code_points: np.ndarray, starts: np.ndarray) -> _Lattice:
    """Build the lattice for consecutive character spans that begin at ``starts``."""
    is_continuation = np.ones(len(code_points), bool)
    is_continuation[starts] = False
    is_letter = to_symbols(code_points) != BOUNDARY
    may_be_letter = is_letter | np.isin(code_points, [*map(ord, LOOKALIKES)])
    inside_word = (
        is_continuation
        & np.roll(may_be_letter, 1)
        & np.roll(may_be_letter & is_continuation, -1)
    )
    is_repeat = is_continuation & (code_points == np.roll(code_points, 1))
    is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
    identity_costs = np.select(
        [is_letter | (code_points <= ord(" ")), is_repeat], [0, _SAME_SIGN_AGAIN], _SIGN
    )

    arcs = [
        (np.ones(len(code_points), bool), code_points, identity_costs),
        (
            is_repeat & may_be_letter,
            _NO_OUTPUT,
            np.where(is_elongated, _STRETCHED, _DOUBLED),
        ),
        (
            inside_word & np.isin(code_points, [*map(ord, SEPARATORS)]),
            _NO_OUTPUT,
            _SEPARATOR_COST,
        ),
        *(
            (inside_word & (code_points == ord(MASK)), ord(vowel), _MASKED_VOWEL)
            for vowel in MASKED
        ),
    ]
    for lookalike, letters in LOOKALIKES.items():
        arcs += [
            (code_points == ord(lookalike), ord(letter), _LOOKALIKE)
            for letter in letters
        ]
    positions, outputs, costs = (
        np.concatenate(
            [np.broadcast_to(value, len(code_points))[mask] for mask, value in column]
        )
        for column in (
            [(mask, np.arange(len(code_points))) for mask, _, _ in arcs],
            [(mask, output) for mask, output, _ in arcs],
            [(mask, cost) for mask, _, cost in arcs],
        )
    )
    order = np.argsort(positions, kind="stable")
    return _Lattice(
        lengths_to_offsets(np.bincount(positions)), outputs[order], costs[order]
    )


def _viterbi(
    model: CharacterModel,
    lattice: _Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
) -> None:
    """Write the outputs along each span's lowest-cost path into ``out``.

    A state is a (span, language model history) pair, and only the lowest-cost path into each state
    is kept. Every span ends at a word boundary, where all of its paths converge to one state.
    """
    span_ids = np.arange(len(starts))
    histories = np.full(len(starts), BOUNDARY)
    costs = np.zeros(len(starts))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[span_ids] > step)
        positions = starts[span_ids[active]] + step
        arc_counts = lattice.bounds[positions + 1] - lattice.bounds[positions]
        parents = np.repeat(active, arc_counts)
        arc_ids = concat_ranges(lattice.bounds[positions], arc_counts)
        span_ids = span_ids[parents]
        histories = histories[parents]
        outputs = lattice.outputs[arc_ids]
        costs = costs[parents] + lattice.costs[arc_ids]

        has_output = outputs != _NO_OUTPUT
        costs[~has_output & (histories == BOUNDARY)] = np.inf
        model_costs, histories[has_output] = model.step(
            histories[has_output], to_symbols(outputs[has_output])
        )
        costs[has_output] += model_costs
        is_final = lengths[span_ids] == step + 1
        if is_final.any():
            boundary_costs, histories[is_final] = model.step(
                histories[is_final], BOUNDARY
            )
            costs[is_final] += boundary_costs

        order = np.lexsort((costs, histories, span_ids))
        best = order[run_start_mask(span_ids[order]) | run_start_mask(histories[order])]
        span_ids = span_ids[best]
        histories = histories[best]
        costs = costs[best]
        survivors = (
            starts[span_ids] + step,
            outputs[best],
            parents[best],
            is_final[best],
        )
        backpointers.append(np.array(survivors, np.int32))

    path_states = np.empty(0, np.int64)
    for positions, outputs, parents, is_final in reversed(backpointers):
        path_states = np.append(path_states, np.flatnonzero(is_final))
        out[positions[path_states]] = outputs[path_states]
        path_states = parents[path_states]
