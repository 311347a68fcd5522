"""Document-level toxicity scoring, after normalising leetspeak, spacing and repeated letters.

Texts are normalised by :mod:`rollbook.llm.deobfuscation` using a language model fitted on the whole
corpus. A noisy-OR classifier then scores them: each *cue* in a text (a word or word prefix) has an
independent probability of making it toxic. A single insult is therefore not diluted in a long text,
and prefixes generalise to word forms unseen in the labelled data. There is no built-in word list.

Scores depend only on the text. A null or empty text has no cues and gets the model's baseline. Null
labels and labels without a document are ignored, an id with several labels is toxic if any of them
is, and near-duplicates count once. Without labels every score is 0. Scoring does not shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    flatten_lists,
    parent_indices,
    concat_ranges,
    split_words,
)
from rollbook.llm.character_model import CharacterModel
from rollbook.llm.deobfuscation import Deobfuscator, deobfuscate
from rollbook.llm.frames import sanitize_text
from rollbook.llm.token_groups import shingle_sets
from rollbook.llm.workers import Columns, make_batch_udf, map_batches
from rollbook.operators.joins import with_group_aggregates
from rollbook.operators.sampling import bounded_sample
from rollbook.runtime import get_shuffle_partitions, materialize_as_parquet, workspace

THRESHOLD = 0.3

_STEM_LENGTHS = range(4, 9)
_MARKS, _MARK_WORDS = 4, 5
# Minimum Jaccard similarity of shingle sets for two examples to be near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.5
# A candidate cue's minimum occurrences in toxic texts, as a count and as a fraction of its total.
_MIN_SUPPORT, _MIN_PRECISION = 2, 0.5
# Sparsity prior: a cue must explain more toxic texts than the cost, and gets a non-toxic pseudocount.
_PRIOR_COST, _PRIOR_HARMLESS = 1.0, 1.0
# Probability that an insult makes a text toxic, and the prior odds that a cue is an insult.
_INSULT_RATE, _INSULT_ODDS = 0.998, 1e-4
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A language model, per-cue probabilities (``stem*`` is a prefix) and the no-cue baseline."""

    characters: CharacterModel
    cues: dict[str, float]
    baseline: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        max_cues: int = 20_000,
    ) -> ToxicityModel:
        """Fit the model on ``labels`` (``doc_id``, and ``toxic`` as 1 or 0).

        The language model is fitted on all documents. The classifier uses at most
        ``max_training_rows`` labels, sampled in hash order, and the ``max_cues`` cues most strongly
        associated with toxicity.
        """
        character_model = CharacterModel.fit(documents)
        is_toxic = F.max(F.col("toxic").cast("int") == 1).alias("toxic")
        doc_labels_df = labels.groupBy("doc_id").agg(is_toxic)
        sample_df = bounded_sample(
            doc_labels_df.dropna(), max_training_rows, ["doc_id"]
        )
        labelled_df = (
            documents.select("doc_id", sanitize_text().alias("text"))
            .join(F.broadcast(sample_df), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        deobfuscated_df = deobfuscate(labelled_df, character_model).withColumn(
            "lot", F.xxhash64("text")
        )
        with workspace(documents.sparkSession):
            examples_df = _drop_near_duplicate_examples(
                materialize_as_parquet(
                    deobfuscated_df.drop("text"), "toxicity-examples"
                )
            )
            cues = _select_cues(examples_df, max_cues)
            training_table = _extract_cue_indices(examples_df, cues).toArrow()
        cue_idx, offsets = flatten_lists(training_table["cues"].combine_chunks())
        cue_probs, baseline = _fit_noisy_or(
            training_table["toxic"].to_numpy(),
            parent_indices(offsets),
            cue_idx.to_numpy(),
        )
        nonzero_idx = np.flatnonzero(cue_probs)
        prob_by_cue = dict(
            zip(cues.take(nonzero_idx).to_pylist(), cue_probs[nonzero_idx].tolist())
        )
        return cls(character_model, prob_by_cue, baseline)

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return a column with the probability that the text is toxic."""
        deobfuscator_bc = spark.sparkContext.broadcast(Deobfuscator(self.characters))
        cues = pa.array(list(self.cues), pa.large_string())
        nontoxic_log_probs = np.log1p(-np.array(list(self.cues.values())))
        baseline = self.baseline

        def predict_toxicity(texts: pa.Array) -> np.ndarray:
            text_idx, cue_idx, _ = _find_cues(deobfuscator_bc.value(texts), cues)
            return 1 - (1 - baseline) * np.exp(
                np.bincount(text_idx, nontoxic_log_probs[cue_idx], len(texts))
            )

        return make_batch_udf(spark, predict_toxicity, "double")(
            sanitize_text(text_col)
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's toxicity ``score``."""
    return documents.withColumn("score", model.score(documents.sparkSession))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents that score strictly below the threshold."""
    return documents.filter(model.score(documents.sparkSession) < threshold)


def _find_cues(
    texts: pa.Array, known_cues: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return parallel arrays of text and cue indices, ordered by text, and the cue vocabulary.

    The vocabulary is ``known_cues`` if given, otherwise every cue found. A (text, cue) pair appears
    once for each distinct word in the text that matches the cue.
    """
    tokens = split_words(texts)
    encoded = tokens.strings.dictionary_encode()
    words, word_offsets = flatten_lists(
        pc.split_pattern_regex(encoded.dictionary, r"[^\pL\pM]+")
    )
    word_lengths = pc.utf8_length(words).to_numpy()

    eligible_word_indices = [
        np.flatnonzero(word_lengths >= length) for length in (1, *_STEM_LENGTHS)
    ]
    candidates = [words.take(eligible_word_indices[0])]
    for length, word_idx in zip(_STEM_LENGTHS, eligible_word_indices[1:]):
        stems = pc.utf8_slice_codeunits(words.take(word_idx), 0, length)
        candidates.append(pc.utf8_rpad(stems, length + 1, "*"))
    candidates = pa.concat_arrays(candidates)
    cues = candidates.unique() if known_cues is None else known_cues
    cue_idx = pc.index_in(candidates, value_set=cues).fill_null(-1).to_numpy()
    cue_token_ids = parent_indices(word_offsets)[np.concatenate(eligible_word_indices)][
        cue_idx >= 0
    ]
    cue_idx = cue_idx[cue_idx >= 0][np.argsort(cue_token_ids, kind="stable")]
    cues_per_token = np.bincount(cue_token_ids, minlength=len(encoded.dictionary) + 1)

    token_ids = encoded.indices.to_numpy()
    pair_keys = np.sort(
        (parent_indices(tokens.bounds) * len(cues_per_token) + token_ids)[
            cues_per_token[token_ids] > 0
        ]
    )
    text_idx, token_ids = np.divmod(
        pair_keys[run_start_mask(pair_keys)], len(cues_per_token)
    )
    counts = cues_per_token[token_ids]
    return (
        np.repeat(text_idx, counts),
        cue_idx[concat_ranges(lengths_to_offsets(cues_per_token)[token_ids], counts)],
        cues,
    )


def _drop_near_duplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples, verified by exact Jaccard similarity.

    A cluster of toxic near-duplicates would otherwise make all of its rare words look toxic.
    """

    def jaccard(texts: pa.Array, other_texts: pa.Array) -> list[float]:
        set_pairs = list(
            zip(
                shingle_sets(texts, _MARK_WORDS), shingle_sets(other_texts, _MARK_WORDS)
            )
        )
        overlaps = (len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs)
        return [
            overlap / max(len(a) + len(b) - overlap, 1)
            for (a, b), overlap in zip(set_pairs, overlaps)
        ]

    spark = examples_df.sparkSession
    # Salt the join to avoid skew from large clusters, replicating the first text for each salt.
    salt = F.pmod("lot", F.lit(get_shuffle_partitions(spark)))
    pairs_df = materialize_as_parquet(
        _find_duplicate_candidates(examples_df).withColumn("piece", salt),
        "possible-copies",
    )
    originals_df = examples_df.selectExpr("lot AS first", "restored AS original").join(
        F.broadcast(pairs_df.select("first", "piece").distinct()), "first"
    )
    joined_df = examples_df.join(F.broadcast(pairs_df), "lot").join(
        originals_df.hint("merge"), ["first", "piece"]
    )
    similarity = make_batch_udf(spark, jaccard, "double")("restored", "original")
    duplicates_df = materialize_as_parquet(
        joined_df.filter(similarity >= _NEAR_DUPLICATE_THRESHOLD).select("lot"),
        "near-copies",
    )
    return examples_df.join(F.broadcast(duplicates_df), "lot", "left_anti")


def _find_duplicate_candidates(examples_df: DataFrame) -> DataFrame:
    """Find candidate near-duplicate pairs using bottom-k MinHash sketches.

    For each shingle in an example's sketch, pair its text hash (``lot``) with the smallest one
    (``first``) among the examples that share that sketch value and label.
    """

    def compute_sketches(texts: pa.Array) -> list[np.ndarray]:
        return [tokens[:_MARKS] for tokens in shingle_sets(texts, _MARK_WORDS)]

    sketch = make_batch_udf(examples_df.sparkSession, compute_sketches, "array<long>")(
        "restored"
    )
    exploded_df = examples_df.select("toxic", "lot", F.explode(sketch).alias("mark"))
    min_text_hash = F.min("lot").alias("first")
    pairs_df = with_group_aggregates(
        materialize_as_parquet(exploded_df, "marks"),
        ["toxic", "mark"],
        "lot",
        min_text_hash,
    )
    return pairs_df.filter("first < lot").select("lot", "first").distinct()


def _select_cues(examples_df: DataFrame, max_cues: int) -> pa.Array:
    """Return up to ``max_cues`` cues, ranked by support in toxic texts times precision."""

    def count_cues(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_idx, cue_idx, cues = _find_cues(batch["restored"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        yield {
            "cue": cues,
            "toxic": np.bincount(cue_idx[is_toxic], minlength=len(cues)),
            "uses": np.bincount(cue_idx, minlength=len(cues)),
        }

    top_cues_df = (
        map_batches(examples_df, count_cues, "cue string, toxic long, uses long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .filter(f"toxic >= {_MIN_SUPPORT} AND toxic >= {_MIN_PRECISION} * uses")
        .orderBy(F.desc(F.expr("toxic * toxic / uses")), "cue")
        .limit(max_cues)
    )
    return pa.array([row.cue for row in top_cues_df.collect()], pa.large_string())


def _extract_cue_indices(examples_df: DataFrame, cues: pa.Array) -> DataFrame:
    """Return each example's label and the indices of the cues it contains."""

    def extract_cues(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_idx, cue_idx, _ = _find_cues(batch["restored"], cues)
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        yield {"toxic": batch["toxic"], "cues": to_list_array(cue_idx, offsets)}

    return map_batches(examples_df, extract_cues, "toxic boolean, cues array<int>")


def _fit_noisy_or(
    is_toxic: np.ndarray, text_idx: np.ndarray, cue_idx: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate cue probabilities and the baseline by expectation maximisation with a sparse prior.

    Responsibility for a toxic text is shared among its cues, so words that merely co-occur with an
    insult are explained away. The prior is ramped up gradually so that one of several equivalent
    cues is retained. Insults also co-occur with each other, so a cue that is strongly predictive on
    its own keeps its standalone posterior as a lower bound.
    """
    cue_counts = np.bincount(cue_idx)
    text_idx, cue_idx = text_idx[is_toxic[text_idx]], cue_idx[is_toxic[text_idx]]
    toxic_counts = np.bincount(cue_idx, minlength=len(cue_counts))
    min_probs = _toxic_cue_posterior(
        toxic_counts, cue_counts, (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    )
    min_probs[min_probs < 0.5] = 0
    # Cues are sorted best first; a linear decay in the initial values breaks ties in that order.
    cue_probs = (
        toxic_counts / (cue_counts + 20.0) * np.linspace(1, 0.5, len(cue_counts))
    )
    baseline = is_toxic.sum() / (len(is_toxic) + 1) / 2
    for iteration in range(_EM_ITERATIONS):
        no_trigger_probs = np.exp(
            np.bincount(text_idx, np.log1p(-cue_probs[cue_idx]), len(is_toxic))
        )
        likelihood = np.maximum(1 - (1 - baseline) * no_trigger_probs, 1e-12)
        responsibility = np.bincount(
            cue_idx, cue_probs[cue_idx] / likelihood[text_idx], len(cue_counts)
        )
        penalty = _PRIOR_COST * min(1, 2 * iteration / _EM_ITERATIONS)
        cue_probs = np.maximum(
            (responsibility - penalty) / (cue_counts + _PRIOR_HARMLESS), min_probs
        )
        baseline = (baseline / likelihood[is_toxic]).sum() / (len(is_toxic) + 1)
    return cue_probs, float(baseline)


def _toxic_cue_posterior(
    toxic_counts: np.ndarray, cue_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior probability that each cue is almost always toxic.

    The alternative hypotheses are the base rate and an unknown rate with a uniform prior.
    """
    nontoxic_counts = cue_counts - toxic_counts
    log_factorial = np.append(
        0, np.log(np.arange(1, cue_counts.max(initial=0) + 2)).cumsum()
    )
    uniform_loglik = (
        log_factorial[toxic_counts]
        + log_factorial[nontoxic_counts]
        - log_factorial[cue_counts + 1]
    )
    insult_loglik, base_loglik = (
        toxic_counts * np.log(rate) + nontoxic_counts * np.log1p(-rate)
        for rate in (_INSULT_RATE, base_rate)
    )
    log_weights = [insult_loglik, uniform_loglik, base_loglik - np.log(_INSULT_ODDS)]
    return np.exp(insult_loglik - np.logaddexp.reduce(log_weights))
