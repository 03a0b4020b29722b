"""Learn a weighted lexicon of toxic words and stems in any language.

Uses a noisy-OR model in which each occurrence of a term makes its text toxic at some rate. Weights
are fitted jointly, so words that merely co-occur with abuse get no weight. A term that is explained
away by its synonyms keeps the minimum weight if it occurs in several toxic texts and no clean ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import releasing_memory, slice_by_bytes
from spendloom.llm.toxicity_features import tokenize_words
from spendloom.storage.scratch import scratch_table

# Sorted term hashes and their weights.
Lexicon = tuple[np.ndarray, np.ndarray]

# Pseudocount added to each term's occurrences in clean texts, to shrink the weights of rare terms.
_PENALTY = 2.0
_BACKGROUND_RATE = 0.01
_MIN_WEIGHT = 0.03
_MIN_TEXTS_IF_NEVER_CLEAN = 4
_FIT_ITERATIONS = 200


def learn_lexicons(examples: DataFrame, n_folds: int, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds.

    ``examples`` is a bounded sample with ``example``, ``fold``, ``toxic`` and ``text``. Weights are
    fitted for the ``max_terms`` candidate terms most frequent in toxic texts. Fitting runs on the
    executors, and only the resulting weights are collected to the driver.
    """
    schema = "term BIGINT, example BIGINT, fold INT, toxic INT, occurrences BIGINT"
    term_counts = scratch_table(examples.mapInArrow(_count_term_occurrences, schema))
    candidates = (
        term_counts.groupBy("term")
        .agg(
            F.expr("sum(toxic * occurrences) AS in_toxic"),
            F.expr("sum(occurrences) AS in_all"),
        )
        .where("in_toxic >= 2 AND 2 * in_toxic >= in_all")
        .orderBy(F.desc("in_toxic"), "term")
        .limit(max_terms)
    )
    weights = (
        term_counts.join(F.broadcast(candidates), "term", "left_semi")
        .selectExpr("*", f"explode(sequence(0, {n_folds})) AS left_out")
        .where("fold != left_out")
        .groupBy("left_out")
        .applyInArrow(_fit_lexicon, "left_out INT, term BIGINT, weight DOUBLE")
        .toArrow()
        .sort_by("term")
    )
    lexicons = (
        weights.filter(pc.equal(weights["left_out"], fold))
        for fold in range(n_folds + 1)
    )
    return [
        (lexicon["term"].to_numpy(), lexicon["weight"].to_numpy())
        for lexicon in lexicons
    ]


@releasing_memory
def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count term occurrences per toxic example. Clean examples are aggregated per fold."""
    for batch in batches:
        for examples in (
            batch[chunk] for chunk in slice_by_bytes(batch["text"], 2**21)
        ):
            tokens = tokenize_words(examples["text"])
            rows = tokens.rows[tokens.term_words]
            labels = examples["toxic"].to_numpy()[rows]
            columns = {
                "term": tokens.terms,
                "example": examples["example"].to_numpy()[rows] * labels,
                "fold": examples["fold"].to_numpy()[rows],
                "toxic": labels,
            }
            grouped = pa.table(columns).group_by(list(columns), use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()


@releasing_memory
def _fit_lexicon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one lexicon and yield its rows. Sorting makes the sums independent of input order."""
    term_counts = pa.concat_batches(list(batches))
    terms, weights = _fit_term_weights(
        term_counts.sort_by([(name, "ascending") for name in ("term", "example")])
    )
    holdout_fold = term_counts["left_out"][: len(terms)]
    yield pa.record_batch({"left_out": holdout_fold, "term": terms, "weight": weights})


def _fit_term_weights(term_counts: pa.Table) -> Lexicon:
    """Maximise the penalised likelihood and return the selected terms with their weights."""
    terms, term_indices = np.unique(term_counts["term"].to_numpy(), return_inverse=True)
    counts = term_counts["occurrences"].to_numpy()
    is_toxic = term_counts["toxic"].to_numpy() == 1
    cost = (
        np.bincount(term_indices[~is_toxic], counts[~is_toxic], len(terms)) + _PENALTY
    )
    _, example_indices = np.unique(
        term_counts["example"].to_numpy()[is_toxic], return_inverse=True
    )
    term_indices = term_indices[is_toxic]
    counts = counts[is_toxic]
    toxic_doc_freq = np.bincount(term_indices, minlength=len(terms))
    # A term seen in only one toxic text does not generalize, so it gets zero weight.
    weights = _MIN_WEIGHT * (toxic_doc_freq > 1)
    for _ in range(_FIT_ITERATIONS):
        rates = (
            np.bincount(example_indices, counts * weights[term_indices])
            + _BACKGROUND_RATE
        )
        rate_gradients = 1 / np.expm1(np.minimum(rates, 12))
        gain = np.bincount(
            term_indices, counts * rate_gradients[example_indices], len(terms)
        )
        weights *= (gain / cost) ** 0.2
    is_toxic_only = (cost == _PENALTY) & (toxic_doc_freq >= _MIN_TEXTS_IF_NEVER_CLEAN)
    is_selected = (weights >= _MIN_WEIGHT) | is_toxic_only
    return terms[is_selected], np.maximum(weights[is_selected], _MIN_WEIGHT)
