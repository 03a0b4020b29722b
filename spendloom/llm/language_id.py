"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams in the labelled texts are counted per task and aggregated by Spark, and the log probability
matrix is broadcast. Its shape is languages by hash buckets, regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import (
    build_character_tables,
    decode_code_points,
    map_texts,
    slice_by_bytes,
    struct_array,
    text_bytes,
)
from spendloom.llm.columns import expand_struct, columns_except
from spendloom.llm.hashing import GOLDEN_32

UNDETERMINED = "und"
MAX_MODEL_BYTES = 2**28


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, each with a log prior and a row of log probabilities by hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def fit_language_model(
    training_df: DataFrame,
    max_order: int = 3,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` using n-grams of 1 to ``max_order`` characters.

    Rows with a null in either column are dropped, and duplicate rows are all counted. Empty input
    produces a model with no languages. Raises ``ValueError`` if the matrix would exceed
    ``MAX_MODEL_BYTES``.
    """
    valid_df = training_df.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes()
    )
    max_languages = MAX_MODEL_BYTES // (8 << bucket_bits)
    document_counts = dict(
        valid_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(document_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer bucket_bits")
    languages = sorted(document_counts)
    count_partition = partial(
        _count_ngrams, languages=languages, max_order=max_order, bits=bucket_bits
    )
    cell_counts = (
        valid_df.mapInArrow(count_partition, "cell BIGINT, count BIGINT")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bucket_bits), float(smoothing))
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    priors = np.array([document_counts[language] for language in languages], float)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_probabilities, max_order
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and its posterior probability ``score``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties resolve to the first language in sort order. Rows are scored
    independently, so duplicates get the same prediction. Empty input returns an empty DataFrame.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    max_order = model.max_order

    def make_batch_fn():
        return partial(
            _predict,
            LanguageModel(languages, log_priors, broadcast_weights.value, max_order),
        )

    prediction = map_texts(
        make_batch_fn, "lang_pred STRING, score DOUBLE", text_bytes()
    )
    return documents.select(
        *columns_except(documents, ["lang_pred", "score"]), expand_struct(prediction)
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with non-letters set to 0, and each text's offset."""
    code_points, offsets = decode_code_points(texts)
    characters, lowercase = build_character_tables(code_points)
    return (lowercase * np.strings.isalpha(characters))[code_points], offsets


def _iter_ngram_matrices(
    letters: np.ndarray, offsets: np.ndarray, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix per n-gram order, as CSR column indices and row offsets.

    An n-gram is counted if it contains a letter and has non-letters only at its ends. N-grams never
    span two texts because each text is surrounded by separators.
    """
    is_letter = letters != 0
    hashes = (letters + np.uint32(1)) * GOLDEN_32
    is_valid = is_letter
    for order in range(1, max_order + 1):
        if order > 1:
            hashes = (hashes[:-1] + letters[order - 1 :] + np.uint32(1)) * GOLDEN_32
        if order == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif order > 2:
            is_valid = is_valid[:-1] & is_letter[order - 2 : -1]
        positions = np.flatnonzero(is_valid)
        buckets = (hashes[positions] >> (32 - bits)).astype(np.intp)
        yield buckets, np.searchsorted(positions, offsets)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's non-zero n-gram counts, keyed by flattened matrix index."""
    counts = defaultdict(partial(np.zeros, 1 << bits, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_bytes(texts):
                for buckets, _ in _iter_ngram_matrices(
                    *_normalize_letters(texts[row_slice]), max_order, bits
                ):
                    counts[language] += np.bincount(buckets, minlength=1 << bits)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        cells = (languages.index(language) << bits) + nonzero_buckets
        yield pa.record_batch({"cell": cells, "count": bucket_counts[nonzero_buckets]})


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        letters, offsets = _normalize_letters(texts)
        log_joint = np.tile(model.log_priors, (len(texts), 1))
        bits = model.log_probabilities.shape[1].bit_length() - 1
        for buckets, row_offsets in _iter_ngram_matrices(
            letters, offsets, model.max_order, bits
        ):
            nonempty_rows = np.flatnonzero(np.diff(row_offsets))
            for language_index, weights in enumerate(model.log_probabilities):
                log_joint[nonempty_rows, language_index] += np.add.reduceat(
                    weights[buckets], row_offsets[nonempty_rows]
                )
        has_letters = np.maximum.reduceat(letters, offsets[:-1]) > 0
        log_joint = log_joint[has_letters]
        labels[has_letters] = np.array(model.languages, object)[
            log_joint.argmax(axis=1)
        ]
        scores[has_letters] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)
