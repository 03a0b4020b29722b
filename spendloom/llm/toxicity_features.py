"""Vectorized extraction of dense features for toxicity scoring.

Texts are normalized first: they are lowercased, leetspeak inside words is decoded and elongated
letters are collapsed, so that ``ST00PID`` and ``stuuupid`` can be looked up like ordinary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa

from spendloom.llm.batches import (
    build_character_tables,
    decode_code_points,
    find_parent_indices,
    find_in_sorted,
    find_true_runs,
)
from spendloom.llm.hashing import GOLDEN_64, splitmix64_mix, span_hashes

# Common English abusive words by category. Other words and languages are learned from labels.
WORD_LISTS = {
    "insult": """buffoon clown coward creep cretin degenerate disgusting dumb fool freak idiot
        idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly
        vermin worthless""",
    "profanity": "arse asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit",
    "threat": "choke hate hurt kill murder punch shoot stab strangle",
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself u ur du dich dir dein deine euch tu toi ton ta tes vous
    votre tú te ti tus usted ustedes"""
# Characters substituted for letters. The last two are also used to end sentences or add emphasis.
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasiu"))
STEM_LENGTHS = range(4, 8)

FEATURES = (
    *(f"{category}_density" for category in WORD_LISTS),
    "learned_density",
    "abusive_words",
    "abusive_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "look_alike_rate",
    "drawn_out_rate",
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Hashed word tokens for a batch of texts.

    ``whole`` holds each word's hash and ``rows`` the index of its text. ``terms`` holds the hashes
    of whole words and their stems, and ``term_words`` maps each term to its word index. ``styles``
    holds the per-text rates for the last five features.
    """

    whole: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    term_words: np.ndarray
    styles: list[np.ndarray]


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    code_points, offsets = decode_code_points(texts)
    characters, lowercase_table = build_character_tables(code_points)
    is_letter = np.strings.isalpha(characters)[code_points]
    after_letter = np.roll(is_letter, 1)
    before_letter = np.roll(is_letter, -1)
    is_leetspeak = np.isin(characters, list(LEETSPEAK_MAP))[code_points] & np.where(
        (code_points == ord("!")) | (code_points == ord("*")),
        after_letter & before_letter,
        after_letter | before_letter,
    )
    lowercase_table[list(map(ord, LEETSPEAK_MAP))] = list(
        map(ord, LEETSPEAK_MAP.values())
    )
    letters = lowercase_table.astype(np.uint16)[code_points] * (
        is_letter | is_leetspeak
    )
    is_repeat = (letters == np.roll(letters, 1)) & (letters != 0)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    style_masks = (
        np.strings.isupper(characters)[code_points],
        code_points == ord("!"),
        np.isin(characters, list(punctuation))[code_points],
        is_leetspeak,
        is_elongated,
    )
    style_rates = [count_per_text(mask) / np.diff(offsets) for mask in style_masks]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_elongated), offsets)
    letters = letters[~is_elongated]
    starts, lengths = find_true_runs(letters != 0, offsets)
    word_hashes = span_hashes(letters.view(np.uint8), 2 * starts, 2 * lengths).view(
        np.int64
    )
    terms = zip(
        (word_hashes, np.arange(len(word_hashes))),
        *_hash_stems(letters, starts, lengths),
    )
    return TokenizedTexts(
        word_hashes,
        find_parent_indices(offsets, starts),
        *map(np.concatenate, terms),
        style_rates,
    )


def _hash_stems(
    letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the prefix hashes and indices of words at least that long."""
    word_indices = np.arange(len(starts))
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        long_enough = np.flatnonzero(
            lengths[word_indices] >= max(length, STEM_LENGTHS.start)
        )
        word_indices = word_indices[long_enough]
        hashes = (
            hashes[long_enough] + letters[starts[word_indices] + length - 1]
        ) * GOLDEN_64
        if length in STEM_LENGTHS:
            yield splitmix64_mix(hashes).view(np.int64), word_indices


def hash_word_list(word_list: str) -> np.ndarray:
    """Return the sorted, distinct whole-word hashes of a whitespace-separated word list."""
    return np.unique(tokenize_words(pa.array([word_list.encode()])).whole)


class Featurizer:
    """Computes ``FEATURES`` with a learned lexicon of sorted ``terms`` and their ``weights``."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self._terms, self._weights = terms, weights
        self._lists = [hash_word_list(word_list) for word_list in WORD_LISTS.values()]
        self._second_person = hash_word_list(SECOND_PERSON)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        tokens = tokenize_words(texts)

        def sum_per_text(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(tokens.rows[word_indices], weights, minlength=len(texts))

        word_list_matches = [
            find_in_sorted(terms, tokens.whole)[0] for terms in self._lists
        ]
        term_indices, lexicon_indices = find_in_sorted(self._terms, tokens.terms)
        lexicon_matches = tokens.term_words[term_indices]
        abusive_matches = np.unique(
            np.concatenate([*word_list_matches, lexicon_matches])
        )
        second_person_matches = find_in_sorted(self._second_person, tokens.whole)[0]
        n_words = np.maximum(np.bincount(tokens.rows, minlength=len(texts)), 1)
        return np.column_stack(
            [
                *(sum_per_text(matches) / n_words for matches in word_list_matches),
                sum_per_text(lexicon_matches, self._weights[lexicon_indices]) / n_words,
                sum_per_text(abusive_matches),
                sum_per_text(abusive_matches) / n_words,
                sum_per_text(second_person_matches) / n_words,
                sum_per_text(
                    abusive_matches,
                    _inverse_distance_to_targets(
                        abusive_matches, second_person_matches, tokens.rows
                    ),
                ),
                *tokens.styles,
            ]
        )


def _inverse_distance_to_targets(
    word_indices: np.ndarray, target_indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest target in the same text, or 0 if none."""
    if not len(target_indices):
        return np.zeros(len(word_indices))
    nearest = target_indices.take(
        np.searchsorted(target_indices, word_indices) - [[0], [1]], mode="clip"
    )
    return (
        (rows[nearest] == rows[word_indices])
        / np.maximum(abs(nearest - word_indices), 1)
    ).max(axis=0)
