"""Tests for language identification against a reference naive Bayes and on held-out documents."""

import re
from collections import Counter
from math import exp, log
from random import Random

import pytest

from spendloom.llm import queries
from spendloom.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_tuples

ALPHABETS = {"en": "thewinsor", "de": "schüeinrt", "ru": "привет", "zh": "你好世界𠀀"}


def ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\W\d_]", " ", f" {text.lower()} ")
    grams = (
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )
    return Counter(gram for gram in grams if gram.strip() and " " not in gram[1:-1])


def test_scores_match_unhashed_naive_bayes_posteriors(spark):
    training = {"x": ["Ab, abc a", "cab 12"], "y": ["bca cc"]}
    rows = [(None, text, lang) for lang, texts in training.items() for text in texts]
    model = fit_language_model(make_documents(spark, rows))

    def compute_log_score(lang: str) -> float:
        counts = sum(map(ngrams, training[lang]), Counter())
        total = counts.total() + 0.1 * 2**17
        log_likelihoods = (
            n * log((counts[gram] + 0.1) / total) for gram, n in ngrams("ca B").items()
        )
        return log(len(training[lang])) + sum(log_likelihoods)

    other_lang, best_lang = sorted(training, key=compute_log_score)
    prediction = identify_languages(make_documents(spark, [(1, "ca B")]), model).first()
    assert prediction.lang_pred == best_lang
    assert prediction.score == pytest.approx(
        1 / (1 + exp(compute_log_score(other_lang) - compute_log_score(best_lang)))
    )


def test_edge_case_rows(spark):
    rng = Random(1)
    rows = [
        (None, random_text(rng, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ] * 2
    rows += [(1, None, "nothing"), (2, "unlabelled", None)]
    model = fit_language_model(with_clashing_columns(make_documents(spark, rows)))
    assert model.languages == sorted(ALPHABETS)
    mostly_german = random_text(rng, 500, ALPHABETS["en"]) + random_text(
        rng, 90_000, ALPHABETS["de"]
    )
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 ... 😀", "und"),
        ("𠀀", "zh"),
        ("ПРИВЕТ", "ru"),
    ]
    expected += [(mostly_german, "de")] * 2
    input_df = with_clashing_columns(
        make_documents(spark, [(None, text) for text, _ in expected])
    )
    result_df = identify_languages(input_df, model)
    assert_extra_columns_preserved(result_df, ["lang_pred", "score"])
    assert_same_rows(result_df.select("text", "lang_pred"), expected)
    assert identify_languages(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("training", "answer"),
    [([], ("und", 0.0)), ([(1, "same", "b"), (2, "same", "a")], ("a", 0.5))],
)
def test_no_training_rows_and_tied_languages(spark, training, answer):
    model = fit_language_model(make_documents(spark, training))
    result_df = identify_languages(make_documents(spark, [(1, "same")]), model)
    assert to_tuples(result_df.select("lang_pred", "score")) == [answer]


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labelled_df = queries.read_table(spark, sample, "documents")
    result_df = (
        queries.document_languages(spark, sample)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    assert result_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
