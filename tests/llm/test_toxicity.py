"""Tests for toxicity features on hand-computed cases and the model on held-out texts. All toxic text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.toxicity import RESULT_COLUMNS, fit_toxicity, score_toxicity
from spendloom.llm.toxicity_features import FEATURES, Featurizer
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, to_tuples

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["zyxwung", "zyxwerei", "qovvix", "idiot", "scum"]


def extract_features(*texts: str) -> list[dict[str, float]]:
    featurizer = Featurizer(np.empty(0, np.int64), np.empty(0))
    return [
        dict(zip(FEATURES, row))
        for row in featurizer(pa.array([t.encode() for t in texts]))
    ]


def make_text(rng: Random, is_toxic: bool) -> str:
    words = random_words(rng, rng.randint(20, 120))
    words += rng.choices(TOXIC_WORDS, k=is_toxic * (2 + len(words) // 40))
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(n, make_text(rng, n % 4 == 0)) for n in range(600)]
    rows += [(600, None), (601, ""), (None, "no id"), rows[0]]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [(600, 0), (601, 0)]
    labels += [(None, 1), (1, None), (0, 1), (9999, 1)]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    return fit_toxicity(
        docs_df,
        with_clashing_columns(create_df(spark, LABEL_SCHEMA, labels)),
        max_examples=500,
    )


def test_obfuscated_and_elongated_words_match_lexicon():
    plain, obfuscated, benign = extract_features(
        "stupid idiot", "STUUUPID 1d!ot", "in 2013 die Welt, see!"
    )
    assert plain["insult_density"] == obfuscated["insult_density"] == 1
    assert (
        min(
            obfuscated[f"{name}_rate"]
            for name in ("capital", "look_alike", "drawn_out")
        )
        > 0
    )
    assert benign["abusive_words"] == benign["look_alike_rate"] == 0


def test_proximity_decays_with_distance_and_does_not_cross_documents():
    features = extract_features(
        "you idiot", "you are an idiot", "well done you", "idiot"
    )
    assert [row["second_person_proximity"] for row in features] == [1, 1 / 3, 0, 0]


def test_detects_learned_words_in_unseen_texts(spark, model):
    rng = Random(2)
    rows = [(n, make_text(rng, n % 2 == 1)) for n in range(200)]
    predictions = score_toxicity(make_documents(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in predictions) >= 196


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = Random(3)
    long_text = random_text(rng, 60_000)
    toxic_text = f"{long_text} {' '.join(rng.choices(TOXIC_WORDS, k=3000))}"
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 \x00"),
        (4, long_text),
        (None, toxic_text),
        (None, toxic_text),
    ]
    scored_df = score_toxicity(
        with_clashing_columns(make_documents(spark, rows)), model
    )
    assert_extra_columns_preserved(scored_df, RESULT_COLUMNS)
    predictions = to_tuples(scored_df.orderBy("doc_id").select("score", "predicted"))
    assert [predicted for _, predicted in predictions] == [1, 1, 0, 0, 0, 0]
    assert predictions[0] == predictions[1] and predictions[2] == predictions[3]
    assert all(0 <= score <= 1 for score, _ in predictions)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert (
        to_tuples(scored_df.select("score", "predicted")) == [(score, int(score))] * 2
    )


def test_two_examples_are_enough_to_fit(spark):
    docs_df = make_documents(spark, [(1, "some words"), (2, "idiot")])
    model = fit_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, [(1, 0), (2, 1)]), n_trees=2
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_query_is_accurate_on_held_out_labels(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    accuracy, recall = held_out_df.selectExpr(
        "avg(int(predicted = toxic))", "avg(predicted) FILTER (WHERE toxic = 1)"
    ).first()
    assert accuracy > 0.95 and recall > 0.8
