import random

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from fleetvitals.llm.terms import term_counts
from tests.llm.corpus import ENGLISH_SYLLABLES, SPANISH_SYLLABLES, generate_text, table
from tests.support import values

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate synthetic (text, label) pairs; every third text is corrupted in one of four ways and labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        lambda words: " ".join(word.upper() + "?!" for word in words),
        lambda words: " ".join(word + rng.choice(["~~", "^^", "@@"]) for word in words),
        lambda words: " ".join(words[:2] * len(words)),
        lambda words: " > ".join(words),
    ]
    texts = [
        generate_text(
            rng,
            rng.randint(30, 200),
            rng.choice([ENGLISH_SYLLABLES, SPANISH_SYLLABLES]),
        )
        for _ in range(count)
    ]
    return [
        (text, 1) if i % 3 else (rng.choice(corruptions)(text.split()), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(400, seed=1))
    documents_df = table(spark, "doc_id bigint, text string", enumerate(texts))
    return fit_quality_model(
        documents_df, table(spark, LABELS_SCHEMA, enumerate(labels)), max_examples=300
    )


def test_held_out_accuracy_with_capped_training_sample(model, documents):
    texts, labels = zip(*generate_labelled_texts(200, seed=2))
    scores = [
        score for _, score in values(score_quality(documents(enumerate(texts)), model))
    ]
    assert len(model.labels) == 300
    assert np.mean((np.array(scores) >= 0.5) == labels) >= 0.97


def test_score_is_similarity_weighted_knn_vote(model):
    texts = pa.array([text for text, _ in generate_labelled_texts(30, seed=3)])
    expected = []
    for vector in model.space.place(term_counts(texts)):
        neighbours = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[
            :150
        ]
        expected.append(
            sum(cosine * label for cosine, label in neighbours)
            / sum(cosine for cosine, _ in neighbours)
        )
    np.testing.assert_allclose(model.scores(texts, neighbours=150), expected)


def test_edge_case_rows_are_scored_and_filtered(model, documents):
    good_text = generate_text(random.Random(4), 80)
    long_text = generate_text(random.Random(5), 300_000)
    df = documents(
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, good_text),
            (4, good_text),
            (4, good_text),
            (5, long_text),
        ]
    )
    assert values(score_quality(df, model)) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 1),
    ]
    filtered_df = filter_by_quality_score(df, model, 0.3)
    assert filtered_df.columns == df.columns
    assert values(filtered_df, "doc_id", "score") == [
        (doc_id, "clash") for doc_id in (None, 4, 4, 5)
    ]
    assert values(score_quality(documents([]), model)) == []


def test_tied_neighbours_all_vote_and_invalid_labels_are_ignored(spark, documents):
    df = documents(
        [*((doc_id, "Same text.") for doc_id in (1, 1, 2, 3, 4, 5, 6, None)), (7, None)]
    )
    invalid_labels = [(5, None), (6, 7), (7, 1), (None, 1), (9, 1)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(1, 1), (2, 0), (2, 0), (3, 0), (4, 0), *invalid_labels]
    )
    scores = fit_quality_model(df, labels_df).scores(
        pa.array(["Same text."]), neighbours=1
    )
    np.testing.assert_allclose(scores, [0.25])


def test_score_is_neutral_without_labels(spark, documents):
    df = documents([(1, "Some text.")])
    assert values(
        score_quality(df, fit_quality_model(df, table(spark, LABELS_SCHEMA, [])))
    ) == [(1, 0.5)]
