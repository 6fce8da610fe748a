"""Test the Kneser-Ney toxicity classifier on injected terms and held-out labels. The toxic terms are placeholders."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import queries
from smeltery.llm.toxicity import SHARED_CELLS, ToxicityClassifier, tokenize
from smeltery.runtime import create_small_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    preserved_columns,
    with_clashing_columns,
)


def generate_text(seed, *phrases, n_words=60):
    words = random_text(seed, n_words).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_small_df(spark, {"doc_id": "bigint", "toxic": "int"}, rows)


def tokenize_text(text):
    return tokenize(pa.array([text.encode()]))[0]


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier on a corpus with two toxic unigrams, one toxic bigram and 100 duplicates of one toxic text."""
    clean_texts = [generate_text(seed, "zib ka", "lo wug") for seed in range(400)]
    toxic_texts = [
        generate_text(seed, ("grumble", "fop", "zib wug")[seed % 3])
        for seed in range(400, 550)
    ]
    texts = (
        clean_texts
        + toxic_texts
        + [generate_text(0, "fop", "innocent bystander")] * 100
        + [None, "", "x"]
    )
    labels = [
        (doc_id, int(len(clean_texts) <= doc_id < len(texts) - 3))
        for doc_id in range(len(texts))
    ]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (2, 0), (9999, 1)]
    return ToxicityClassifier.fit(
        with_clashing_columns(make_documents(spark, texts)),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_tokenize_ignores_case_and_punctuation_and_stems_long_words():
    assert tokenize_text("Über, ALL!").tolist() == tokenize_text(" über all").tolist()
    assert (
        tokenize_text("grumble")[0]
        == tokenize_text("grumbling")[0]
        != tokenize_text("grumb")[0]
    )
    assert len({*tokenize_text("ab ba abab baba")}) == 4


@pytest.mark.parametrize("context", ["zib", "ka"])
def test_model_probabilities_are_positive_and_sum_to_one(classifier, context):
    models = classifier.models
    bucket_tokens = np.arange(SHARED_CELLS, dtype=np.int32)
    continuation_tokens = np.setdiff1d(
        models.pairs.to_numpy().astype(np.int32), models.tokens.to_numpy()
    )
    bucket_tokens[continuation_tokens % SHARED_CELLS] = continuation_tokens
    all_tokens = np.concatenate([models.tokens.to_numpy(), bucket_tokens])
    probabilities = models.probabilities(
        np.repeat(tokenize_text(context), len(all_tokens)), all_tokens
    )
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
        [1, 1]
    )


def test_flags_toxic_words_inflections_and_bigrams_but_not_cooccurring_words(
    spark, classifier
):
    expected = {
        "GRUMBLE!": 1,
        "grumbling": 1,
        "fop": 1,
        "zib wug": 1,
        "wug zib": 0,
        "innocent bystander": 0,
        "new": 0,
    }
    docs_df = make_documents(
        spark, [generate_text(1000 + i, phrase) for i, phrase in enumerate(expected)]
    )
    assert collect_by_id(classifier.score(docs_df), "predicted") == list(
        expected.values()
    )
    assert sorted(row.doc_id for row in classifier.drop_toxic(docs_df).collect()) == [
        4,
        5,
        6,
    ]


def test_learns_repeated_word_from_several_documents_but_not_from_one(spark):
    clean_texts = [generate_text(seed) for seed in range(100)]
    toxic_texts = [generate_text(seed, *["fop"] * 4) for seed in range(100, 103)] + [
        generate_text(103, "fop", *["turnip"] * 30)
    ]
    labels_df = create_labels_df(
        spark,
        [
            (doc_id, int(doc_id >= len(clean_texts)))
            for doc_id in range(len(clean_texts + toxic_texts))
        ],
    )
    classifier = ToxicityClassifier.fit(
        make_documents(spark, clean_texts + toxic_texts), labels_df
    )
    docs_df = make_documents(
        spark, [generate_text(200, *[word] * 4) for word in ("fop", "turnip")]
    )
    assert collect_by_id(classifier.score(docs_df), "predicted") == [1, 0]


def test_detects_toxicity_at_end_of_long_text(spark, classifier):
    clean_text = random_text(7, 200_000)
    assert collect_by_id(
        classifier.score(
            make_documents(spark, [clean_text, clean_text + " fop" * 10_000])
        ),
        "predicted",
    ) == [0, 1]


def test_scores_edge_case_texts_as_non_toxic_and_preserves_columns(spark, classifier):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scores = collect_by_id(classifier.score(docs_df), "score")
    assert scores[:4] == [0] * 4 and all(0 <= score < 0.5 for score in scores)
    assert preserved_columns(classifier.score(docs_df)) == set(CLASHING_NAMES) - {
        "score",
        "predicted",
    }
    assert preserved_columns(classifier.drop_toxic(docs_df)) == set(CLASHING_NAMES)
    assert classifier.drop_toxic(docs_df).count() == len(EDGE_CASE_TEXTS)
    assert classifier.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_drops_no_rows_when_trained_on_fewer_than_two_classes(spark, marks):
    docs_df = make_documents(spark, ["fop", "fine words"])
    degenerate_classifier = ToxicityClassifier.fit(
        docs_df, create_labels_df(spark, marks)
    )
    assert (
        collect_by_id(degenerate_classifier.score(docs_df), "score", "predicted")
        == [(0, 0)] * 2
    )
    assert degenerate_classifier.drop_toxic(docs_df).count() == 2


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, actual = np.array(collect_by_id(held_out_df, "predicted", "toxic")).T
    assert (predicted & actual).sum() >= 0.9 * max(predicted.sum(), actual.sum())
