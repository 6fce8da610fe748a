"""Test cross-parsing against a naive substring search, and language identification on held-out documents."""

import random

import numpy as np
import pytest

from smeltery.llm import queries
from smeltery.llm.language import LanguageIdentifier, Parser
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    preserved_columns,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "su"),
    "bb": ("ak", "ol", "im", "üs"),
    "cc": ("да", "нет", "ми", "ру"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    langs = [*SYLLABLES] * 20 + ["tiny", None, "mute"]
    texts = [
        random_text(seed, 100, SYLLABLES[lang]) for seed, lang in enumerate(langs[:-3])
    ] + ["zz", "unlabelled", "123"]
    return LanguageIdentifier.fit(
        with_clashing_columns(make_documents(spark, texts, langs=langs))
    )


def count_phrases(text, reference):
    n_phrases = start = 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        n_phrases, start = n_phrases + 1, start + length
    return n_phrases


@pytest.mark.parametrize("size", [0, 1, 7, 300])
def test_phrase_counts_match_naive_longest_match_search(size):
    rng = random.Random(size)
    reference = bytes(rng.choices(b"aab c", k=size))
    texts = [bytes(rng.choices(b"aab cx", k=rng.randrange(40))) for _ in range(200)] + [
        reference[:40]
    ]
    padded = np.array([list(text.ljust(40, b"\0")) for text in texts], np.uint8).T
    assert Parser.of(reference).count_phrases(padded).tolist() == [
        count_phrases(text, reference) for text in texts
    ]


def test_predicts_language_of_unseen_documents_from_full_text(spark, identifier):
    texts = [random_text(999, 8, syllables).upper() for syllables in SYLLABLES.values()]
    texts.append(
        random_text(1, 2000, SYLLABLES["aa"])
        + " "
        + random_text(2, 20_000, SYLLABLES["bb"])
    )
    predictions = collect_by_id(
        identifier.predict(make_documents(spark, texts)), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions] == [*SYLLABLES, "bb"]
    assert all(0.99 < score <= 1 for _, score in predictions)
    assert list(identifier.parsers) == [*SYLLABLES, "tiny"]


def test_predict_marks_texts_without_letters_undetermined_and_preserves_columns(
    spark, identifier
):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15!"]
    predictions_df = identifier.predict(
        with_clashing_columns(make_documents(spark, texts))
    )
    for text, (lang, score) in zip(
        texts, collect_by_id(predictions_df, "lang_pred", "score"), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in identifier.parsers and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert preserved_columns(predictions_df) == set(CLASHING_NAMES) - {"score"}


def test_fit_learns_language_with_only_duplicate_texts(spark):
    docs_df = make_documents(
        spark, ["one text"] * 500 + ["otro texto"], langs=["en"] * 500 + ["es"]
    )
    assert list(LanguageIdentifier.fit(docs_df, max_rows=2).parsers) == ["en", "es"]


def test_predict_breaks_ties_alphabetically(spark):
    docs_df = make_documents(spark, ["same words"] * 2, langs=["second", "first"])
    assert (
        collect_by_id(
            LanguageIdentifier.fit(docs_df).predict(docs_df), "lang_pred", "score"
        )
        == [("first", 0.5)] * 2
    )


def test_fit_and_predict_handle_empty_input(spark, identifier):
    empty_df = make_documents(spark, [])
    assert collect_by_id(
        LanguageIdentifier.fit(empty_df).predict(make_documents(spark, ["word"])),
        "lang_pred",
    ) == ["und"]
    assert identifier.predict(empty_df).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    labels = collect_by_id(queries.read_table(spark, medium_dir, "documents"), "lang")
    predictions = collect_by_id(
        queries.predicted_languages(spark, medium_dir), "held_out", "lang_pred"
    )
    is_correct = [
        lang == lang_pred
        for lang, (held_out, lang_pred) in zip(labels, predictions, strict=True)
        if held_out
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98
