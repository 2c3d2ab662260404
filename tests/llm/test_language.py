"""Test Kneser-Ney models against the textbook definition, and language ID on held-out texts."""

import math
from collections import Counter

import numpy as np
import pytest

from saldo.llm import kneser_ney
from saldo.llm.kneser_ney import CharacterModels
from saldo.llm.language import LanguageIdentifier
from saldo.llm.letters import to_code_points, spaced_words
from tests.llm.support import SYLLABLES, documents, generate_text

ALPHABET_SIZE = 10_000
TEXTS = [generate_text(n, 30) for n in range(5)]


def trigrams(text):
    padded = "\2\2" + spaced_words([text])[0]
    return [padded[n : n + 3] for n in range(1, len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def train(spark, entries):
    return CharacterModels.train(
        documents(spark, [(1, t, "aa") for t in TEXTS]), 3, entries
    )


def test_normalizes_text_to_lowercase_words():
    texts = ["", "12 !", "Ab,  c\x02D", "E\N{COMBINING ACUTE ACCENT}ж"]
    assert spaced_words(texts) == [" ", " ", " ab c d ", " éж "]


def test_cross_entropy_matches_reference_across_chunks(spark, monkeypatch):
    counts = Counter(ngram for text in TEXTS for ngram in trigrams(text))
    texts = [generate_text(9, 20), "x", "Kaki, zwölf!"]
    monkeypatch.setattr(kneser_ney, "_CELLS_AT_ONCE", 28)

    entropies, _ = train(spark, entries=1000).cross_entropies(texts)

    log_losses = [
        [-math.log2(reference_probability(counts, g)) for g in trigrams(t)]
        for t in texts
    ]
    assert entropies[:, 0] == pytest.approx(
        [np.mean(losses) for losses in log_losses], rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    models = train(spark, entries=12)
    for context in (" k", "ka", "zz"):
        ngrams = np.c_[
            np.tile(to_code_points(context), (ALPHABET_SIZE, 1)),
            np.arange(ALPHABET_SIZE),
        ]
        assert models.probabilities(ngrams.astype(np.uint32)).sum() == pytest.approx(
            1, abs=1e-4
        )
    assert max(len(table.keys) for table in models.discounted) <= 12 + 1


def predict_languages(spark, identifier, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    predictions_df = docs_df.select("doc_id", identifier.identify(spark, "text"))
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    languages = ["aa", "bb"] * 150
    records = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    records += [(None, None, "aa"), (1, "123", "dd"), (2, "abc", None), *records[:5]]
    return LanguageIdentifier.train(documents(spark, records))


def test_identifies_language_of_unseen_texts_of_any_length(spark, identifier):
    cases = [
        (lang, num_words)
        for lang in ("aa", "bb")
        for num_words in (2, 10, 10, 100, 200_000)
    ]

    predictions = predict_languages(
        spark, identifier, [generate_text(-n, n, SYLLABLES[lang]) for lang, n in cases]
    )

    assert identifier.models.languages == ("aa", "bb")
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    unknown_lang_texts = [
        generate_text(1, 50, SYLLABLES["cc"]),
        "Совсем другой алфавит",
    ]

    predictions = predict_languages(
        spark, identifier, [None, "", "12 + 3 !", *unknown_lang_texts]
    )

    assert all(row.rejected and row.score < 0.5 for row in predictions)
    assert [row.lang == "und" for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_final_models_include_calibration_texts(spark):
    texts = [generate_text(n, 10) for n in range(80)]
    counts = Counter(ngram for text in texts for ngram in trigrams(text))

    classifier = LanguageIdentifier.train(
        documents(spark, [(1, t, "aa") for t in texts]), order=3
    )

    entropies, _ = classifier.models.cross_entropies([generate_text(99, 20)])
    log_losses = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in trigrams(generate_text(99, 20))
    ]
    assert entropies[0, 0] == pytest.approx(np.mean(log_losses), rel=1e-5)
    assert np.isfinite(classifier.usual_bits).all()


@pytest.mark.parametrize("shortage", [0, 10])
def test_reallocates_unused_entry_budget_from_small_languages(spark, shortage):
    records = [(1, text, "aa") for text in TEXTS] + [
        (2, "x", f"z{n}") for n in range(20)
    ]
    required_entries = len(
        {(lang, ngram) for _, text, lang in records for ngram in trigrams(text)}
    )

    classifier = LanguageIdentifier.train(
        documents(spark, records), 3, required_entries - shortage
    )

    assert len(classifier.models.discounted[2].keys) == required_entries - shortage


def test_breaks_ties_by_language_name(spark):
    classifier = LanguageIdentifier.train(
        documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    )
    assert predict_languages(spark, classifier, ["same"])[0][:2] == ("aa", 0.5)


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    classifier = LanguageIdentifier.train(documents(spark, []))

    predictions = predict_languages(spark, classifier, ["words", None])

    assert [(row.lang, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, classifier, []) == []
