"""Tests for the label model on simulated labeling functions and the classifier on held-out texts.

The insults and the fictional slurs starting with "zorg" are synthetic test data.
"""

import random

import numpy as np
import pytest

from saldo.llm.label_model import LabelModel
from saldo.llm.toxicity import THRESHOLD, ToxicityClassifier
from saldo.llm.voters import PATTERNS, LabelingFunctions, parse_lexicon_terms
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import frame

INSULTS = ["idiot", "morons", "stupid", "loser", "scum", "pathetic"]
SLURS = [f"zorg{suffix}" for suffix in ("a", "en", "ful", "ish", "ol", "ut")]


def generate_toxic_text(seed, vocabulary):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for word in rng.choices(vocabulary, k=4):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def score_texts(spark, classifier, texts):
    df = documents(spark, list(enumerate(texts)))
    scored_df = df.select("doc_id", classifier.score(spark, "text"))
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_label_model_learns_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.8], [0.1, 0.6], [0.01, 0.5], [0.3, 0.3], [0.05, 0.7]])
    votes = rng.random((len(true_labels), 5)) < rates[:, true_labels.astype(int)].T
    votes = np.c_[votes, votes[:, 1] & (rng.random(len(true_labels)) < 0.9)]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.parents.tolist() == [0, 1, 2, 3, 4, 1]
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.firing[:5, :, 0] == pytest.approx(rates, abs=0.03)
    parent_only, with_dependent = model.posterior(
        np.array([[0, 1, 0, 0, 0, 0], [0, 1, 0, 0, 0, 1]], bool)
    )
    assert with_dependent == pytest.approx(parent_only, abs=0.02)


def test_labeling_functions_match_whole_words_stems_phrases_and_patterns():
    labeling_functions = LabelingFunctions(
        {"rude": parse_lexicon_terms("scum, idiot*, shut up")}, PATTERNS
    )
    texts = ["SCUM!", "Idiots", "idiot", "shut\n up"]
    texts += ["scumble", "shut upstairs", "", "you're a joke"]

    votes = labeling_functions.unpacked(labeling_functions.vote(texts).to_numpy())

    assert votes[:, 0].tolist() == [True] * 4 + [False] * 4
    assert votes[:, labeling_functions.names.index("name_calling")].tolist() == [
        False
    ] * 7 + [True]


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    texts = [
        generate_toxic_text(n, INSULTS) + " " + generate_toxic_text(-n, SLURS)
        for n in range(100)
    ]
    texts += [generate_text(n, 160) for n in range(1000, 1500)]

    classifier = ToxicityClassifier.train(documents(spark, list(enumerate(texts))))

    held_out = [generate_toxic_text(7000, INSULTS + SLURS * 2) * 2, generate_text(7001)]
    assert (score_texts(spark, classifier, held_out) >= THRESHOLD).tolist() == [
        True,
        False,
    ]
    assert " zorg" in classifier.finder.terms


@pytest.fixture(scope="module")
def classifier(spark):
    """Train on labeled texts, including edge cases and many near-duplicates of one toxic text."""
    texts = [generate_toxic_text(n, SLURS if n % 2 else INSULTS) for n in range(120)]
    texts += [
        f"{generate_toxic_text(0, INSULTS)} harmless bystander {n}" for n in range(60)
    ]
    toxic_count = len(texts)
    texts += [generate_text(n) for n in range(1000, 1700)] + [None, ""]
    records = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    labels = [(n, int(n < toxic_count)) for n in range(len(texts)) if n % 3] + [
        (0, None),
        (None, 1),
    ]
    labels = with_conflicting_columns(
        frame(spark, {"doc_id": "bigint", "toxic": "int"}, labels * 2)
    )
    return ToxicityClassifier.train(
        documents(spark, records), labels, sample_per_class=300
    )


def test_classifies_held_out_texts_correctly(spark, classifier):
    toxic_texts = [
        generate_toxic_text(n, SLURS if n % 2 else INSULTS) for n in range(5000, 5040)
    ]
    clean_texts = [f"{generate_text(n)} harmless bystander" for n in range(6000, 6040)]

    predictions = score_texts(spark, classifier, toxic_texts + clean_texts) >= THRESHOLD

    assert predictions.tolist() == [True] * 40 + [False] * 40


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    long_text = generate_text(1, 200_000)

    scores = score_texts(
        spark, classifier, [None, "", "?!", long_text, long_text + " idiot" * 50]
    )

    assert 0 < scores[0] == scores[1] == scores[2] < 0.2
    assert scores[3] < scores[4] < 1


def test_empty_training_set_yields_neutral_score(spark):
    untrained = ToxicityClassifier.train(documents(spark, []))
    assert score_texts(spark, untrained, ["anything"]).tolist() == [0.5]
