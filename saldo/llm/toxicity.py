"""Toxicity scoring with weak supervision (Ratner et al., "Snorkel", 2017).

Lexicon and regex labeling functions vote on every training text. A generative label model estimates
each function's reliability from the votes and assigns every text a probability of being toxic. A
logistic regression on words and stems is trained on these soft labels, so it also learns terms that
no labeling function covers. Ground-truth labels are optional: they are used to mine additional
lexicons and to anchor the label model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.documents import text_or_empty
from saldo.llm.label_model import LabelModel
from saldo.llm.letters import spaced_words
from saldo.llm.tasks import make_text_udf
from saldo.llm.terms import TermOccurrences, TermFinder, select_candidate_terms
from saldo.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, parse_lexicon_terms
from saldo.operators import union_all
from saldo.scratch import materialize, materialize_with

THRESHOLD = 0.7

_MIN_LEXICON_PRECISION = 0.6
_MIN_FEATURE_PRECISION = 0.5
# A mined term must occur in at least _NEW_TEXTS toxic texts that are each covered by fewer than
# _EXPLAINED_BY previously mined terms.
_NEW_TEXTS, _EXPLAINED_BY = 3, 3

_RIDGE, _LASSO = 1.0, 1.0
_SHARED_RIDGE_PENALTY = 0.01
_GRADIENT_STEPS = 1000


@dataclass(frozen=True)
class ToxicityClassifier:
    """Term weights and a bias, with the labeling functions and label model used to train them."""

    finder: TermFinder
    weights: np.ndarray
    bias: float
    voters: LabelingFunctions
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        sample_per_class: int = 10_000,
        max_terms: int = 4_000,
    ) -> ToxicityClassifier:
        """Train on rows of ``doc_id`` and ``text``, with optional ``toxic`` labels for those ids.

        The votes and the label model cover all documents. Lexicon mining and the regression use at
        most ``sample_per_class`` texts per class and learn at most ``max_terms`` terms. Texts are
        deduplicated and their labels averaged, and null labels are ignored. With no training
        texts, every score is 0.5.
        """
        spark = documents.sparkSession
        texts = documents.select(
            "doc_id", "text", F.xxhash64(text_or_empty()).alias("digest")
        )
        if labels is None:
            labels = texts.select("doc_id", F.lit(None).alias("toxic")).limit(0)
        valid_labels = labels.select(
            "doc_id", F.col("toxic").cast("double").alias("label")
        ).dropna()
        labeled_texts = texts.join(valid_labels, "doc_id")
        gold_labels = materialize(
            labeled_texts.groupBy("digest").agg(F.avg("label").alias("label"))
        )

        seed_lexicons = {
            name: parse_lexicon_terms(entries) for name, entries in lexicons.items()
        }
        mined_lexicons = _mine_lexicons(
            _sample_by_class(texts, gold_labels, sample_per_class), max_terms
        )
        labeling_functions = LabelingFunctions(seed_lexicons | mined_lexicons, patterns)
        votes_col = make_text_udf(spark, labeling_functions.vote, "long")("text").alias(
            "votes"
        )
        votes = materialize(
            texts.select("digest", votes_col)
            .distinct()
            .join(gold_labels, "digest", "left")
        )
        label_model, posteriors = _infer_soft_labels(votes, labeling_functions)

        sample = _sample_by_class(texts, posteriors, sample_per_class)
        lexicon_terms = labeling_functions.finder.terms
        finder = TermFinder(
            [
                *lexicon_terms,
                *select_candidate_terms(sample, max_terms, _MIN_FEATURE_PRECISION),
            ]
        )
        in_lexicon = np.arange(len(finder.terms)) < len(lexicon_terms)
        return cls(
            finder,
            *_fit_logistic_regression(*finder.collect(sample), in_lexicon),
            labeling_functions,
            label_model,
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating long texts.

        A null or empty text scores the same as one with no matching terms. Rows are scored
        independently, so duplicates get the same score, and other columns are unaffected.
        """
        finder = self.finder
        weights = self.weights
        bias = self.bias

        def toxicity(texts: list[str]) -> pa.Array:
            matches = finder.find(spaced_words(texts))
            return pa.array(_predict_probabilities(matches, weights, bias, len(texts)))

        return make_text_udf(spark, toxicity, "double")(text)


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, sample_per_class: int
) -> DataFrame:
    """Return the ``words`` of each class's lowest-digest texts, weighted to represent the class."""
    is_toxic = F.col("label") >= 0.5
    labels, class_counts = materialize_with(
        labels, toxic=F.count_if(is_toxic), other=F.count_if(~is_toxic)
    )
    weights = [
        max(class_counts[name] / sample_per_class, 1.0) for name in ("toxic", "other")
    ]
    sampled_labels = union_all(
        labels.filter(in_class)
        .orderBy("digest")
        .limit(sample_per_class)
        .withColumn("weight", F.lit(weight / min(weights)))
        for in_class, weight in zip((is_toxic, ~is_toxic), weights, strict=True)
    ).withColumnRenamed("label", "positive")

    def normalize_texts(chunk: list[str]) -> pa.Array:
        return pa.array(spaced_words(chunk), pa.string())

    words_col = make_text_udf(texts.sparkSession, normalize_texts, "string")(
        "text"
    ).alias("words")
    deduplicated = (
        texts.drop("doc_id").join(F.broadcast(sampled_labels), "digest").distinct()
    )
    return materialize(deduplicated.select("digest", "positive", "weight", words_col))


def _mine_lexicons(sample: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Greedily select high-precision words and stems that together cover the toxic texts.

    Counting only texts that aren't yet covered avoids selecting incidental words from a toxic text
    with many near-duplicates.
    """
    finder = TermFinder(
        select_candidate_terms(sample, max_terms, _MIN_LEXICON_PRECISION)
    )
    table, matches = finder.collect(sample)
    is_toxic = table["positive"].to_numpy() >= 0.5
    sample_weight = table["weight"].to_numpy()
    coverage = np.zeros(len(table), int)
    text_ids_by_term = np.split(
        matches.text[np.argsort(matches.term)], np.cumsum(np.bincount(matches.term))
    )
    mined: list[str] = []
    for term, text_ids in zip(finder.terms, text_ids_by_term):
        text_ids = text_ids[coverage[text_ids] < _EXPLAINED_BY]
        toxic_ids = text_ids[is_toxic[text_ids]]
        is_precise = (
            sample_weight[toxic_ids].sum()
            >= _MIN_LEXICON_PRECISION * sample_weight[text_ids].sum()
        )
        overlaps = any(
            term.startswith(other) or other.startswith(term) for other in mined
        )
        if is_precise and len(set(toxic_ids)) >= _NEW_TEXTS and not overlaps:
            mined.append(term)
            coverage[toxic_ids] += 1
    words = [term for term in mined if term.endswith(" ")]
    return {
        "mined_words": words,
        "mined_stems": [term for term in mined if term not in words],
    }


def _infer_soft_labels(
    votes: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with each text's known label, or else its posterior."""
    vote_counts = (
        votes.groupBy("votes", F.round("label").alias("label")).count().toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    patterns, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    model = LabelModel.fit(labeling_functions.unpacked(patterns), counts, labels)
    patterns = np.unique(patterns)
    posterior = model.posterior(labeling_functions.unpacked(patterns))
    posteriors = pa.table({"votes": patterns, "posterior": posterior})
    with_posteriors = votes.join(
        F.broadcast(votes.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, with_posteriors.select(
        "digest", F.coalesce("label", "posterior").alias("label")
    )


def _fit_logistic_regression(
    sample: pa.Table, matches: TermOccurrences, in_lexicon: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to soft labels by accelerated projected gradient descent.

    Terms flagged in ``in_lexicon`` have a shared weight in addition to their own. A lexicon term
    that is absent from the sample gets only the shared weight.
    """
    targets = sample["positive"].to_numpy()
    sample_weight = sample["weight"].to_numpy()

    def sum_by_parameter(per_text: np.ndarray) -> np.ndarray:
        per_term = np.bincount(
            matches.term, per_text[matches.text] * matches.strength, len(in_lexicon)
        )
        return np.r_[per_term, per_term[in_lexicon].sum(), per_text.sum()]

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, float]:
        return parameters[:-2] + parameters[-2] * in_lexicon, float(parameters[-1])

    ridge = np.r_[
        np.full(len(in_lexicon), _RIDGE), _SHARED_RIDGE_PENALTY, _SHARED_RIDGE_PENALTY
    ]
    lasso = np.r_[np.full(len(in_lexicon), _LASSO), 0, 0]
    lower_bounds = np.r_[np.zeros(len(in_lexicon) + 1), -np.inf]
    # An upper bound on the curvature gives each parameter its own safe step size.
    row_sums = 1 + np.bincount(
        matches.text, matches.strength * (1 + in_lexicon[matches.term]), len(sample)
    )
    curvature = sum_by_parameter(sample_weight * row_sums) / 4 + ridge

    current = lookahead = np.zeros(len(ridge))
    for step in range(_GRADIENT_STEPS):
        error = (
            _predict_probabilities(matches, *unpack_parameters(lookahead), len(sample))
            - targets
        )
        gradient = sum_by_parameter(sample_weight * error) + ridge * lookahead + lasso
        previous = current
        current = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = current + step / (step + 3) * (current - previous)
    return unpack_parameters(current)


def _predict_probabilities(
    matches: TermOccurrences, weights: np.ndarray, bias: float, num_texts: int
) -> np.ndarray:
    logits = bias + np.bincount(
        matches.text, matches.strength * weights[matches.term], num_texts
    )
    return (1 + np.tanh(logits / 2)) / 2
