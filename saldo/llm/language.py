"""Language identification with character language models and calibrated rejection.

Each text is assigned the language with the lowest cross-entropy, in bits per character. The
prediction is rejected if this exceeds the language's threshold, calibrated on held-out texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.kneser_ney import CharacterModels, count_ngrams
from saldo.llm.letters import has_letter
from saldo.llm.tasks import make_text_udf
from saldo.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_CALIBRATION_MODULUS = 8
# Languages with fewer distinct texts than this need all of them for training.
_MIN_TEXTS_FOR_HOLDOUT = 16
# Cross-entropy varies between texts; below roughly this length, sampling noise also matters.
_SHORT_TEXT_CHARS = 500
# Always allow this many bits above the mean, even if the calibration set has low variance.
_MIN_MARGIN = 0.5

_PREDICTION_SCHEMA = (
    "lang string, score double, cross_entropy double, characters long, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with each language's mean cross-entropy and a shared rejection margin."""

    models: CharacterModels
    usual_bits: np.ndarray
    margin: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = 4,
        entries: int = 1_000_000,
        false_rejection_rate: float = 0.001,
    ) -> LanguageIdentifier:
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

        Languages share a budget of ``entries`` n-grams per length, which bounds the broadcast size
        at 32 bytes per entry. One text in eight is held out, along with its duplicates, to
        calibrate the margin so that at most about ``false_rejection_rate`` of such texts are
        rejected. The final models are trained on all texts, without deduplication.
        """
        texts = documents.select(F.col("lang").cast("string"), "text").filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        digest = F.xxhash64("text")
        sizes = (
            texts.groupBy("lang")
            .agg(F.approx_count_distinct(digest))
            .take(MAX_LANGUAGES + 1)
        )
        if len(sizes) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {MAX_LANGUAGES} values, which can't all be languages"
            )
        can_hold_out = F.col("lang").isin(
            [lang for lang, size in sizes if size >= _MIN_TEXTS_FOR_HOLDOUT]
        )
        is_holdout = can_hold_out & (digest % _CALIBRATION_MODULUS == 0)

        counts = [
            count_ngrams(texts.filter(split), order)
            for split in (~is_holdout, is_holdout)
        ]
        initial_models = CharacterModels.from_counts(counts[:1], order, entries)
        uncalibrated = cls(
            initial_models, np.full(len(initial_models.languages), np.inf), _MIN_MARGIN
        )
        calibrated = uncalibrated._calibrated(
            texts.filter(is_holdout), false_rejection_rate
        )

        models = CharacterModels.from_counts(counts, order, entries)
        means = dict(zip(initial_models.languages, calibrated.usual_bits, strict=True))
        mean_bits = np.array(
            [means.get(language, np.inf) for language in models.languages]
        )
        return cls(models, mean_bits, calibrated.margin)

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with ``lang``, ``score``, ``cross_entropy`` and ``rejected``.

        The score ranges from 0 to 1 and is normalised over all languages plus an unknown class;
        rejected texts score below 0.5. Ties are broken by language name. Null texts and texts
        without letters are labelled ``und``, score 0 and are rejected. If no languages were
        trained, all other texts are also ``und`` but are not rejected. Predictions of a language
        with too few texts to calibrate are never rejected either. Each row is scored independently
        on its full text, regardless of length, and other columns are unaffected.
        """
        broadcast_identifier = spark.sparkContext.broadcast(self)

        def identify(texts: list[str]) -> pa.Array:
            return broadcast_identifier.value._verdicts(texts)

        return make_text_udf(spark, identify, _PREDICTION_SCHEMA)(text)

    def _verdicts(self, texts: Sequence[str]) -> pa.Array:
        has_letters = np.array([has_letter(text) for text in texts], bool)
        bits, char_counts = self.models.cross_entropies(texts)
        best = np.zeros(len(texts), int)
        min_bits = np.zeros(len(texts))
        score = np.zeros(len(texts))
        threshold = np.inf
        if self.models.languages:
            best = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            threshold = self.usual_bits[best] + self.margin * np.sqrt(
                1 + _SHORT_TEXT_CHARS / char_counts
            )
            # Adjacent characters are correlated, so scale by the square root of the text length.
            logits = (min_bits[:, None] - np.c_[bits, threshold]) * np.sqrt(
                char_counts
            )[:, None]
            score = np.exp2(-np.logaddexp2.reduce(logits, axis=1))
        names = pa.array([*self.models.languages, UNDETERMINED])
        return pa.record_batch(
            {
                "lang": names.take(np.where(has_letters, best, len(names) - 1)),
                "score": np.where(has_letters, score, 0.0),
                "cross_entropy": pa.array(
                    min_bits, mask=~has_letters | (min_bits == 0)
                ),
                "characters": char_counts,
                "rejected": ~has_letters | (min_bits > threshold),
            }
        ).to_struct_array()

    def _calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        prediction = self.identify(holdout_df.sparkSession, "text").alias("verdict")
        predictions_df = materialize(
            holdout_df.select(F.col("lang").alias("label"), prediction)
        )
        correct_df = predictions_df.filter("label = verdict.lang").select("verdict.*")
        means = dict(
            correct_df.groupBy("lang").agg(F.round(F.avg("cross_entropy"), 6)).collect()
        )
        if not means:
            return self

        mean_by_lang = F.create_map(
            *[F.lit(item) for pair in means.items() for item in pair]
        )
        scale = F.sqrt(1 + _SHORT_TEXT_CHARS / F.col("characters"))
        residual = (F.col("cross_entropy") - mean_by_lang[F.col("lang")]) / scale
        # Rounding limits the distinct values the exact percentile holds in memory. The normal
        # approximation guards against samples too small to estimate the quantile.
        quantile = F.percentile(F.ceil(residual * 100) / 100, 1 - false_rejection_rate)
        normal_tail = F.round(
            NormalDist().inv_cdf(1 - false_rejection_rate) * F.stddev(residual), 2
        )
        margin = correct_df.agg(
            F.greatest(quantile, normal_tail, F.lit(_MIN_MARGIN))
        ).first()[0]
        mean_bits = np.array(
            [means.get(language, np.inf) for language in self.models.languages]
        )
        return replace(self, usual_bits=mean_bits, margin=margin)
