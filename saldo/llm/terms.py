"""Match words, stems and phrases in texts, and select those that predict a label.

Terms use the ``spaced_words`` format: " idiot " is a whole word, and " idiot" is a stem that
matches any longer word with that prefix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.llm.tasks import make_text_udf

_STEM_LENGTHS = range(3, 9)
_MAX_WORD_LENGTH = 40
# A term's strength is the square root of its count per this many words, smoothed for short texts.
_NORMALIZATION_WORDS = 200
_SMOOTHING_WORDS = 50
# Minimum log-likelihood ratio for a term's association with positive texts to be significant.
_MIN_EVIDENCE = 7.0

_MATCHES_SCHEMA = "array<struct<term: long, strength: double>>"


@dataclass(frozen=True)
class TermOccurrences:
    """Sparse document-term matrix of strengths. A stem has one entry per distinct matching word."""

    text: np.ndarray
    term: np.ndarray
    strength: np.ndarray


class TermFinder:
    """Aho-Corasick matcher that finds any number of terms in one pass over a text."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.terms = tuple(dict.fromkeys(terms))

    def find(self, normalized_texts: Sequence[str]) -> TermOccurrences:
        """Find term occurrences in texts already normalized by ``spaced_words``."""
        matches = Counter(
            (i, term_id, text[end : text.index(" ", end)])
            for i, text in enumerate(normalized_texts if self.terms else [])
            for end, term_id in self._automaton.iter(text)
            if not text.startswith(" ", end + 1)
        )
        text_ids, term_ids = (
            np.array([match[:2] for match in matches], np.int64).reshape(-1, 2).T
        )
        lengths = np.array(
            [text.count(" ") + _SMOOTHING_WORDS for text in normalized_texts], np.int64
        )
        counts = np.fromiter(matches.values(), float)
        return TermOccurrences(
            text_ids,
            term_ids,
            np.sqrt(counts * _NORMALIZATION_WORDS / lengths[text_ids]),
        )

    def collect(self, sample: DataFrame) -> tuple[pa.Table, TermOccurrences]:
        """Collect a bounded sample (sorted by ``digest``, without ``words``) and its matches."""

        def find_terms(normalized_texts: list[str]) -> pa.Array:
            matches = self.find(normalized_texts)
            offsets = np.searchsorted(
                matches.text, np.arange(len(normalized_texts) + 1)
            ).astype(np.int32)
            entries = pa.record_batch(
                {"term": matches.term, "strength": matches.strength}
            )
            return pa.ListArray.from_arrays(offsets, entries.to_struct_array())

        matches_col = make_text_udf(sample.sparkSession, find_terms, _MATCHES_SCHEMA)(
            "words"
        )
        table = sample.withColumn("words", matches_col).toArrow().sort_by("digest")
        match_lists = table["words"].combine_chunks()
        columns = match_lists.value_parent_indices(), *match_lists.flatten().flatten()
        return table.drop_columns("words"), TermOccurrences(
            *(column.to_numpy() for column in columns)
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(self.terms):
            automaton.add_word(term, term_id)
        automaton.make_automaton()
        return automaton


def select_candidate_terms(
    sample: DataFrame, max_terms: int, min_precision: float
) -> list[str]:
    """Return the words and stems most predictive of the positive label, best first.

    ``sample`` has each text's ``words``, its probability of being ``positive`` and its ``weight``.
    A text contributes one count per distinct word matching a term, down-weighted for long texts.
    """
    word = F.col("word")
    words = F.col("words")
    positive = F.col("positive")
    count = F.least(
        F.lit(1.0), F.sqrt(_NORMALIZATION_WORDS / (F.size(words) + _SMOOTHING_WORDS))
    )
    stems = [F.when(F.length(word) > n, F.left(word, F.lit(n))) for n in _STEM_LENGTHS]
    term_stats = (
        sample.withColumn("words", F.split(F.trim(words), " "))
        .withColumns({"count": count, "words": F.array_distinct(words)})
        .withColumn("word", F.explode(words))
        .filter(F.length(word).between(1, _MAX_WORD_LENGTH))
        .withColumn("term", F.explode(F.array(F.concat(word, F.lit(" ")), *stems)))
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(
            F.expr("sum(count * positive) AS pro"),
            F.expr("sum(count * (1 - positive)) AS contra"),
            F.expr("sum(count * weight * positive) / sum(count * weight) AS precision"),
        )
    )
    base_rate = sample.agg(
        (zero_if_null(F.sum(positive)) + 1) / (F.count("*") + 2)
    ).first()[0]
    pos_count = F.col("pro")
    neg_count = F.col("contra")
    log_likelihood_ratio = sum(
        zero_if_null(
            observed * F.log(observed / (pos_count + neg_count) / expected_rate)
        )
        for observed, expected_rate in (
            (pos_count, base_rate),
            (neg_count, 1 - base_rate),
        )
    )
    top_terms = (
        term_stats.filter(
            (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (pos_count > base_rate * (pos_count + neg_count))
        )
        .filter(F.round("precision", 6) >= min_precision)
        .orderBy(
            F.round(log_likelihood_ratio, 6).desc(), F.length("term").desc(), "term"
        )
        .limit(max_terms)
    )
    return [f" {row.term}" for row in top_terms.collect()]
