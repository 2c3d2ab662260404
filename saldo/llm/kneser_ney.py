"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

Spark counts the n-grams of all training texts and derives continuation counts, discounts and
context totals. Only the final model entries, capped by a budget shared across languages, are
collected to the driver. They are stored in arrays sorted by a 64-bit hash of the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.arrays import mixed, expand_ranges
from saldo.llm.letters import START, to_code_points, encode_letters
from saldo.llm.tasks import map_batches, iter_text_slices
from saldo.operators import union_all
from saldo.scratch import materialize

_CELLS_AT_ONCE = 1 << 24
_COUNTS_PER_TASK = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 10_000
_RANKING_SHARDS = 64


class _HashArray:
    """A (key, language) lookup table, sorted by key so one binary search covers all languages."""

    def __init__(
        self, keys: np.ndarray, lang_ids: np.ndarray, values: np.ndarray
    ) -> None:
        order = np.lexsort((lang_ids, keys))
        # Deduplicate contexts: each appears once per n-gram, always with the same value.
        is_duplicate = (np.diff(keys[order]) == 0) & (np.diff(lang_ids[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate))
        self.keys = keys[order]
        self._language = lang_ids[order]
        self._values = values[order].astype(np.float32)

    def look_up(
        self, keys: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return ``((key indices, language indices), values)`` for all matching entries."""
        order = np.argsort(keys)
        start, end = (
            np.searchsorted(self.keys, keys[order], side) for side in ("left", "right")
        )
        key_idx, entry_idx = expand_ranges(start, end - 1)
        return (order[key_idx], self._language[entry_idx]), self._values[entry_idx]


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities and context back-off weights for each n-gram length."""

    languages: tuple[str, ...]
    discounted: tuple[_HashArray, ...]
    back_off: tuple[_HashArray, ...]

    @classmethod
    def train(cls, texts: DataFrame, order: int, entries: int) -> CharacterModels:
        """Train one model per language from a DataFrame with ``lang`` and ``text`` columns."""
        return cls.from_counts([count_ngrams(texts, order)], order, entries)

    @classmethod
    def from_counts(
        cls, counts: Sequence[DataFrame], order: int, entries: int
    ) -> CharacterModels:
        """Build models from the combined results of one or more ``count_ngrams`` calls.

        Languages share a budget of ``entries`` n-grams per length. Nothing is pruned unless the
        budget is exceeded, in which case the largest languages keep their most frequent n-grams.
        Pruned probability mass goes to the back-off weight, so every distribution still sums to 1.
        """
        merged_df = union_all(counts).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        table = _build_model_entries(merged_df, order, entries).toArrow()
        table = table.sort_by([("lang", "ascending"), ("gram", "ascending")])
        languages = pc.unique(table["lang"])
        discounted, back_off = [], []
        for length in range(1, order + 1):
            rows = table.filter(pc.equal(pc.utf8_length(table["gram"]), length))
            ngrams = to_code_points("".join(rows["gram"].to_pylist())).reshape(
                -1, length
            )
            lang_ids = pc.index_in(rows["lang"], languages).to_numpy()
            probs = rows["share"].to_numpy()
            weights = rows["rest"].to_numpy()
            discounted.append(_HashArray(_hash_ngrams(ngrams), lang_ids, probs))
            back_off.append(_HashArray(_hash_ngrams(ngrams[:, :-1]), lang_ids, weights))
        return cls(tuple(languages.to_pylist()), tuple(discounted), tuple(back_off))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last code point | context) for each n-gram and language."""
        probs = np.full(
            (len(ngrams), len(self.languages)), 1 / _ALPHABET_SIZE, np.float32
        )
        for length in range(1, ngrams.shape[1] + 1):
            idx, weights = self.back_off[length - 1].look_up(
                _hash_ngrams(ngrams[:, -length:-1])
            )
            probs[idx] *= weights
            idx, discounted = self.discounted[length - 1].look_up(
                _hash_ngrams(ngrams[:, -length:])
            )
            probs[idx] += discounted
        return probs

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its character count."""
        order = len(self.discounted)
        codes, text_starts = encode_letters(texts, order - 1)
        bits = np.zeros((len(texts), len(self.languages)))
        chunk_size = _CELLS_AT_ONCE // (order + len(self.languages))
        for offset, ngrams, inverse in _iter_distinct_ngrams(codes, order, chunk_size):
            surprisal = (
                -np.log2(self.probabilities(ngrams)) * _ends_in_text(ngrams)[:, None]
            )
            start = np.searchsorted(text_starts, offset, "right") - 1
            end = np.searchsorted(text_starts, offset + len(inverse))
            boundaries = np.maximum(text_starts[start:end] - offset, 0)
            for lang_id, lang_surprisal in enumerate(
                np.ascontiguousarray(surprisal.T, float)
            ):
                bits[start:end, lang_id] += np.add.reduceat(
                    lang_surprisal[inverse], boundaries
                )
        char_counts = np.maximum(np.diff(text_starts, append=len(codes)) - order, 1)
        return bits / char_counts[:, None], char_counts


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mixed(hashes + column)
    return hashes


def _ends_in_text(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that end in a text character rather than leading padding."""
    return (ngrams[:, -1] != START) & (ngrams[:, -2] != START)


def _iter_distinct_ngrams(
    codes: np.ndarray, order: int, chunk_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's offset, distinct n-grams and inverse index from position to n-gram."""
    for offset in range(0, len(codes) - order + 1, chunk_size):
        chunk = codes[offset : offset + chunk_size + order - 1]
        ngrams = np.lib.stride_tricks.sliding_window_view(chunk, order)
        keys = ngrams[:, 0].astype(np.uint64)
        for column in ngrams.T[1:]:
            keys *= _HASH_MULTIPLIER
            keys += column
        encoded = pa.array(keys).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        distinct_idx = np.empty(len(encoded.dictionary), np.intp)
        distinct_idx[inverse] = np.arange(len(inverse))
        yield offset, ngrams[distinct_idx], inverse


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams of length ``order`` per language, pre-aggregating before the shuffle."""
    if order < 2:
        raise ValueError("a model needs at least one character of context")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for _, chunk in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    buffer += _count_text_ngrams(chunk, lang, order)
                    if sum(map(len, buffer)) > _COUNTS_PER_TASK:
                        yield from _sum_counts(buffer)
                        buffer = []
        if buffer:
            yield from _sum_counts(buffer)

    counts_df = map_batches(
        texts.select("lang", "text"), count, "lang string, gram string, n long"
    )
    return materialize(counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _count_text_ngrams(
    texts: list[str], lang: pa.Scalar, order: int
) -> Iterator[pa.Table]:
    codes, _ = encode_letters(texts, order - 1)
    for _, ngrams, inverse in _iter_distinct_ngrams(
        codes, order, _CELLS_AT_ONCE // (2 * order)
    ):
        strings = ngrams.view(f"U{order}").ravel()
        counts = {
            "lang": pa.repeat(lang, len(ngrams)),
            "gram": strings,
            "n": np.bincount(inverse),
        }
        yield pa.table(counts).filter(_ends_in_text(ngrams))


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()


def _max_entries_per_language(sizes: Sequence[int], entries: int) -> int:
    """Return the per-language cap under a max-min fair allocation of ``entries``."""
    for i, size in enumerate(sorted(sizes)):
        if size > (fair_share := entries // (len(sizes) - i)):
            return fair_share
        entries -= size
    return max(sizes)


def _build_model_entries(counts: DataFrame, order: int, entries: int) -> DataFrame:
    """Compute each retained n-gram's discounted probability (``share``) and back-off (``rest``).

    Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    A context has at most one row per character, which bounds the size of its window partition.
    """
    suffixes = F.array(
        *[F.right("gram", F.lit(length)) for length in range(2, order + 1)]
    )
    continuations = (
        counts.select("lang", F.explode(suffixes).alias("gram"))
        .distinct()
        .groupBy("lang", F.substring("gram", 2, order).alias("gram"))
        .agg(F.count("*").alias("n"))
    )
    ngrams = materialize(
        union_all([counts, continuations]).withColumn("length", F.length("gram"))
    )

    # Standard discount estimate n1 / (n1 + 2 n2), smoothed to stay in (0, 1) for tiny corpora.
    n1, n2 = (F.count_if(F.col("n") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    by_context = Window.partitionBy("lang", F.left("gram", F.col("length") - 1))
    retained = ngrams.withColumn("total", F.sum("n").over(by_context))
    stats = (
        ngrams.groupBy("length", "lang")
        .count()
        .groupBy("length")
        .agg(F.collect_list("count"))
    )
    limits = {
        length: _max_entries_per_language(sizes, entries)
        for length, sizes in stats.collect()
        if sum(sizes) > entries
    }
    if limits:
        limit = F.lit([limits.get(length, entries) for length in range(order + 1)])[
            F.col("length")
        ]
        for shard in (F.pmod(F.hash("gram"), F.lit(_RANKING_SHARDS)), F.lit(0)):
            by_count = Window.partitionBy("lang", "length", shard).orderBy(
                F.desc("n"), "gram"
            )
            ranked = retained.withColumn("rank", F.row_number().over(by_count))
            retained = ranked.filter(F.col("rank") <= limit)

    total = F.col("total")
    discount = F.col("discount")
    sums = {
        "kept_n": F.sum("n").over(by_context),
        "kept_grams": F.count("*").over(by_context),
    }
    return (
        retained.withColumns(sums)
        .join(F.broadcast(discounts), ["lang", "length"])
        .select(
            "lang",
            "gram",
            ((F.col("n") - discount) / total).alias("share"),
            ((total - F.col("kept_n") + discount * F.col("kept_grams")) / total).alias(
                "rest"
            ),
        )
    )
