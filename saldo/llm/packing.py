"""Pack tokenised documents into context windows that each match a target mixture of sources.

Each source has a queue of its documents in input order. In each round of deficit round-robin, a
queue is credited with its share of one window, emits as many whole tokens as its credit allows and
carries the remainder into the next round. An exhausted queue's share is redistributed to the
others. The resulting token stream is split into windows.

After any round, the number of tokens a queue has emitted is its total credit rounded down. This can
be computed without simulating earlier rounds, so each task positions its documents independently,
with the same deficits as a sequential pass. A task only needs the per-source token counts of the
preceding partitions, so token ids aren't shuffled as long as that table can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import expand_ranges
from saldo.llm.bpe import ID_BYTES, Encoder, serialize_token_ids
from saldo.llm.tasks import map_batches, iter_text_slices
from saldo.operators.joins import lookup_join
from saldo.operators.running import with_running_total
from saldo.scratch import materialize
from saldo.session import create_small_dataframe

CONTEXT_LENGTH = 2048

_DOCUMENT_SCHEMA = "doc_id long, source string, doc_tokens long"
_QUEUED_DOCUMENT_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, ids binary, stretch long, ahead_in_stretch long"
)
_PIECE_SCHEMA = f"{_DOCUMENT_SCHEMA}, start long, length long, sequence_id long, offset long, ids binary"


def pack_mixture(
    documents: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    shares: Mapping[str | None, float] | None = None,
    own_queues: int = 256,
    encode: Encoder | None = None,
) -> DataFrame:
    """Split documents (``doc_id``, ``source``, binary ``ids``) into pieces assigned to windows.

    A piece holds ``length`` ids from position ``start`` of a document with ``doc_tokens`` tokens,
    and is placed at ``offset`` in window ``sequence_id``. Every id belongs to exactly one piece,
    and every window but the last is full. Sort the input to fix or randomise the order within each
    queue. If ``encode`` is given, documents provide ``text`` instead of ``ids``, which saves a
    Python worker per task.

    ``shares`` maps sources to their fraction of a window. Unlisted sources split the remainder in
    proportion to their sizes, so by default all queues are exhausted together. The ``own_queues``
    largest unlisted sources each get a dedicated queue. The rest, too small to contribute more
    than a few tokens per window, share one queue.

    A null source is treated as a regular source. Duplicate rows and rows with a null ``doc_id`` are
    all packed, and a document without token ids produces no pieces. A long document spans as many
    windows as it needs. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    shares = dict(shares or {})
    if any(share <= 0 for share in shares.values()):
        raise ValueError(
            "shares must be positive; filter out the sources that you don't want"
        )
    spark = documents.sparkSession
    indexed_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text" if encode else "ids").alias("content"),
        F.monotonically_increasing_id().alias("row"),
    )
    assign_segments = partial(
        _assign_queue_segments, encode or partial(pa.array, type=pa.binary())
    )
    encoded_df = materialize(
        map_batches(indexed_df, assign_segments, _QUEUED_DOCUMENT_SCHEMA)
    ).filter("doc_tokens > 0")
    segment_size = F.sum("doc_tokens").alias("size")
    segments_df = materialize(encoded_df.groupBy("stretch", "source").agg(segment_size))
    sources, sizes, weights = _plan_queues(segments_df, shares, own_queues)
    if not sizes:
        return spark.createDataFrame([], _PIECE_SCHEMA)
    schedule = DeficitSchedule(sizes, weights, context_length)

    queue_lookup_df = create_small_dataframe(
        spark, list(enumerate(sources)), {"queue": "int", "own_source": "string"}
    )
    queued_df = segments_df.join(
        F.broadcast(queue_lookup_df), F.expr("source <=> own_source"), "left"
    )
    segment_offsets_df = with_running_total(
        queued_df.fillna({"queue": len(sources)}), "queue", ["stretch"], F.col("size")
    ).selectExpr("stretch", "queue", "running_total - size AS ahead_of_stretch")
    positioned_df = lookup_join(
        encoded_df, materialize(segment_offsets_df), ["stretch"]
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, ids in iter_text_slices(batch["ids"]):
                yield _split_into_pieces(batch[row_slice], b"".join(ids), schedule)

    return map_batches(positioned_df, split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per window with its ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A partial window is padded unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        context_length
    )
    padding = F.unhex(
        F.repeat(
            F.lit(serialize_token_ids(pad_id).hex()),
            (padded_length - n_tokens).cast("int"),
        )
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.concat(ids, padding).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


class DeficitSchedule:
    """Deficit round-robin schedule over weighted queues that can be evaluated at any round."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], context_length: int
    ) -> None:
        self.window = context_length
        self._sizes = np.array(sizes)
        self._weights = np.array(weights, float)
        self._rounds = sum(sizes) // context_length + 1
        # Each queue's credit is its weight times a shared level. The level rises faster whenever a
        # queue is exhausted, so the total credit per round stays at one window.
        self._levels = np.r_[0, np.sort(self._sizes / self._weights)]
        self._credited = np.minimum(
            self._sizes, np.outer(self._levels, self._weights)
        ).sum(axis=1)

    def handed_out(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue has emitted after the given number of rounds."""
        total_credit = rounds * self.window
        queue_credit = (
            np.interp(total_credit, self._credited, self._levels) * self._weights[queue]
        )
        size = self._sizes[queue]
        return np.where(
            total_credit < self._sizes.sum(),
            np.minimum(queue_credit.astype(np.int64), size),
            size,
        )

    def round_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return the zero-based round that emits the token at ``token_offset`` in its queue."""
        round_idx = np.zeros(len(token_offset), np.int64)
        for bit in reversed(range(self._rounds.bit_length())):
            candidate = round_idx + (1 << bit)
            round_idx = np.where(
                self.handed_out(queue, candidate) <= token_offset, candidate, round_idx
            )
        return round_idx

    def turn_start(self, queue: np.ndarray, round_idx: np.ndarray) -> np.ndarray:
        """Return how many tokens all queues have emitted before a queue's turn in a round."""
        all_queues = range(len(self._sizes))
        return sum(
            self.handed_out(other, round_idx + (other < queue)) for other in all_queues
        )


def _assign_queue_segments(
    encode: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode documents and assign each a queue segment and a token offset within it.

    A segment (the ``stretch`` column) holds one partition's documents from one source and is
    identified by its first row id.
    """
    state_by_source: dict[str | None, tuple[int, int]] = {}
    for batch in batches:
        for row_slice, contents in iter_text_slices(batch["content"]):
            chunk, ids = batch[row_slice], encode(contents)
            sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            segment_ids = np.array(chunk["row"])
            offsets = np.zeros_like(sizes)
            for i, source in enumerate(chunk["source"].to_pylist()):
                segment_ids[i], offsets[i] = state_by_source.get(
                    source, (segment_ids[i], 0)
                )
                state_by_source[source] = segment_ids[i], offsets[i] + sizes[i]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "source": chunk["source"],
                    "doc_tokens": sizes,
                    "ids": ids,
                }
                | {"stretch": segment_ids, "ahead_in_stretch": offsets}
            )


def _plan_queues(
    segments: DataFrame, shares: dict[str | None, float], own_queues: int
) -> tuple[list[str | None], list[int], list[float]]:
    """Return the sources with a dedicated queue, and the sizes and weights of all queues.

    The shared queue, if there is one, comes last.
    """
    source = F.col("source")
    has_share = F.coalesce(source.isin(list(shares.keys() - {None})), F.lit(False))
    has_share |= source.isNull() & F.lit(None in shares)
    top_sources = (
        segments.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .orderBy(has_share.desc(), F.desc("size"), "source")
        .limit(len(shares) + own_queues)
        .collect()
    )
    sources = [row.source for row in top_sources]
    sizes = [row["size"] for row in top_sources]
    if len(top_sources) == len(shares) + own_queues:
        if shared_queue_size := segments.agg(F.sum("size")).first()[0] - sum(sizes):
            sizes.append(shared_queue_size)
    weights = [shares[name] for name in sources if name in shares]
    remaining_share = 1 - sum(shares.values())
    unlisted_sizes = sizes[len(weights) :]
    if unlisted_sizes and remaining_share <= 1e-9:
        raise ValueError(
            "the shares leave nothing for the sources that they don't name"
        )
    return (
        sources,
        sizes,
        weights
        + [remaining_share * size / sum(unlisted_sizes) for size in unlisted_sizes],
    )


def _split_into_pieces(
    documents: pa.RecordBatch, ids: bytes, schedule: DeficitSchedule
) -> pa.RecordBatch:
    queue, size = documents["queue"].to_numpy(), documents["doc_tokens"].to_numpy()
    doc_offset = (
        documents["ahead_of_stretch"].to_numpy()
        + documents["ahead_in_stretch"].to_numpy()
    )

    # Split into one run per document and round, then into one piece per run and window.
    doc_idx, round_idx = expand_ranges(
        *(
            schedule.round_of(queue, offset)
            for offset in (doc_offset, doc_offset + size - 1)
        )
    )
    queue, doc_offset, size = queue[doc_idx], doc_offset[doc_idx], size[doc_idx]
    emitted_before = schedule.handed_out(queue, round_idx)
    run_queue_offset = np.maximum(emitted_before, doc_offset)
    run_length = (
        np.minimum(schedule.handed_out(queue, round_idx + 1), doc_offset + size)
        - run_queue_offset
    )
    run_start = (
        schedule.turn_start(queue, round_idx) + run_queue_offset - emitted_before
    )
    run_end = run_start + run_length
    context_length = schedule.window

    last_sequence_id = np.where(run_length, (run_end - 1) // context_length, -1)
    run_idx, sequence_id = expand_ranges(run_start // context_length, last_sequence_id)
    position = np.maximum(run_start[run_idx], sequence_id * context_length)
    length = np.minimum(run_end[run_idx], (sequence_id + 1) * context_length) - position
    start = (run_queue_offset - doc_offset)[run_idx] + position - run_start[run_idx]

    # Pieces are in the same order as their ids, so the id buffer only needs new offsets.
    byte_offsets = (np.r_[0, np.cumsum(length)] * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    doc_metadata = documents.select(["doc_id", "source", "doc_tokens"]).take(
        doc_idx[run_idx]
    )
    return pa.record_batch(
        dict(zip(doc_metadata.column_names, doc_metadata.columns, strict=True))
        | {
            "start": start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": position % context_length,
        }
        | {"ids": pa.Array.from_buffers(pa.binary(), len(length), buffers)}
    )
