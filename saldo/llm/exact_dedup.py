"""Exact deduplication of incoming batches against immutable snapshots.

A snapshot's index consists of buckets, which map 64-bit text digests to documents, and static
binary fuse filters over those digests. A batch's digests are checked against the filters, and only
the positives are joined to the buckets. Duplicate digests within the batch are found separately.
Texts are fetched only for these candidates and compared byte by byte, so digest collisions, which
are expected among billions of documents, never merge different texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.documents import text_or_empty
from saldo.llm.fuse_filter import FuseFilter
from saldo.llm.tasks import prepare_workers
from saldo.operators import union_all
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize, materialize_with, create_scratch_folder
from saldo.session import get_shuffle_partitions

Digest = Callable[[Column], Column]

# Each task builds or probes one filter, so this bounds task memory.
KEYS_PER_FILTER = 1_000_000

_FILTER_SCHEMA = (
    "shard int, shards int, seed int, segment_length int, fingerprints binary"
)


@dataclass(frozen=True)
class Snapshot:
    """An immutable table of ``doc_id`` and ``text``, together with its index."""

    documents: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def seal(
        cls, documents: DataFrame, folder: str, digest: Digest = F.xxhash64
    ) -> Snapshot:
        """Build the documents' index and write it to a new folder. The texts are not copied."""
        entries = documents.select(
            "doc_id", digest(text_or_empty()).cast("long").alias("digest")
        )
        return cls._seal_entries(documents, entries, folder)

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> Snapshot:
        """Load a snapshot from the documents and the index that ``seal`` wrote for them."""
        reader = documents.sparkSession.read
        buckets = reader.parquet(f"{folder}/buckets")
        filters = reader.schema(_FILTER_SCHEMA).parquet(f"{folder}/filters")
        return cls(
            documents, buckets, filters, filters.agg(F.max("shards")).first()[0] or 1
        )

    @classmethod
    def _seal_entries(
        cls, documents: DataFrame, entries: DataFrame, folder: str
    ) -> Snapshot:
        spark = documents.sparkSession
        entries.select("digest", "doc_id").dropna().write.parquet(f"{folder}/buckets")
        buckets = spark.read.parquet(f"{folder}/buckets")
        shards = max(
            math.ceil(buckets.count() / KEYS_PER_FILTER), get_shuffle_partitions(spark)
        )

        def build_filter(digests: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(digests["digest"].to_numpy())
            metadata = {
                "shards": shards,
                "seed": fuse_filter.seed,
                "segment_length": fuse_filter.segment_length,
            }
            return pa.table(
                {
                    "shard": digests["shard"][:1],
                    "fingerprints": [fuse_filter.table.tobytes()],
                }
                | {
                    name: pa.array([value], pa.int32())
                    for name, value in metadata.items()
                }
            )

        prepare_workers(spark)
        sharded_digests = (
            buckets.select("digest").distinct().withColumn("shard", _shard_id(shards))
        )
        sharded_digests.groupBy("shard").applyInArrow(
            build_filter, _FILTER_SCHEMA
        ).write.parquet(f"{folder}/filters")
        return cls.open(documents, folder)

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Return the digests that may be in the snapshot, with no false negatives.

        ``digests`` holds ``count`` distinct values. Filters are replicated when a shard would
        receive more digests than one task should hold.
        """
        num_replicas = max(math.ceil(count / (self.shards * KEYS_PER_FILTER)), 1)
        replica_id = F.pmod(F.xxhash64("digest"), F.lit(num_replicas)).cast("int")
        probes = digests.select(
            "digest", _shard_id(self.shards).alias("shard"), replica_id.alias("copy")
        )
        filters = self.filters.withColumn(
            "copy", F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        prepare_workers(digests.sparkSession)
        return (
            probes.groupBy("shard", "copy")
            .cogroup(filters.groupBy("shard", "copy"))
            .applyInArrow(_probe_filters, "digest long")
        )


def find_duplicates(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), digest: Digest = F.xxhash64
) -> DataFrame:
    """Return each batch row's ``text_sha256`` and the ``keep_id`` of its canonical document.

    ``keep_id`` is the largest id with the same text in the snapshots or, failing that, in the
    batch. ``is_stored`` is true if it is from a snapshot. See ``deduplicate`` for edge cases.
    """
    return _resolve_duplicates(
        batch, materialize(_build_index_entries(batch, digest)), snapshots
    )


def deduplicate(
    documents: DataFrame, waves: int = 2, digest: Digest = F.xxhash64
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Among identical texts, the largest ``doc_id`` is kept. The table is processed in ``waves``
    batches of roughly equal size, in descending id order. Each is checked against snapshots of the
    earlier batches, so a shuffle holds only one batch. The result does not depend on ``waves``.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows get
    the same result and each counts towards ``group_size``. A row with a null id can't be
    referenced, so it is kept in its own group with a null ``keep_id``. Other columns are ignored,
    and empty input gives empty output.
    """
    quantiles = [n / waves for n in range(1, waves)] or [0.0]
    entries, metrics = materialize_with(
        _build_index_entries(documents, digest),
        cuts=F.percentile_approx("doc_id", quantiles),
    )
    boundaries = list(metrics["cuts"] or [])[: waves - 1]
    batch_id = sum(
        ((F.col("doc_id") <= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )

    snapshots, results = [], []
    for i in range(len(boundaries) + 1):
        in_batch = F.coalesce(batch_id, F.lit(0)) == i
        batch = documents.filter(in_batch)
        results.append(
            materialize(_resolve_duplicates(batch, entries.filter(in_batch), snapshots))
        )
        if i < len(boundaries):
            new_entries = results[-1].filter("doc_id = keep_id")
            folder = create_scratch_folder(documents.sparkSession)
            snapshots.append(Snapshot._seal_entries(batch, new_entries, folder))

    resolved = union_all(results)
    group_sizes = (
        resolved.groupBy("keep_id").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(resolved, group_sizes, ["keep_id"]).select(
        "doc_id",
        "keep_id",
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _build_index_entries(documents: DataFrame, digest: Digest) -> DataFrame:
    return documents.select(
        "doc_id",
        digest(text_or_empty()).cast("long").alias("digest"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def _resolve_duplicates(
    batch: DataFrame, entries: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    digests, metrics = materialize_with(
        entries.groupBy("digest").count(), count=F.count("*")
    )
    matches = [
        materialize(
            snapshot.buckets.join(
                snapshot.screen(digests, metrics["count"]), "digest", "left_semi"
            )
        )
        for snapshot in snapshots
    ]
    duplicate_digests = digests.filter("count > 1")
    candidate_digests = union_all(
        [df.select("digest") for df in (duplicate_digests, *matches)]
    ).distinct()
    candidates = materialize(
        lookup_join(
            entries.select("doc_id", "digest"),
            candidate_digests,
            ["digest"],
            "left_semi",
        )
    )

    candidate_texts = [_fetch_texts(batch, candidates, is_stored=False)]
    for snapshot, snapshot_matches in zip(snapshots, matches, strict=True):
        candidate_texts.append(
            _fetch_texts(snapshot.documents, snapshot_matches, is_stored=True)
        )
    verified = _verify_candidates(materialize(union_all(candidate_texts)))
    return (
        entries.join(verified, ["doc_id", "text_sha256"], "left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .fillna({"is_stored": False})
    )


def _fetch_texts(
    documents: DataFrame, candidates: DataFrame, is_stored: bool
) -> DataFrame:
    matched = documents.join(candidates.select("doc_id"), "doc_id", "left_semi")
    return matched.select(
        "doc_id", text_or_empty().alias("text"), F.lit(is_stored).alias("is_stored")
    )


def _verify_candidates(texts: DataFrame) -> DataFrame:
    """Map each incoming candidate to the canonical id among documents with byte-identical text.

    Duplicates are combined before the shuffle, and the join back is salted if the texts are skewed.
    """
    canonical = texts.groupBy("text").agg(
        F.max(F.struct("is_stored", "doc_id")).alias("best")
    )
    incoming = texts.filter("NOT is_stored").select("doc_id", "text")
    return (
        lookup_join(incoming, canonical, ["text"], "inner")
        .select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.col("best.doc_id").alias("keep_id"),
            "best.is_stored",
        )
        .distinct()
    )


def _shard_id(shards: int) -> Column:
    return F.pmod(F.hash("digest"), F.lit(shards))


def _probe_filters(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(probes), bool)
    for filter_row in filters.to_pylist() if len(probes) else []:
        table = np.frombuffer(filter_row["fingerprints"], np.uint8)
        fuse_filter = FuseFilter(
            filter_row["seed"], filter_row["segment_length"], table
        )
        is_candidate |= fuse_filter.may_contain(probes["digest"].to_numpy())
    return probes.select(["digest"]).filter(is_candidate)
