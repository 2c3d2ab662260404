"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a non-zero vector of radius + 1 bits. Each such vector ``v`` defines a
mask of the positions whose vector has an odd dot product with ``v``. Two near-duplicate
fingerprints differ in at most ``radius`` positions, whose vectors can't span the whole space, so
some ``v`` has an even dot product with all of them. Its mask excludes every differing bit, so the
pair shares a bucket and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm.groups import UnionFind, find_connected_components
from saldo.llm.passages import split_passages
from saldo.llm.tasks import map_groups, make_text_udf
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize, materialize_with

FINGERPRINT_BITS = 64
HASH_SEED = 42
# The number of masks doubles each time the radius increases by one.
MAX_RADIUS = 7

_SHINGLES_PER_BATCH = 1 << 15
_SAMPLES_PER_HOT_BUCKET = 16


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, crowd: int = 2048
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its component's smallest id.

    Fingerprints are linked if their Hamming distance is at most ``radius``. They are deduplicated
    before the search, so exact duplicates add no search cost. Hot buckets of about ``crowd`` or
    more fingerprints are split with a second set of covering masks over their masked-out bits,
    which leaves a quarter of the bits unconstrained. Splitting does not affect the result.

    Null and empty texts have fingerprint 0 and are linked as usual. Long texts are not truncated.
    Duplicate rows get the same result. A row with a null ``doc_id`` is linked as usual but never
    supplies a component id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    fingerprint_col = fingerprint(documents.sparkSession, "text", shingle_words).alias(
        "node"
    )
    fingerprints_df = materialize(documents.select("doc_id", fingerprint_col))
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components_df = find_connected_components(
        nodes_df, _find_spanning_edges(nodes_df.select("node"), radius, crowd)
    )
    duplicates_df = nodes_df.filter("copies > 1").select("node", "first_id")
    groups_df = (
        components_df.union(duplicates_df)
        .groupBy("node")
        .agg(F.min("component_id").alias("component_id"))
    )
    return lookup_join(fingerprints_df, groups_df, ["node"]).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = 4
) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    Words are split on ASCII whitespace and only A to Z are lowercased. A bit is set if it is set in
    over half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """

    def simhash(texts: list[str]) -> pa.Array:
        return pa.array([_simhash(text, shingle_words) for text in texts], pa.int64())

    return make_text_udf(spark, simhash, "long")(text)


def build_covering_masks(
    radius: int, free_bits: int = (1 << FINGERPRINT_BITS) - 1
) -> list[int]:
    """Build masks over ``free_bits`` such that, for any ``radius`` bits, one mask excludes all."""
    vectors = range(1, 1 << (radius + 1))
    positions = [bit for bit in range(FINGERPRINT_BITS) if free_bits >> bit & 1]
    return [
        sum(
            ((bit_vector & v).bit_count() & 1) << bit
            for bit, bit_vector in zip(positions, cycle(vectors))
        )
        for v in vectors
    ]


def _shingles_by_passage(
    text: str, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles per passage, carrying words over so no shingle is lost at a boundary."""
    words, word_count = [], 0
    for passage in split_passages(text):
        new_words = passage.encode().lower().split()
        words, word_count = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, word_count + len(new_words)
        yield zip(*[islice(words, i, None) for i in range(shingle_words)])
    if 0 < word_count < shingle_words:
        yield [words]


def _simhash(text: str, shingle_words: int) -> int:
    shingles = map(
        b" ".join, chain.from_iterable(_shingles_by_passage(text, shingle_words))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while len(hash_batch := np.array(list(islice(hashes, _SHINGLES_PER_BATCH)), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


def _find_spanning_edges(nodes: DataFrame, radius: int, crowd: int) -> DataFrame:
    """Return edges spanning each component of distinct fingerprints linked within ``radius``."""
    masks = build_covering_masks(radius)
    buckets_df = _assign_buckets(nodes, _masks_to_literal(masks))

    # The sample only identifies hot buckets to split; every fingerprint is still searched.
    sample_modulus = max(crowd // _SAMPLES_PER_HOT_BUCKET, 1)
    sample_df = buckets_df.filter(F.xxhash64("node") % sample_modulus == 0)
    hot_buckets_df, metrics = materialize_with(
        sample_df.groupBy("bucket")
        .count()
        .filter(F.col("count") * sample_modulus >= crowd),
        buckets=F.count("*"),
    )
    if metrics["buckets"]:
        flagged_df = lookup_join(buckets_df, hot_buckets_df, ["bucket"])
        refined_masks = [
            [mask | submask for submask in build_covering_masks(radius, ~mask)]
            for mask in masks
        ]
        bucket_masks = F.array(*map(_masks_to_literal, refined_masks))[F.col("mask_no")]
        sub_buckets_df = _assign_buckets(
            flagged_df.filter("count IS NOT NULL"), bucket_masks
        )
        buckets_df = (
            flagged_df.filter("count IS NULL").drop("count").unionByName(sub_buckets_df)
        )

    def build_edges(
        rows: pa.Table, bucket_starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield _link_buckets(rows["node"].to_numpy(), bucket_starts, radius)

    return map_groups(
        buckets_df.select("bucket", "node"),
        ["bucket"],
        build_edges,
        "src long, dst long",
    )


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    exploded_df = nodes.select("node", F.posexplode(masks).alias("mask_no", "mask"))
    return exploded_df.select("node", "mask_no", bucket.alias("bucket"))


def _masks_to_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _link_buckets(
    nodes: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return edges that connect the matches.

    Comparisons are vectorised across buckets, one row offset at a time.
    """
    bucket_sizes = np.diff(bucket_starts, append=len(nodes))
    bucket_ends = np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    union_find = UnionFind(len(unique_nodes))
    bits = nodes.view(np.uint64)
    rows = np.arange(len(nodes))
    for offset in range(1, bucket_sizes.max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius
        ]
        union_find.link(node_idx[matched_rows], node_idx[matched_rows + offset])
    roots = unique_nodes[union_find.roots(np.arange(len(unique_nodes)))]
    return pa.record_batch({"src": unique_nodes, "dst": roots}).filter(
        unique_nodes != roots
    )
