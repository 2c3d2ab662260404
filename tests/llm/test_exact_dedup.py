"""Test fuse filters and snapshots, and compare exact deduplication with grouping by text."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import exact_dedup
from saldo.llm.documents import filter_kept_documents
from saldo.llm.exact_dedup import Snapshot, deduplicate, find_duplicates
from saldo.llm.fuse_filter import FuseFilter
from tests.llm.support import documents, generate_text
from tests.support import as_multiset, rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000)

    fuse_filter = FuseFilter.of(np.r_[keys[:size], keys[: size // 2]])

    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.5 / 256
    assert fuse_filter.table.nbytes < 1.2 * size + 400


def reference_exact_dedup(records):
    for doc_id, text in records:
        matching_ids = [
            n for n, other in records if n is not None and (other or "") == (text or "")
        ]
        keep_id, group_size = (
            (None, 1) if doc_id is None else (max(matching_ids), len(matching_ids))
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, group_size, doc_id == keep_id, digest


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    long_text = generate_text(0, 50_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "b",
        "a ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        *["hot"] * 5,
    ]
    records = [
        (n, rng.choice([*texts, f"single {n}"]))
        for n in rng.sample(range(-99, 999), 150)
    ]
    records += [
        (1000, long_text + "a"),
        (1001, long_text + "b"),
        (-1000, long_text + "a"),
    ]
    return [*records, *records[:3], (None, "hot"), (None, None)]


def test_keeps_largest_id_per_text(spark, records):
    assert as_multiset(deduplicate(documents(spark, records)).collect()) == as_multiset(
        reference_exact_dedup(records)
    )


def test_hash_collisions_do_not_merge_different_texts(spark, records, no_broadcast):
    result_df = deduplicate(documents(spark, records), waves=3, digest=F.length)
    assert as_multiset(result_df.collect()) == as_multiset(
        reference_exact_dedup(records)
    )


def test_deduplicates_batch_against_reopened_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 50)
    stored_dfs = [
        documents(spark, [(1, "old"), (2, "old")]),
        documents(spark, [(3, "older")]),
    ]
    for n, df in enumerate(stored_dfs):
        Snapshot.seal(df, f"{tmp_path}/{n}")
    snapshots = [
        Snapshot.open(df, f"{tmp_path}/{n}") for n, df in enumerate(stored_dfs)
    ]
    batch_df = documents(
        spark, [(10, "old"), (11, "older"), (12, "new"), (13, "new"), (14, "one")]
    )

    actual = rows(
        find_duplicates(batch_df, snapshots), "doc_id", "keep_id", "is_stored"
    )

    assert actual[:2] == [(10, 2, True), (11, 3, True)]
    assert actual[2:] == [(12, 13, False), (13, 13, False), (14, 14, False)]
    digests_df = (
        spark.range(2000).toDF("digest").union(snapshots[1].buckets.select("digest"))
    )
    assert 1 <= snapshots[1].screen(digests_df, 2001).count() < 10


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(documents(spark, [])).collect() == []


def test_kept_documents_are_unique_and_retain_all_columns(spark):
    docs_df = documents(spark, [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, "b")])
    keep_flags_df = docs_df.withColumn("kept", F.col("doc_id") > 1)

    result_df = filter_kept_documents(docs_df, keep_flags_df)

    assert result_df.columns == docs_df.columns
    assert rows(result_df, "doc_id", "kept") == [
        (None, "extra"),
        (2, "extra"),
        (3, "extra"),
    ]
