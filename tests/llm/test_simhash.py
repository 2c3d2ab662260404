"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from saldo.llm import simhash
from saldo.llm.groups import UnionFind
from tests.llm.support import reference_connected_components, documents, generate_text
from tests.support import as_multiset


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    differences = np.bitwise_or.reduce(bits, axis=1)
    masks = simhash.build_covering_masks(4)

    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31
    assert min(mask.bit_count() for mask in masks) >= 32


def test_union_find_merges_chains_regardless_of_edge_order():
    union_find = UnionFind(1000)
    shuffled_nodes = np.random.default_rng(0).permutation(998)
    for batch in np.array_split(shuffled_nodes, 7):
        union_find.link(batch + 2, batch)
    assert union_find.roots(np.arange(1000)).tolist() == [0, 1] * 500


@pytest.mark.parametrize("crowd", [2048, 8])
def test_clusters_match_brute_force(spark, crowd):
    rng = random.Random(0)
    texts = [generate_text(n) for n in range(40)]
    words = generate_text(99, 300).split()
    for n in range(120):
        edited = words.copy() if n % 2 else words
        edited[rng.randrange(300)] = f"edit{n}"
        texts.append(" ".join(edited))
    texts += [
        None,
        "",
        " \x0b\n",
        "A b",
        "a\tB",
        "a\xa0b",
        "É",
        "é",
        generate_text(7, 40_000),
        texts[0],
    ]
    records = [*enumerate(texts), (0, texts[0])]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, edges)

    result_df = simhash.near_duplicates(
        documents(spark, [*records, (None, "")]), crowd=crowd
    )

    assert sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 100
    assert as_multiset(
        (n, fingerprint % 2**64, group) for n, fingerprint, group in result_df.collect()
    ) == as_multiset(
        [
            *[(n, fingerprints[n], component_ids[n]) for n, _ in records],
            (None, 0, texts.index(None)),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
