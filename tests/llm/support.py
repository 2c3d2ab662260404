"""Helpers for building small test corpora. All texts, IDs and sources are synthetic."""

import random

from tests.support import frame

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
SYLLABLES = {
    "aa": "ka ki ku ta to ra ri na no mi ya shi".split(),
    "bb": "sch ein ung ver lich keit ach ü ö ber tz".split(),
    "cc": "ción ado ll ñ os que mente ez rr ó".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest node count kept keep_id component_id fingerprint row stretch queue label votes score "
    "verdict host cuts cell identity part speaker lines ids _salt"
).split()


def generate_text(seed, num_words=80, syllables=SYLLABLES["aa"]):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, records):
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, records).coalesce(3))


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its component by propagating labels until convergence."""
    labels = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
