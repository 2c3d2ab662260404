"""Detect licences by looking up the digest of a text's canonical form.

Canonicalisation removes differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, comment and list markers, copyright lines and spelling variants. Any change in wording
produces a different digest, so a modified licence never matches the original.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.known_licenses import iter_license_texts
from saldo.llm.tasks import make_text_udf
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize
from saldo.session import create_small_dataframe

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Require a symbol or year after "copyright", since a wrapped line may also start with that word.
_COPYRIGHT_LINE = re.compile(
    r"\W*?(?:©|\(c\) *\d{4}|all rights reserved\W*$"
    r"|(?:portions )?copyright\b:? *(?:©|\(c\)|\d{4}|[<\[{]y))"
)
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= +[^\d\s])")
_WORD = re.compile(r"[^\W_]+")


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's ``canonical_sha256``, ``notices`` and full-text match ``license_id``.

    ``notices`` is the sorted list of licences that match an entire line. ``catalog`` has
    ``license_id`` and ``text`` columns and defaults to the built-in catalog. If licences share a
    canonical text, the smallest ID is used. Only digests are joined and shuffled, never texts.

    Null, empty and wordless texts match nothing, and long texts are never truncated. The result has
    one row per ID and canonical text, even for duplicate rows and null IDs. Other columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    catalog = build_default_catalog(spark) if catalog is None else catalog
    full_text = F.array_join("lines", "")
    lookup_df = materialize(
        catalog.select("license_id", canonical_lines(spark, "text").alias("lines"))
        .filter(F.size("lines") > 0)
        .groupBy(_digest(full_text).alias("digest"))
        .agg(F.min("license_id").alias("match"))
    )
    digests_df = (
        documents.select("doc_id", canonical_lines(spark, "text").alias("lines"))
        .withColumn("whole", _digest(full_text))
        .select(
            "doc_id",
            "whole",
            F.array_prepend(F.transform("lines", _digest), F.col("whole")),
        )
        .toDF("doc_id", "whole", "digests")
    )
    # Materialize because the join rereads the digests if the catalog is too large to broadcast.
    digests_df = materialize(digests_df).selectExpr(
        "doc_id", "whole", "posexplode(digests) (line, digest)"
    )
    is_full_text = F.col("line") == 0
    match = F.col("match")
    return (
        lookup_join(digests_df, lookup_df, ["digest"])
        .groupBy("doc_id", F.lower(F.hex("whole")).alias("canonical_sha256"))
        .agg(
            F.get(F.collect_set(F.when(is_full_text, match)), 0).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~is_full_text, match))).alias("notices"),
        )
    )


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of common licences (with and without titles), headers and notices."""
    return create_small_dataframe(
        spark, list(iter_license_texts()), {"license_id": "string", "text": "string"}
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a directory with one ``<license_id>.txt`` file per licence."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(name, "value")
        .toDF("license_id", "text")
    )


def canonical_lines(spark: SparkSession, text: Column | str) -> Column:
    """Return an array of non-empty canonical lines, which concatenate to the canonical text."""

    def canonicalize_batch(texts: list[str]) -> pa.Array:
        return pa.array(map(_canonicalize_lines, texts), pa.list_(pa.string()))

    return make_text_udf(spark, canonicalize_batch, "array<string>")(text)


def _canonicalize_lines(text: str) -> list[str]:
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace("&", " and ")
        .splitlines()
    ):
        if not _COPYRIGHT_LINE.match(line):
            marker = _LIST_MARKER.match(line)
            words = _WORD.findall(line, marker.end() if marker else 0)
            lines.append("".join(map(EQUIVALENT_SPELLINGS.get, words, words)))
    return [line for line in lines if line]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
