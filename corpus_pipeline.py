"""Pipeline that turns raw documents into packed training windows.

Each stage takes the previous stage's output and the source table directory. All stages except the
last filter documents and preserve their schema. Each result is materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage.

Edge cases: documents whose text is null, empty or has no letters are dropped in the first stage.
A null ``lang`` only excludes a document from training, and a null ``source`` is treated as a
separate source. A document without an id is filtered and packed, but never dropped as a duplicate.
Both deduplication stages collapse duplicate rows. Texts are never truncated, extra columns of any
name pass through, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import exact_dedup, queries, simhash, toxicity
from saldo.llm.documents import filter_kept_documents
from saldo.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the corpus."""
    _, prediction = queries.build_language_columns(docs)
    return docs.filter(~prediction["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the documents and the ``labels`` table, then drop documents scored as toxic."""
    _, score = queries.build_toxicity_columns(
        docs, queries.read(spark, sf_dir, "labels")
    )
    return docs.filter(score < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return filter_kept_documents(docs, exact_dedup.deduplicate(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    components = simhash.near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )
    return filter_kept_documents(
        docs, components.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments packed into full windows that preserve the source mix."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
