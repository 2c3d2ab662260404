"""Run each operator on a directory of ``<name>.parquet`` tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    licenses,
    packing,
    simhash,
    style_tree,
)
from saldo.llm.bpe import BpeColumns, token_count, get_tokenizer_path
from saldo.llm.language import LanguageIdentifier
from saldo.llm.toxicity import THRESHOLD, ToxicityClassifier

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1
SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4

# DuckDB SQL equivalent of exact_duplicates().
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, by the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with the id to keep, the largest among its exact duplicates."""
    return exact_dedup.deduplicate(read(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the known licence each document matches and the licence notices it contains."""
    licenses_df = licenses.scan_licenses(read(spark, tables_dir, "documents"))
    return licenses_df.withColumn("notices", F.array_join("notices", " "))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in windows that match the corpus's source mixture."""
    return pack_documents(read(spark, tables_dir, "documents"))


def pack_documents(
    documents: DataFrame, tokenizers_dir: str | None = None
) -> DataFrame:
    """Tokenise documents, append the end-of-document id, pack them and checksum the pieces."""
    bpe = BpeColumns(
        documents.sparkSession, get_tokenizer_path(PACKING_TOKENIZER, tokenizers_dir)
    )
    pieces_df = packing.pack_mixture(documents, encode=bpe.encoder(DOCUMENT_END_ID))
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""
    bpe = BpeColumns(spark, get_tokenizer_path(WORD_TOKENIZER, tokenizers_dir))
    encoded_df = read(spark, tables_dir, "documents").select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each conversation once per participant, with that participant as the assistant."""
    examples_df = chat.rotate_perspectives(read(spark, tables_dir, "conversations"))
    return examples_df.withColumn("trained_chars", chat.trained_chars())


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    articles_df = style_tree.extract_main_text(read(spark, tables_dir, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    documents_df = read(spark, tables_dir, "documents")
    groups_df = simhash.near_duplicates(documents_df, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    documents_df = read(spark, tables_dir, "documents")
    is_held_out, score = build_toxicity_columns(
        documents_df, read(spark, tables_dir, "labels")
    )
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def build_toxicity_columns(
    documents: DataFrame, labels: DataFrame
) -> tuple[Column, Column]:
    """Fit a classifier on the training split and return the holdout flag and score columns."""
    is_held_out = in_fold(1, folds=3)
    classifier = ToxicityClassifier.train(documents.filter(~is_held_out), labels)
    return is_held_out, classifier.score(documents.sparkSession, "text")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the representative kept for its group."""
    return embedding_dedup.find_near_duplicates(read(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents_df = read(spark, tables_dir, "documents")
    is_held_out, prediction = build_language_columns(documents_df)
    return documents_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.cross_entropy",
        "verdict.rejected",
    )


def build_language_columns(documents: DataFrame) -> tuple[Column, Column]:
    """Fit an identifier on the training split and return the holdout and prediction columns."""
    is_held_out = in_fold(2, folds=4)
    identifier = LanguageIdentifier.train(documents.filter(~is_held_out))
    return is_held_out, identifier.identify(documents.sparkSession, "text")
