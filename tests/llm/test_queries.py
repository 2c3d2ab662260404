"""Tests for the built-in corpus queries and the pipeline, using sample tables and edge cases."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from saldo.llm import queries
from saldo.llm.bpe import serialize_token_ids, get_tokenizer_path
from saldo.scratch import materialize
from tests.llm.support import SYLLABLES, documents, generate_text
from tests.support import as_multiset, frame, rows


@pytest.fixture(scope="module")
def stored(sample_tables):
    def read_column_by_id(table_name, column):
        table = pq.read_table(f"{sample_tables()}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))

    return read_column_by_id


def test_exact_duplicates_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert as_multiset(
        queries.exact_duplicates(spark, sample_tables()).collect()
    ) == as_multiset(expected)


def test_token_digests_match_tokenizers_library(spark, sample_tables, stored):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in stored("documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            serialize_token_ids(*ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert as_multiset(
        queries.bpe_round_trip(spark, sample_tables()).collect()
    ) == as_multiset(expected)


def test_packed_pieces_cover_all_document_tokens(spark, sample_tables, stored):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in stored("documents", "text").items()
    }

    offsets = Counter()
    for doc_id, start, length, checksum, *_ in rows(
        queries.packed_pieces(spark, sample_tables())
    ):
        assert start == offsets[doc_id]
        assert checksum == zlib.crc32(
            serialize_token_ids(*tokens_by_doc[doc_id][start : start + length])
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}


def test_main_text_matches_article_content(spark, sample_tables, stored):
    actual = dict(
        rows(queries.page_main_text(spark, sample_tables()), "page_id", "text")
    )
    for page_id, page in stored("pages", "html").items():
        article = re.sub("<.*?>", " ", re.search("(?s)<article>.*</article>", page)[0])
        assert actual[page_id] == " ".join(html.unescape(article).split())


def test_language_detection_is_accurate_on_held_out_documents(
    spark, sample_tables, stored
):
    predictions = queries.document_languages(spark, sample_tables()).collect()

    labels = stored("documents", "lang")
    held_out = [row for row in predictions if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) <= 0.01 * len(labels)


def test_detects_held_out_toxic_documents(spark, sample_tables, stored):
    predictions = (
        queries.toxicity_scores(spark, sample_tables()).filter("held_out").collect()
    )

    labels = stored("labels", "toxic")
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    original = generate_text(500, 3000)
    records = [(n, generate_text(n), "aa", f"site{n % 3}") for n in range(200)]
    # The insults are synthetic test data.
    records += [
        (n, f"{generate_text(n)} stupid pathetic idiot", "aa") for n in range(200, 230)
    ]
    records += [
        (300, None),
        (301, "1 2 3", "aa"),
        (302, generate_text(1, 80, SYLLABLES["cc"])),
    ]
    records += [
        (400, generate_text(0)),
        records[1],
        (500, original),
        (501, f"{original} ka"),
    ]
    records += [(None, generate_text(600))]
    labels_df = frame(
        spark, {"doc_id": "bigint", "toxic": "int"}, [(n, n // 200) for n in range(230)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    df, dropped_ids = documents(spark, records), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, df, tmp_path))
        assert filtered_df.dtypes == df.dtypes
        dropped_ids.append(
            sorted(
                n
                for (n,) in as_multiset(rows(df, "doc_id"))
                - as_multiset(rows(filtered_df, "doc_id"))
            )
        )
        df = filtered_df
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, tmp_path)

    assert dropped_ids == [[300, 301, 302], list(range(200, 230)), [0, 1], [501]]
    assert rows(pieces_df.filter("start = 0"), "doc_id") == rows(df, "doc_id")


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = frame(spark, {"doc_id": "bigint", "toxic": "int"}, [])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    assert corpus_pipeline.run(spark, tmp_path).collect() == []
