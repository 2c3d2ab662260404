"""Tests for how text is passed to UDFs."""

import pyarrow as pa

from saldo.llm.tasks import make_text_udf
from tests.support import frame, rows


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    records = [(1, b"a\xffb"), (2, "é".encode()), (3, None)]
    df = frame(spark, {"doc_id": "bigint", "raw": "binary"}, records).coalesce(1)

    def identity(texts):
        return pa.array(texts, pa.string())

    text_col = make_text_udf(spark, identity, "string")(df["raw"].cast("string"))

    result_df = df.select("doc_id", text_col.alias("text"))
    assert rows(result_df) == [(1, "a\N{REPLACEMENT CHARACTER}b"), (2, "é"), (3, "")]
