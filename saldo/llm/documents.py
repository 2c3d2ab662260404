"""Apply an operator's keep/drop decisions to a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.scratch import materialize_with


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by the ``doc_id`` and ``kept`` in ``decisions``, preserving all columns.

    An id is kept if any of its rows is, and its rows are deduplicated on id and text. Rows with a
    null id are always kept. Only dropped and duplicate ids are joined, so the texts aren't shuffled
    when there are few such ids.
    """
    flagged_ids, metrics = materialize_with(
        decisions.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .drop("rows"),
        repeated=F.count_if("kept"),
    )
    kept_documents = documents.join(flagged_ids.select("doc_id"), "doc_id", "left_anti")
    if metrics["repeated"]:
        duplicates = documents.join(
            flagged_ids.filter("kept").select("doc_id"), "doc_id", "left_semi"
        )
        kept_documents = kept_documents.unionByName(
            duplicates.dropDuplicates(["doc_id", "text"])
        )
    return kept_documents.to(documents.schema)
