"""Find strings within Levenshtein distance 1 without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators import union_all
from saldo.operators.joins import join_children, lookup_join
from saldo.operators.keys import find_duplicate_rows
from saldo.scratch import materialize


def find_pairs_within_one_edit(
    df: DataFrame, owner_column: str, group_column: str, text_column: str
) -> DataFrame:
    """Find pairs of owners with strings in the same group at most one code point edit apart.

    Returns ``owner_a`` < ``owner_b`` and their minimum ``distance``, 0 or 1. Candidates are matched
    on hashes of distinct spellings, regardless of how many rows or owners share them. The actual
    strings are compared last, so hash collisions can't cause false positives.
    """
    owner_spellings = materialize(
        df.select(owner_column, group_column, text_column)
        .toDF("owner", "grouped_by", "text")
        .dropna()
        .distinct()
        .withColumn("spelling", F.xxhash64("grouped_by", "text"))
    )
    left_df = lookup_join(
        owner_spellings, _find_similar_spellings(owner_spellings), ["spelling"], "inner"
    )
    right_df = owner_spellings.toDF(
        "other_owner", "other_group", "other_text", "other_spelling"
    )
    return (
        join_children(left_df, right_df, ["other_spelling"], "inner")
        .filter(
            "if(spelling = other_spelling, owner < other_owner, owner != other_owner)"
        )
        .filter("grouped_by = other_group AND levenshtein(text, other_text, 1) >= 0")
        .groupBy(
            F.least("owner", "other_owner").alias("owner_a"),
            F.greatest("owner", "other_owner").alias("owner_b"),
        )
        .agg(
            F.min((F.col("text") != F.col("other_text")).cast("int")).alias("distance")
        )
    )


def _find_similar_spellings(owner_spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings one edit apart, plus self-pairs for those with multiple owners.

    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if deleting a character from one gives the other. Both are equi-joins in which every
    match is a valid pair, so one very large group costs no more than many small ones.
    """
    spellings = owner_spellings.groupBy("spelling", "grouped_by", "text").count()
    deletion_hash = F.xxhash64("grouped_by", F.overlay("text", F.lit(""), "cut", 1))
    deletions = (
        materialize(_filter_candidate_spellings(spellings))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .select("spelling", "cut", deletion_hash.alias("remainder"))
    )
    # Force a sort-merge join: the optimizer ignores the rows added by explode and might broadcast.
    other_deletions = deletions.withColumnRenamed("spelling", "other_spelling").hint(
        "merge"
    )
    substitutions = deletions.join(other_deletions, ["remainder", "cut"]).filter(
        "spelling < other_spelling"
    )
    insertions = spellings.join(
        other_deletions, F.col("spelling") == F.col("remainder")
    )
    exact_matches = spellings.filter("count > 1").withColumn(
        "other_spelling", F.col("spelling")
    )
    pairs = (
        df.select("spelling", "other_spelling")
        for df in (substitutions, insertions, exact_matches)
    )
    return union_all(pairs).distinct()


def _filter_candidate_spellings(spellings: DataFrame) -> DataFrame:
    """Keep spellings that share a blocking key, to avoid generating deletions for the rest.

    One edit leaves either the first or second half of the shorter string intact. A string may be
    the shorter of a pair or one character longer, so keys are built from the halves for both lengths.
    """
    length = F.length("text")
    size = F.col("size")
    half_size = F.shiftright("size", 1)
    halves = F.array(F.left("text", half_size), F.right("text", size - half_size))
    blocking_keys = (
        spellings.withColumn("size", F.explode(F.array(length, length - 1)))
        .select("*", F.posexplode(halves).alias("side", "half"))
        .select(
            *spellings.columns,
            F.xxhash64("grouped_by", size, "side", "half").alias("offer"),
        )
    )
    return (
        find_duplicate_rows(blocking_keys, ["offer"])
        .select("spelling", "grouped_by", "text")
        .distinct()
    )
