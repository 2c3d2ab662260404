"""Completeness checks for the loan holiday mart: missing days, unmatched deals and reload diffs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import zero_if_null
from saldo.operators import union_all
from saldo.operators.coverage import summarize_date_coverage, count_rows_per_day
from saldo.operators.diff import diff_rows, join_old_and_new
from saldo.operators.keys import count_rows_per_key
from saldo.periods import Period
from saldo.plans.loans import START, fill_null_end_dates
from saldo.schemas import DEALS, HOLIDAYS, PRODUCTS


def compute_match_coverage(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count deal versions that ``build_holiday_mart`` matches, misses or fans out, by start date.

    Deals and holiday counts have at most one row per deal and day, so they are combined in a single
    shuffle by deal. Product keys are skewed, so products are joined after aggregating by product.
    """
    holiday_counts = count_rows_per_key(
        holidays.filter("deal_rk IS NOT NULL"), HOLIDAYS.key
    )
    versions = deals.select(*DEALS.key, "product_rk", F.lit(True).alias("is_deal"))
    match_columns = {
        "matches": zero_if_null(
            F.max("row_count").over(Window.partitionBy(*DEALS.key))
        ),
        "has_holiday": F.count("row_count").over(Window.partitionBy("deal_rk")) > 0,
    }
    version_counts = (
        union_all([versions, holiday_counts])
        .repartition("deal_rk")
        .withColumns(match_columns)
        .filter("is_deal")
        .groupBy(START, "product_rk", *match_columns)
        .count()
    )
    product_versions = products.select(*PRODUCTS.key, F.lit(True).alias("same_day"))
    known_products = products.select(
        "product_rk", F.lit(True).alias("is_known")
    ).distinct()
    matches = F.col("matches")

    def count_versions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        version_counts.join(product_versions, list(PRODUCTS.key), "left")
        .join(known_products, "product_rk", "left")
        .groupBy(START)
        .agg(
            F.sum("count").alias("deal_versions"),
            count_versions(matches > 0).alias("with_holiday"),
            count_versions(matches > 1).alias("multiplied"),
            count_versions((matches == 0) & F.col("has_holiday")).alias(
                "holiday_other_date"
            ),
            count_versions(F.col("same_day")).alias("with_product"),
            count_versions(F.col("is_known") & F.isnull("same_day")).alias(
                "product_other_date"
            ),
            F.sum(F.col("count") * F.greatest(matches, F.lit(1))).alias("mart_rows"),
        )
    )


def compute_start_date_coverage(
    tables: Mapping[str, DataFrame], period: Period
) -> DataFrame:
    """Return one row per table with its row count and the coverage of its version start dates."""
    return union_all(
        summarize_date_coverage(df, START, period).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def find_missing_days(before: DataFrame, after: DataFrame, period: Period) -> DataFrame:
    """Find the days on which no deal version starts, either before or after a reload."""
    old = count_rows_per_day(before, START, period).withColumnRenamed(
        "row_count", "deals_before"
    )
    new = count_rows_per_day(after, START, period).withColumnRenamed(
        "row_count", "deals_after"
    )
    in_old = F.col("deals_before") > 0
    in_new = F.col("deals_after") > 0
    status = F.when(in_new, "restored").when(in_old, "lost").otherwise("missing")
    return (
        old.join(new, "calendar_date")
        .filter(~(in_old & in_new))
        .withColumn("status", status)
    )


def diff_reload(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deal versions that a full reload would add, remove or change.

    A null end date is treated as equal to ``OPEN_END_DATE``.
    """
    joined = join_old_and_new(
        fill_null_end_dates(stored), fill_null_end_dates(incoming), DEALS.key
    )
    return diff_rows(joined, DEALS.attributes).selectExpr(
        *DEALS.key,
        "change_type",
        "changed_columns",
        "old.deal_sum AS old_deal_sum",
        "new.deal_sum AS new_deal_sum",
    )
