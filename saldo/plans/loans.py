"""Transformations that combine loan deals with payment holidays, products and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import total_sum
from saldo.operators import union_all
from saldo.operators.joins import join_children, lookup_join
from saldo.operators.keys import keep_last
from saldo.operators.validity import DayBlocks, ValidityColumns, join_as_of
from saldo.periods import ONE_DAY, Period
from saldo.plans.clients import CLIENT_VALIDITY, deduplicate
from saldo.schemas import (
    CLIENTS,
    DEALS,
    HOLIDAY_COLUMNS,
    HOLIDAYS,
    LOAN_HOLIDAY_MART,
    OPEN_END_DATE,
    PRODUCTS,
)

START = "effective_from_date"
END = "effective_to_date"
DEAL_VALIDITY = ValidityColumns("deal_rk", START, END)
PRODUCT_VALIDITY = ValidityColumns("product_rk", START, END)


def fill_null_end_dates(versions: DataFrame) -> DataFrame:
    """Replace null end dates with the ``OPEN_END_DATE`` sentinel."""
    return versions.withColumn(END, F.coalesce(END, F.lit(OPEN_END_DATE)))


def build_holiday_mart(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each deal version to the holidays and product version with the same start date."""
    with_product = lookup_join(
        deals.drop("account_rk"), products.drop(END), PRODUCTS.key
    )
    return (
        join_children(with_product, holidays.drop(END), HOLIDAYS.key)
        .withColumnRenamed("deal_num", "deal_number")
        .select(*LOAN_HOLIDAY_MART.columns)
    )


def build_holiday_mart_as_of(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each deal version to the holiday rows and product valid as of its start date.

    An as-of join first finds the latest start date among the valid holiday rows. An equi-join then
    matches all rows with that start date that are still valid.
    """
    deals = deals.select("deal_rk", START, END, "client_rk", "deal_sum", "product_rk")
    product_columns = ["product_name", F.col(START).alias("product_from_date")]
    with_product = join_as_of(deals, products, PRODUCT_VALIDITY, START, product_columns)

    intervals = keep_last(
        holidays.select(*HOLIDAYS.key, END), HOLIDAYS.key, [F.isnull(END), END]
    )
    start = F.col(START).alias("holiday_from_date")
    enriched = join_as_of(with_product, intervals, DEAL_VALIDITY, START, [start])

    details = [
        name for name in HOLIDAY_COLUMNS if name != "loan_holiday_last_possible_date"
    ]
    holiday_df = holidays.select(
        "deal_rk", start, F.col(END).alias("holiday_to_date"), *details
    )
    is_valid = F.isnull("holiday_to_date") | (F.col("holiday_to_date") >= F.col(START))
    joined = join_children(
        enriched, holiday_df, ["deal_rk", "holiday_from_date"], where=is_valid
    )
    return joined.select(*enriched.columns, *details)


def join_deals_with_clients(deals: DataFrame, clients: DataFrame) -> DataFrame:
    """Join each deal version to the deduplicated client version valid as of its start date."""
    versions = deduplicate(clients.select(*CLIENTS.key, END, "segment_cd"))
    date_columns = F.col(START).alias("client_from_date"), F.col(END).alias(
        "client_to_date"
    )
    deals = deals.select(*DEALS.key, "client_rk", "deal_sum")
    return join_as_of(
        deals, versions, CLIENT_VALIDITY, START, [*date_columns, "segment_cd"]
    )


def compute_holiday_exposure(
    deals: DataFrame, holidays: DataFrame, period: Period
) -> DataFrame:
    """Compute the deal count, client count and total amount on payment holiday by day and product.

    A holiday ends on the first non-null of its actual, planned and last possible end dates. Days
    are encoded as bitmasks and exploded only for the final map-side aggregation, which avoids
    shuffling one row per deal and day.
    """
    blocks = DayBlocks(period.days)
    last_day = F.coalesce(
        "loan_holiday_fact_finish_date",
        "loan_holiday_finish_date",
        "loan_holiday_last_possible_date",
    )
    holiday_validity = ValidityColumns("deal_rk", "loan_holiday_start_date", "last_day")
    holiday_masks = (
        blocks.covered(holidays.withColumn("last_day", last_day), holiday_validity)
        .groupBy("deal_rk", "block")
        .agg(F.bit_or("days").alias("paused_days"))
    )
    deals_on_holiday = (
        blocks.in_force(deals, DEAL_VALIDITY, "product_rk", "client_rk", "deal_sum")
        .join(holiday_masks.hint("merge"), ["deal_rk", "block"])
        .selectExpr(
            "product_rk", "client_rk", "deal_sum", "block", "days & paused_days AS days"
        )
        .filter("days != 0")
    )
    client_masks = deals_on_holiday.groupBy("product_rk", "client_rk", "block").agg(
        F.bit_or("days").alias("days")
    )
    deal_masks = deals_on_holiday.drop("client_rk").withColumn("is_deal", F.lit(True))
    return (
        blocks.each_day(union_all([deal_masks, client_masks]), "on_date")
        .groupBy("on_date", "product_rk")
        .agg(
            F.count("is_deal").alias("deal_count"),
            F.count("client_rk").alias("client_count"),
            total_sum("deal_sum").alias("deal_total"),
        )
    )


def build_portfolio_rollforward(deals: DataFrame, period: Period) -> DataFrame:
    """Compute opening balance, movements and closing balance by product and month end in the period.

    A deal valid at month end counts toward that month's closing balance and the next month's
    opening balance. It is retained if it has the same product at both ends of a month; otherwise it
    counts as removed or added.
    """
    month_ends = [day for day in period.days if (day + ONE_DAY).day == 1]
    month_ends = F.lit([period.first.replace(day=1) - ONE_DAY, *month_ends])
    dates = F.filter(
        month_ends, lambda day: day.between(F.col(START), F.coalesce(END, day))
    )
    # Repartition by deal up front to avoid further shuffles until the final aggregation.
    versions = deals.select(*DEALS.key, END, "product_rk", "deal_sum").repartition(
        "deal_rk"
    )
    snapshots = keep_last(
        versions.withColumn("day", F.explode(dates)), ["deal_rk", "day"], [START]
    )

    deal_window = Window.partitionBy("deal_rk").orderBy("day")
    snapshot_key = F.struct("day", "product_rk")
    next_month_end = F.last_day(F.col("day") + 1)
    next_snapshot_key = F.struct(next_month_end.alias("day"), "product_rk")
    continuity_columns = {
        "came": F.lag(next_snapshot_key).over(deal_window).eqNullSafe(snapshot_key),
        "goes_on": F.lead(snapshot_key).over(deal_window).eqNullSafe(next_snapshot_key),
        "next_end": next_month_end,
    }
    unpivot = "stack(2, day, true, came, next_end, false, goes_on) AS (month_end, closes, stays)"
    amount = F.col("deal_sum")
    is_closing = F.col("closes")
    is_retained = F.col("stays")
    return (
        snapshots.withColumns(continuity_columns)
        .selectExpr("product_rk", "deal_sum", unpivot)
        .filter(period.covers("month_end"))
        .groupBy("month_end", "product_rk")
        .agg(
            F.count_if(~is_closing).alias("opening_count"),
            total_sum(F.when(~is_closing, amount)).alias("opening_sum"),
            total_sum(F.when(is_closing & ~is_retained, amount)).alias("added_sum"),
            total_sum(F.when(~is_closing & ~is_retained, amount)).alias("removed_sum"),
            total_sum(
                F.when(is_retained & is_closing, amount).when(is_retained, -amount)
            ).alias("changed_sum"),
            F.count_if(is_closing).alias("closing_count"),
            total_sum(F.when(is_closing, amount)).alias("closing_sum"),
        )
    )
