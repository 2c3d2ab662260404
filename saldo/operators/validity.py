"""Point-in-time lookups on versioned tables: resolve the effective version of a key on a date.

A version is valid from its start date to its end date, inclusive. A null end date is open-ended,
and a version with a null start date is never valid. Versions may overlap or nest. On each day the
valid version with the latest start date is effective, so an older version becomes effective again
once a newer one has ended.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions import ColumnOrName, zero_if_null
from saldo.operators.joins import LookupTable
from saldo.operators.keys import keep_last
from saldo.operators.skew import KEY_COUNT_COLUMN
from saldo.periods import Period
from saldo.scratch import materialize

# Each day of a block maps to one bit of a bigint; 62 days avoid overflowing into the sign bit.
BLOCK_DAYS = 62

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class ValidityColumns:
    """Names of a versioned table's business key, start date and end date columns."""

    key: str
    start: str
    end: str

    def overlaps(self, period: Period) -> Column:
        """Return a predicate matching versions whose validity range overlaps the period."""
        end = F.col(self.end)
        return (F.col(self.start) <= period.last) & (
            end.isNull() | (end >= period.first)
        )


def get_versions_as_of(
    versions: DataFrame, validity: ValidityColumns, day: date
) -> DataFrame:
    """Return each key's effective version on ``day``, with a ``covering_versions`` count."""
    valid_versions = versions.filter(validity.overlaps(Period(day, day)))
    return keep_last(
        valid_versions, [validity.key], [validity.start], covering_versions=F.count("*")
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The calendar bounds the result size."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


class DayBlocks:
    """Splits the calendar into fixed-size blocks and encodes the days in each as a bitmask.

    Unions and differences of date ranges become bitwise operations, and a range join becomes an
    equi-join on the block. Masks are clipped to the earliest and latest of the given days, and only
    blocks containing one of those days are generated, so an outlier date adds just one block.
    """

    def __init__(self, days: Collection[date]) -> None:
        epoch_days = [(day - _EPOCH).days for day in days] or [0]
        self._origin = min(epoch_days)
        self._last_offset = max(epoch_days) - self._origin
        self.numbers = sorted(
            {(epoch_day - self._origin) // BLOCK_DAYS for epoch_day in epoch_days}
        )

    def block_of(self, day: str) -> Column:
        """Return the block number for a date column."""
        return F.floor(self._offset(day) / BLOCK_DAYS).cast("int")

    def mask_of(self, day: str) -> Column:
        """Return a bitmask with only the date's position within its block set."""
        bit = F.pmod(self._offset(day), F.lit(BLOCK_DAYS))
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)

    def covered(self, versions: DataFrame, validity: ValidityColumns) -> DataFrame:
        """Return one row per version and overlapping ``block``, with a bitmask of valid ``days``.

        If the input already has a ``block`` column, each row is evaluated for that block only.
        """
        if "block" not in versions.columns:
            versions = versions.withColumn("block", F.explode(F.lit(self.numbers)))
        block_start = F.col("block") * BLOCK_DAYS
        end = F.least(self._offset(validity.end), F.lit(self._last_offset))
        bit_bounds = {
            "_low": F.greatest(self._offset(validity.start) - block_start, F.lit(0)),
            "_high": F.least(end - block_start, F.lit(BLOCK_DAYS - 1)),
        }
        return (
            versions.filter(F.isnotnull(validity.key) & F.isnotnull(validity.start))
            .withColumns(bit_bounds)
            .filter("_low <= _high")
            .withColumn("days", F.expr("shiftleft(2L, _high) - shiftleft(1L, _low)"))
            .drop(*bit_bounds)
        )

    def in_force(
        self, versions: DataFrame, validity: ValidityColumns, *columns: ColumnOrName
    ) -> DataFrame:
        """Return each version's key, ``block``, effective ``days`` and the requested columns.

        Days covered by a newer version are cleared from the mask. A key must have at most one
        version per start date, so the calendar bounds its window partition. The resulting masks
        are disjoint, so a key has at most one row per day of a block.
        """
        newer_versions = (
            Window.partitionBy(validity.key, "block")
            .orderBy(F.desc(validity.start))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        effective_days = F.col("days").bitwiseAND(
            F.bitwise_not(zero_if_null(F.bit_or("days").over(newer_versions)))
        )
        return (
            self.covered(versions, validity)
            .select(validity.key, "block", effective_days.alias("days"), *columns)
            .filter("days != 0")
        )

    def join(
        self,
        facts: DataFrame,
        timeline: DataFrame,
        day: str,
        prefixes: Sequence[str],
        probes: DataFrame | None,
        growth: int = 1,
    ) -> DataFrame:
        """Enrich facts with the columns of an ``in_force`` timeline, matching on key and date."""
        key, _, _, *value_columns = timeline.columns
        lookup = LookupTable(
            timeline.withColumnRenamed("days", "_days"), [key, "block"], probes, growth
        )
        covers_day = F.col("_days").bitwiseAND(self.mask_of(day)) != 0
        facts = facts.withColumn("_block", self.block_of(day))
        for prefix in prefixes:
            joined = lookup.join(facts, [prefix + key, "_block"], where=covers_day)
            facts = joined.drop("_days").withColumnsRenamed(
                {name: prefix + name for name in value_columns}
            )
        return facts.drop("_block")

    def each_day(self, masks: DataFrame, date_column: str) -> DataFrame:
        """Explode ``block`` and the ``days`` bitmask into one row per date."""
        return self._each_bit(masks, F.col("days"), date_column).drop(
            "block", "days", "_bit"
        )

    def each_range(
        self, masks: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        """Explode ``block`` and the ``days`` bitmask into one row per contiguous date range."""
        range_starts = F.expr("days & ~shiftleft(days, 1)")
        # Adding a range's lowest bit carries through the range, clearing exactly its bits.
        length = F.expr("bit_count(days & ~(days + shiftleft(1L, _bit)))")
        return (
            self._each_bit(masks, range_starts, start_column)
            .withColumn(end_column, F.date_add(start_column, length - 1))
            .drop("block", "days", "_bit")
        )

    def _each_bit(self, masks: DataFrame, bitmask: Column, day: str) -> DataFrame:
        epoch_day = self._origin + F.col("block") * BLOCK_DAYS + F.col("_bit")
        return (
            masks.withColumn(
                "_bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
            )
            .filter(F.getbit(bitmask, "_bit") == 1)
            .withColumn(day, F.date_from_unix_date(epoch_day))
        )

    def _offset(self, day: str) -> Column:
        return F.unix_date(day) - self._origin


class VersionLookup:
    """An as-of lookup of the versions referenced by facts with an arbitrary date range.

    A single pass over the facts collects the blocks, dates and row counts for each key. The lookup
    contains only those blocks and dates, however far apart they are, and the counts identify hot
    keys. See ``join_as_of`` for the arguments.
    """

    def __init__(
        self,
        facts: DataFrame,
        versions: DataFrame,
        validity: ValidityColumns,
        day: str,
        columns: Sequence[ColumnOrName],
        prefixes: Sequence[str] = ("",),
    ) -> None:
        self._blocks = blocks = DayBlocks([date.min, date.max])
        self._day = day
        self._key = [validity.key, "block"]
        self._prefixes = prefixes
        key = F.explode(F.array(*[prefix + validity.key for prefix in prefixes]))
        self._uses = materialize(
            facts.select(
                key.alias(validity.key), blocks.block_of(day).alias("block"), day
            )
            .groupBy(*self._key)
            .agg(
                F.bit_or(blocks.mask_of(day)).alias("used_days"),
                F.count("*").alias(KEY_COUNT_COLUMN),
            )
        )
        referenced_versions = versions.join(self._uses.hint("merge"), validity.key)
        self.timeline = materialize(
            blocks.in_force(referenced_versions, validity, *columns, "used_days")
            .withColumn("days", F.expr("days & used_days"))
            .filter("days != 0")
            .drop("used_days")
        )

    def join(self, facts: DataFrame) -> DataFrame:
        """Enrich facts with the columns of their effective versions."""
        probes = self._uses.select(*self._key, KEY_COUNT_COLUMN)
        return self._blocks.join(
            facts, self.timeline, self._day, self._prefixes, probes
        )

    def daily_uses(self) -> DataFrame:
        """Estimate the daily ``KEY_COUNT_COLUMN`` of looked-up values, to probe a later lookup."""
        key_counts = self._uses.join(self.timeline, self._key, "left").withColumns(
            {
                "days": F.coalesce("days", "used_days"),
                KEY_COUNT_COLUMN: F.col(KEY_COUNT_COLUMN) / F.bit_count("used_days"),
            }
        )
        return self._blocks.each_day(key_counts, self._day)


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    validity: ValidityColumns,
    day: str,
    columns: Sequence[ColumnOrName],
    *,
    days: Collection[date] | None = None,
    prefixes: Sequence[str] = ("",),
    once_a_day: bool = False,
) -> DataFrame:
    """Left join each fact to the ``columns`` of its key's version effective on its ``day``.

    Fact rows are never dropped or duplicated. Each is compared only with the versions in one
    block, regardless of the length of its key's history.

    Args:
        days: The possible fact dates, if known and close together. Providing them avoids the
            extra pass over the facts that ``VersionLookup`` makes.
        prefixes: Key prefixes for facts with several join keys, such as ``credit_`` + key and
            ``debet_`` + key. The columns are added once per key, with the same prefix.
        once_a_day: Whether the facts have at most one row per key and day, ruling out hot keys.
    """
    if days is None:
        return VersionLookup(facts, versions, validity, day, columns, prefixes).join(
            facts
        )
    blocks = DayBlocks(days)
    keys = F.explode(F.array(*[prefix + validity.key for prefix in prefixes]))
    probes = None if once_a_day else facts.select(keys, blocks.block_of(day))
    timeline = blocks.in_force(versions, validity, *columns)
    return blocks.join(
        facts, timeline, day, prefixes, probes, growth=len(blocks.numbers)
    )
