"""Build, resume and restate the daily turnover and balance marts."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.periods import ONE_DAY, Period, is_in_days
from saldo.plans.balances import daily_balances, compute_opening_balances
from saldo.plans.turnover import account_turnover, posting_sides
from saldo.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    TURNOVER_MART,
    Table,
)
from saldo.session import run_concurrently
from saldo.sources.audit import STOPPED
from saldo.sources.warehouse import Check, Warehouse


class MissingDaysError(LookupError):
    """Raised when a job requires daily mart partitions that have not been computed."""


class MissingPostingsError(LookupError):
    """Raised when a restatement would delete turnover because its source postings are missing."""


def read_days(warehouse: Warehouse, mart: Table, days: Collection[date]) -> DataFrame:
    """Read a mart's daily partitions, raising ``MissingDaysError`` if any were never computed."""
    if missing_days := warehouse.missing_partitions(mart, days):
        raise MissingDaysError(
            f"{mart.name} lacks {len(missing_days)} day(s) from {min(missing_days)} on"
        )
    return warehouse.read_partitions(mart, days)


class DailyMartsRun:
    """A single run of the daily turnover and balance pipeline.

    Each step computes all of its days in one Spark job and overwrites exactly those partitions, so
    a day with an empty result is cleared and counts as complete.

    Args:
        postings: Postings to aggregate. Defaults to all postings in the warehouse.
        accounts: ``account_rk`` values to recompute; other accounts keep their existing rows.
            Defaults to all accounts.
        run_no: Run number stored on the output rows. Defaults to the last run number plus one.
        rate_in_force: See ``account_turnover``. Defaults to the last turnover write's setting.
        unknown_is_passive: See ``daily_balances``. Defaults to the last balance write's setting.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postings: DataFrame | None = None,
        *,
        accounts: DataFrame | None = None,
        run_no: int | None = None,
        rate_in_force: bool | None = None,
        unknown_is_passive: bool | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._postings = postings
        self._accounts = accounts
        turnover_meta = warehouse.marks(TURNOVER_MART)
        balance_meta = warehouse.marks(BALANCE_MART)
        if rate_in_force is None:
            rate_in_force = turnover_meta.get("rate_in_force", False)
        if unknown_is_passive is None:
            unknown_is_passive = balance_meta.get("unknown_is_passive", False)
        if run_no is None:
            run_no = (
                max(turnover_meta.get("run_no", 0), balance_meta.get("run_no", 0)) + 1
            )
        self._rate_in_force = rate_in_force
        self._unknown_is_passive = unknown_is_passive
        self.run_no = run_no

    def fill_turnover(self, days: Collection[date], check: Check | None = None) -> int:
        """Recompute turnover for ``days``, commit if ``check`` passes, and return the row count."""
        if not days:
            return 0
        read = self._warehouse.read
        options = {"rate_in_force": self._rate_in_force}
        with self._warehouse.step(TURNOVER_MART.name, Period.spanning(days)) as run:
            postings = self._counted_postings()
            df = self._own(
                account_turnover(postings, read(ACCOUNTS), read(RATES), days, **options)
            )
            run.rows_processed = self._replace_days(
                TURNOVER_MART, df, days, check, **options
            )
        return run.rows_processed

    def seed_balances(self, day: date) -> int:
        """Overwrite one day of the balance mart with the source system's balances."""
        read = self._warehouse.read
        with self._warehouse.step(BALANCE_MART.name, day) as run:
            df = compute_opening_balances(
                self._own(read(SOURCE_BALANCES)), read(RATES), day
            )
            seeded_days = sorted(self._seeded_days() | {str(day)})
            run.rows_processed = self._replace_days(
                BALANCE_MART, df, [day], seeded=seeded_days
            )
            if not run.rows_processed:
                run.warn(
                    "the source system has no balances for this day; all accounts open at 0"
                )
        return run.rows_processed

    def open_period(self, period: Period) -> int:
        """Seed the day before the period, unless it already has carried-forward balances."""
        return 0 if self._is_carried(period.eve) else self.seed_balances(period.eve)

    def fill_balances(self, period: Period) -> int:
        """Recompute a period's balances from stored turnover and the preceding day's balances."""
        warehouse = self._warehouse
        options = {"unknown_is_passive": self._unknown_is_passive}
        with warehouse.step(BALANCE_MART.name, period) as run:
            df = daily_balances(
                self._own(warehouse.read(ACCOUNTS)),
                self._own(read_days(warehouse, TURNOVER_MART, period.days)),
                self._own(read_days(warehouse, BALANCE_MART, [period.eve])),
                period,
                **options,
            )
            meta = options | {
                "seeded": sorted(self._seeded_days() - set(map(str, period.days)))
            }
            run.rows_processed = self._replace_days(
                BALANCE_MART, df, period.days, **meta
            )
        return run.rows_processed

    def build(self, period: Period) -> int:
        """Compute both marts for exactly this period and return the number of rows written."""
        return self._prepare(period.days, period, reopen=True) + self.fill_balances(
            period
        )

    def restate(
        self, changed_days: Collection[date], reseed_days: Collection[date] = ()
    ) -> int:
        """Update the existing marts after the postings for ``changed_days`` have changed.

        Turnover is recomputed only for those days, and ``reseed_days`` are reloaded from the source
        balances. Dependent balances are recomputed as far as they were carried forward. If an
        account would lose all turnover for a day, ``MissingPostingsError`` is raised and nothing is
        changed: its postings must be reloaded first.
        """
        days = set(changed_days).intersection(
            self._warehouse.written_days(TURNOVER_MART)
        )
        rows_written = self.fill_turnover(days, lambda _: self._require_postings(days))
        rows_written += sum(map(self.seed_balances, reseed_days))
        stale_periods = self._carried_from(
            days | {day + ONE_DAY for day in reseed_days}
        )
        return rows_written + sum(map(self.fill_balances, stale_periods))

    def restate_rates(self, start_dates: Collection[date]) -> date | None:
        """Restate the stored days affected by rates starting on ``start_dates``.

        With ``rate_in_force``, the old rate may have been applied to any later day, so those days
        are restated too. Return the earliest restated day, or None if there is none.
        """
        in_force_from = (
            min(start_dates) if start_dates and self._rate_in_force else date.max
        )
        written_days = self._warehouse.written_days(TURNOVER_MART)
        days = [
            day for day in written_days if day in start_dates or day >= in_force_from
        ]
        reseed_days = set(map(date.fromisoformat, self._seeded_days())).intersection(
            start_dates
        )
        self.restate(days, reseed_days)
        return min([*days, *reseed_days], default=None)

    def resume(
        self, period: Period, *, stop_before_balances_of: date | None = None
    ) -> int:
        """Backfill a period's missing partitions, inferring progress only from the stored marts.

        ``stop_before_balances_of`` stops the run after that day's turnover, for example to wait for
        sign-off. The audit log then shows the run as 'STOPPED'.
        """
        find_missing = self._warehouse.missing_partitions
        stop_date = stop_before_balances_of
        if stop_date and stop_date not in period:
            raise ValueError(f"{stop_date} lies outside the period {period}")
        days = Period(period.first, stop_date or period.last).days
        with self._warehouse.step("daily_marts", period) as run:
            needs_opening = bool(find_missing(BALANCE_MART, [period.eve]))
            run.rows_processed = self._prepare(
                find_missing(TURNOVER_MART, days), period, needs_opening
            )
            balance_days = days[:-1] if stop_date else days
            if missing_days := find_missing(BALANCE_MART, balance_days):
                run.rows_processed += self.fill_balances(
                    Period(missing_days[0], balance_days[-1])
                )
            if stop_date:
                run.status, run.error_message = (
                    STOPPED,
                    f"held before the balances of {stop_date}",
                )
        return run.rows_processed

    def _prepare(self, days: Collection[date], period: Period, reopen: bool) -> int:
        """Write the balance calculation's inputs: turnover and, if needed, opening balances."""
        row_counts = run_concurrently(
            self._warehouse.spark,
            lambda: self.fill_turnover(days),
            lambda: self.open_period(period) if reopen else 0,
        )
        return sum(row_counts)

    def _counted_postings(self) -> DataFrame:
        return (
            self._warehouse.read(POSTINGS) if self._postings is None else self._postings
        )

    def _require_postings(self, days: Collection[date]) -> None:
        key = list(TURNOVER_MART.key)
        sides = posting_sides(
            self._counted_postings().filter(is_in_days("oper_date", days))
        )
        posting_keys = sides.select("oper_date", "account_rk").toDF(*key).distinct()
        unmatched = self._warehouse.read_partitions(TURNOVER_MART, days).join(
            posting_keys, key, "left_anti"
        )
        if first := unmatched.agg(F.min(F.struct(*key))).first()[0]:
            raise MissingPostingsError(
                f"account {first.account_rk} has turnover on {first.on_date} but no postings left"
            )

    def _seeded_days(self) -> set[str]:
        return set(self._warehouse.marks(BALANCE_MART).get("seeded", ()))

    def _is_carried(self, day: date) -> bool:
        is_written = not self._warehouse.missing_partitions(BALANCE_MART, [day])
        return is_written and str(day) not in self._seeded_days()

    def _carried_from(self, days: Collection[date]) -> Iterator[Period]:
        """Yield the contiguous periods of carried-forward balances starting at any of ``days``."""
        end = date.min
        for start in sorted(days):
            if start > end and self._is_carried(start):
                end = start
                while self._is_carried(end + ONE_DAY):
                    end += ONE_DAY
                yield Period(start, end)

    def _own(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return (
            rows
            if self._accounts is None
            else rows.join(self._accounts, "account_rk", how)
        )

    def _replace_days(
        self,
        mart: Table,
        rows: DataFrame,
        days: Collection[date],
        check: Check | None = None,
        **marks: object,
    ) -> int:
        rows = rows.withColumn("run_no", F.lit(self.run_no)).select(*mart.columns)
        if self._accounts is not None:
            existing = self._warehouse.read_partitions(mart, days)
            rows = rows.unionByName(self._own(existing, "left_anti"))
        marks["run_no"] = self.run_no
        return self._warehouse.replace_partitions(mart, rows, days, check, marks)
