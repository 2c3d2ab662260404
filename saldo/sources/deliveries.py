"""Parse and validate the files delivered for a feed.

A bad line is tagged with the first reason that applies:

* 'malformed': its quoting is invalid or its field count differs from the header's;
* 'header': a header column name is empty, duplicated or not in the feed's schema;
* 'number': a numeric value can't be parsed or doesn't fit its column type;
* 'required': a required value is missing or is an invalid date.

A file is accepted only if it has no bad lines. Otherwise the entire file is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from contextvars import copy_context
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions import any_of, zero_if_null
from saldo.functions.parsing import parse_day_first_date, is_number_type, parse_as
from saldo.operators.joins import LookupTable, lookup_join
from saldo.operators.keys import keep_last
from saldo.operators.merge import upsert
from saldo.schemas import Feed
from saldo.scratch import materialize, materialize_with
from saldo.sources.lines import DELIVERED_FILE, is_data_line, with_ordered_fields

ARRIVAL_ORDER = ("file_id", "line_no")


def filter_feed_lines(lines: DataFrame, *feeds: Feed) -> DataFrame:
    """Return the lines from files that belong to the given feeds."""
    return lines.filter(F.col("file_name").isin([feed.file_name for feed in feeds]))


def lookup_by_feed(values: Mapping[Feed, object]) -> Column:
    """Map each row's ``file_name`` to the value given for its feed."""
    name = F.col("file_name")
    return F.coalesce(
        *[F.when(name == feed.file_name, F.lit(values[feed])) for feed in values]
    )


def find_bad_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the feeds' bad lines with their rejection ``reason`` and raw text."""
    # Use explode: predicate pushdown would make a filter re-parse every column it references.
    exploded_reason = F.explode(F.when(F.isnotnull("reason"), F.array("reason"))).alias(
        "reason"
    )
    return _parse_lines(lines, feeds).select(
        *DELIVERED_FILE, "line_no", exploded_reason, "line_text"
    )


def _get_columns_by_slot(feed: Feed) -> dict[str, str]:
    """Map slots (typed columns shared by feeds, such as ``date_0``) to the feed's column names."""
    columns_by_slot, type_counts = {}, Counter()
    for name, sql_type in feed.columns.items():
        columns_by_slot[
            f"{''.join(filter(str.isalnum, sql_type))}_{type_counts[sql_type]}"
        ] = name
        type_counts[sql_type] += 1
    return columns_by_slot


def _parse_lines(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the feeds' lines into typed slot columns and tag bad lines with a ``reason``.

    Headers and blank lines are kept with ``is_data`` false, so files without data still appear.
    The raw value of an unparseable date is kept in ``unread_<slot>``.
    """
    feed_columns = {feed: _get_columns_by_slot(feed) for feed in feeds}
    slot_types = {
        slot: feed.columns[name]
        for feed in feeds
        for slot, name in feed_columns[feed].items()
    }

    def is_from_feeds(target_feeds: list[Feed]) -> Column:
        return F.col("file_name").isin([feed.file_name for feed in target_feeds])

    parsed_cols = {"is_data": is_data_line()}
    bad_number_checks = []
    missing_checks = []
    for i, (slot, sql_type) in enumerate(slot_types.items()):
        raw_value = F.col("texts")[i]
        parsed_cols[slot] = parse_as(raw_value, sql_type)
        if sql_type == "date" and (
            day_first_feeds := [feed for feed in feeds if feed.any_day_first]
        ):
            parsed_cols[slot] = F.coalesce(
                parsed_cols[slot],
                F.when(is_from_feeds(day_first_feeds), parse_day_first_date(raw_value)),
            )
        if is_number_type(sql_type):
            bad_number_checks.append(F.isnull(slot) & raw_value.isNotNull())
        if required_by := [
            feed
            for feed in feeds
            if feed_columns[feed].get(slot) in feed.table.required
        ]:
            missing_checks.append(F.isnull(slot) & is_from_feeds(required_by))
    validation_cols = {
        f"unread_{slot}": F.when(F.isnull(slot), F.col("texts")[i])
        for i, slot in enumerate(slot_types)
        if slot_types[slot] == "date"
    }
    reason = F.when(any_of(bad_number_checks), "number").when(
        any_of(missing_checks), "required"
    )
    validation_cols["reason"] = F.when(F.col("is_data"), F.coalesce("fault", reason))

    # A single string literal per feed is much cheaper for Spark to plan than an array of literals.
    layouts = {
        feed: ",".join(feed_columns[feed].get(slot, "") for slot in slot_types)
        for feed in feeds
    }
    expected_names = F.transform(
        F.split(lookup_by_feed(layouts), ","), lambda name: F.when(name != "", name)
    )
    split_lines = with_ordered_fields(
        filter_feed_lines(lines, *feeds), DELIVERED_FILE, expected_names
    )
    return (
        split_lines.withColumns(parsed_cols)
        .withColumns(validation_cols)
        .drop("texts", "fault")
    )


def validate_files(parsed_lines: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row per file with its ``accepted`` flag and any rejection reasons.

    Each named condition adds a column counting the data lines that match it.
    """
    reasons = F.array_join(F.sort_array(F.collect_set("reason")), ", ")
    message = F.format_string("bad lines: %d (%s)", F.count("reason"), reasons)
    return parsed_lines.groupBy("file_id").agg(
        (F.count("reason") == 0).alias("accepted"),
        F.count_if("is_data").alias("data_lines"),
        F.min(F.when(F.isnotnull("reason"), F.col("line_no"))).alias("first_bad_line"),
        F.when(F.count("reason") > 0, message).alias("error_message"),
        F.max(F.when(F.col("is_data"), F.col("absent"))).alias("absent"),
        *[
            F.count_if(F.col("is_data") & conditions[name]).alias(name)
            for name in conditions
        ],
    )


class Deliveries:
    """Delivered files for multiple feeds, parsed together when the first feed is requested.

    Regardless of the number of feeds, the lines are scanned once for headers and once in full.
    """

    def __init__(self, lines: DataFrame, feeds: Sequence[Feed]) -> None:
        self._lines, self._feeds = lines, feeds
        # Materialize parsed lines in the caller's scratch scope, not the first requested feed's.
        self._context = copy_context()
        self._parsing = Lock()

    def files(self, *feeds: Feed) -> DataFrame:
        """Return the ``file_id`` and ``table_name`` of the feeds' files without parsing them."""
        table_name = lookup_by_feed({feed: feed.table.name for feed in feeds}).alias(
            "table_name"
        )
        return (
            filter_feed_lines(self._lines, *feeds)
            .select("file_id", table_name)
            .distinct()
        )

    def of(self, feed: Feed) -> Delivery:
        """Return the validated delivery for a feed. Safe to call from multiple threads."""
        with self._parsing:
            feed_lines = filter_feed_lines(self._parsed, feed)
        columns_by_slot = _get_columns_by_slot(feed)
        unparsed_renames = {
            f"unread_{slot}": f"unread_{name}" for slot, name in columns_by_slot.items()
        }
        return Delivery(
            feed, feed_lines.withColumnsRenamed(columns_by_slot | unparsed_renames)
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        parsed_lines = _parse_lines(self._lines, self._feeds).drop("line_text")
        return self._context.run(materialize, parsed_lines, "file_name")


class Delivery:
    """Validated files for one feed, backed by parsed lines materialized in a scratch table.

    Attributes:
        files: The output of ``validate_files``, plus the feed's ``table_name``.
        files_accepted, files_failed: Number of accepted and rejected files.
        rows_read: Number of data lines in accepted files.
        null_dates: Null counts per date column in those lines, keyed by ``empty_<column>`` and
            ``invalid_<column>``.
    """

    def __init__(self, feed: Feed, parsed_lines: DataFrame) -> None:
        self.feed = feed
        self._parsed = parsed_lines
        self._dates = [
            name for name in feed.columns if f"unread_{name}" in parsed_lines.columns
        ]
        null_checks = {
            f"invalid_{name}": F.isnotnull(f"unread_{name}") for name in self._dates
        }
        null_checks |= {
            f"empty_{c}": F.isnull(c) & F.isnull(f"unread_{c}") for c in self._dates
        }
        is_accepted = F.col("accepted")
        self.files, metrics = materialize_with(
            validate_files(parsed_lines, **null_checks).withColumn(
                "table_name", F.lit(feed.table.name)
            ),
            **{
                name: zero_if_null(F.sum(F.when(is_accepted, F.col(name))))
                for name in null_checks
            },
            accepted=F.count_if(is_accepted),
            failed=F.count_if(~is_accepted),
            lines=zero_if_null(F.sum(F.when(is_accepted, F.col("data_lines")))),
            absent=F.concat_ws(
                ",", F.collect_set(F.when(is_accepted, F.col("absent")))
            ),
        )
        self.files_accepted = metrics["accepted"]
        self.files_failed = metrics["failed"]
        self.rows_read = metrics["lines"]
        self.null_dates = {name: metrics[name] for name in null_checks}
        self._sometimes_absent = set(metrics["absent"].split(",")) & feed.columns.keys()

    @staticmethod
    def check(lines: DataFrame, feed: Feed) -> Delivery:
        """Parse and validate a single feed's files from the delivered lines."""
        return Deliveries(lines, [feed]).of(feed)

    @property
    def dates_lost(self) -> int:
        """The number of unparseable dates in accepted files that were coerced to null."""
        return sum(self.null_dates[f"invalid_{name}"] for name in self._dates)

    def rows(self) -> DataFrame:
        """Return the typed rows of accepted files, with their ``file_id`` and ``line_no``."""
        return self._accepted_lines().select(*self.feed.columns, *ARRIVAL_ORDER)

    def latest(self) -> DataFrame:
        """Return the latest accepted row per key. Columns missing from its file are null."""
        return keep_last(self.rows(), self.feed.table.key, ARRIVAL_ORDER)

    def merged_into(self, target: DataFrame) -> DataFrame:
        """Return ``target`` with the accepted rows upserted in arrival order."""
        update_conditions = {name: _has_column(name) for name in self._sometimes_absent}
        updates = self._accepted_lines().select(
            *self.feed.columns, *ARRIVAL_ORDER, "absent"
        )
        return upsert(
            target, updates, self.feed.table.key, ARRIVAL_ORDER, update_conditions
        )

    def lost_dates(self, target: DataFrame) -> DataFrame:
        """Return one row per unparseable date, with its line, raw value and ``stored_date``.

        ``stored_date`` is the value in ``target`` for the same key. ``is_final`` is true unless a
        later accepted line with that key also includes the column.
        """
        key_cols = list(self.feed.table.key)
        nullable_date_cols = [
            name for name in self._dates if name not in self.feed.table.required
        ]
        unparsed_structs = [
            F.when(
                _has_column(name),
                F.struct(F.lit(name), F.col(f"unread_{name}").alias("text")),
            )
            for name in nullable_date_cols
        ]
        date_fields = (
            self._accepted_lines()
            .select(
                *key_cols,
                *ARRIVAL_ORDER,
                F.inline(F.array_compact(F.array(*unparsed_structs))),
            )
            .toDF(*key_cols, *ARRIVAL_ORDER, "column_name", "field_value")
        )
        join_keys = [*key_cols, "column_name"]
        arrival_order = F.struct(*ARRIVAL_ORDER)
        affected_keys = (
            date_fields.groupBy(*join_keys)
            .agg(
                F.max(arrival_order).alias("last"), F.count("field_value").alias("lost")
            )
            .filter("lost > 0")
            .join(
                target.unpivot(
                    key_cols, nullable_date_cols, "column_name", "stored_date"
                ),
                join_keys,
                "left",
            )
        )
        invalid_dates = lookup_join(
            date_fields.filter("field_value IS NOT NULL"),
            materialize(affected_keys),
            join_keys,
        )
        return invalid_dates.withColumns(
            {
                "file_name": F.lit(self.feed.file_name),
                "is_final": arrival_order == F.col("last"),
            }
        )

    def _accepted_lines(self) -> DataFrame:
        data_lines = self._parsed.filter("is_data")
        return (
            self._refused.join(data_lines, ["file_id"], "left_anti")
            if self.files_failed
            else data_lines
        )

    @cached_property
    def _refused(self) -> LookupTable:
        rejected_files = self.files.filter("NOT accepted").select("file_id")
        return LookupTable(rejected_files, ["file_id"], self._parsed.select("file_id"))


def _has_column(name: str) -> Column:
    return F.find_in_set(F.lit(name), "absent") == 0
