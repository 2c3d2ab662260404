"""Warehouse table schemas and their source feed definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from saldo.functions.money import MONEY_TYPE, RATE_TYPE, TOTAL_TYPE

# Sentinel end date for open-ended validity ranges where a null is not wanted.
OPEN_END_DATE = date(2099, 12, 31)

# Audit columns that jobs add to the rows they write. Excluded from SQL views.
BOOKKEEPING_COLUMNS = ("run_no", "lines_applied", "was_stored")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns and SQL types, key, non-null columns and partitioning.

    If ``starts_empty`` is set, the table is not seeded from the warehouse's source.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    starts_empty: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


@dataclass(frozen=True)
class Feed:
    """A source file name and the target table it is loaded into, using that table's key.

    If ``any_day_first`` is set, dates such as 9-1-2018, 09/01/2018 and 9.1.2018 are also accepted.
    """

    file_name: str
    table: Table
    not_delivered: tuple[str, ...] = ()
    any_day_first: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The columns that a source file may contain, mapped to their SQL types."""
        return {
            name: sql_type
            for name, sql_type in self.table.columns.items()
            if name not in self.not_delivered
        }


# Detail layer: ledger data as delivered by the source system.

POSTINGS = Table(
    "ft_posting_f",
    {
        "oper_date": "date",
        "credit_account_rk": "bigint",
        "debet_account_rk": "bigint",
        "credit_amount": MONEY_TYPE,
        "debet_amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by=("oper_date",),
)

SOURCE_BALANCES = Table(
    "ft_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "balance_out": MONEY_TYPE,
    },
    key=("on_date", "account_rk"),
    required=("on_date", "account_rk"),
    partition_by=("on_date",),
)

# Later balances from the source system. Used only to reconcile the marts, never carried forward.
BALANCE_EXTRACT = SOURCE_BALANCES.named("ft_balance_extract")

_ACCOUNT_COLUMNS = {
    "data_actual_date": "date",
    "data_actual_end_date": "date",
    "account_rk": "bigint",
    "account_number": "string",
    "char_type": "string",
    "currency_rk": "bigint",
    "currency_code": "string",
}
ACCOUNTS = Table(
    "md_account_d",
    _ACCOUNT_COLUMNS,
    key=("data_actual_date", "account_rk"),
    required=tuple(_ACCOUNT_COLUMNS),
)

CURRENCIES = Table(
    "md_currency_d",
    {
        "currency_rk": "bigint",
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_code": "string",
        "code_iso_char": "string",
    },
    key=("currency_rk", "data_actual_date"),
    required=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "md_exchange_rate_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_rk": "bigint",
        "reduced_cource": RATE_TYPE,
        "code_iso_num": "string",
    },
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
)

CHART_OF_ACCOUNTS = Table(
    "md_ledger_account_s",
    {
        "chapter": "string",
        "chapter_name": "string",
        "section_number": "int",
        "section_name": "string",
        "subsection_name": "string",
        "ledger1_account": "int",
        "ledger1_account_name": "string",
        "ledger_account": "bigint",
        "ledger_account_name": "string",
        "characteristic": "string",
        "is_resident": "int",
        "is_reserve": "int",
        "is_reserved": "int",
        "is_loan": "int",
        "is_reserved_assets": "int",
        "is_overdue": "int",
        "is_interest": "int",
        "pair_account": "string",
        "start_date": "date",
        "end_date": "date",
        "is_rub_only": "int",
        "min_term": "string",
        "min_term_measure": "string",
        "max_term": "string",
        "max_term_measure": "string",
        "ledger_acc_full_name_translit": "string",
        "is_revaluation": "string",
        "is_correct": "string",
    },
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
)

# Raw layer: clients, their loans and their daily account balances. Keys on clients, holidays,
# client accounts and daily balances are not enforced, so stored rows may violate them.

CLIENTS = Table(
    "dm_client",
    {
        "client_rk": "bigint",
        "effective_from_date": "date",
        "effective_to_date": "date",
        "client_name": "string",
        "birth_date": "date",
        "segment_cd": "string",
        "department_rk": "bigint",
        "address_text": "string",
    },
    key=("client_rk", "effective_from_date"),
    required=("client_rk",),
)

DEALS = Table(
    "rd_deal_info",
    {
        "deal_rk": "bigint",
        "deal_num": "string",
        "deal_name": "string",
        "deal_sum": TOTAL_TYPE,
        "client_rk": "bigint",
        "account_rk": "bigint",
        "agreement_rk": "bigint",
        "deal_start_date": "date",
        "department_rk": "bigint",
        "product_rk": "bigint",
        "deal_type_cd": "string",
        "effective_from_date": "date",
        "effective_to_date": "date",
    },
    key=("deal_rk", "effective_from_date"),
    required=("deal_rk", "effective_from_date"),
)

PRODUCTS = Table(
    "rd_product",
    {
        "product_rk": "bigint",
        "product_name": "string",
        "effective_from_date": "date",
        "effective_to_date": "date",
    },
    key=("product_rk", "effective_from_date"),
    required=("product_rk", "effective_from_date"),
)

HOLIDAY_COLUMNS = {
    "loan_holiday_type_cd": "string",
    "loan_holiday_start_date": "date",
    "loan_holiday_finish_date": "date",
    "loan_holiday_fact_finish_date": "date",
    "loan_holiday_finish_flg": "boolean",
    "loan_holiday_last_possible_date": "date",
}
HOLIDAYS = Table(
    "rd_loan_holiday",
    {
        "deal_rk": "bigint",
        **HOLIDAY_COLUMNS,
        "effective_from_date": "date",
        "effective_to_date": "date",
    },
    key=("deal_rk", "effective_from_date"),
)

CLIENT_ACCOUNTS = Table(
    "rd_account",
    {"account_rk": "bigint", "department_rk": "bigint", "currency_cd": "string"},
    key=("account_rk",),
)

DAILY_SUMS = Table(
    "rd_account_balance",
    {
        "account_rk": "bigint",
        "effective_date": "date",
        "account_in_sum": MONEY_TYPE,
        "account_out_sum": MONEY_TYPE,
    },
    key=("account_rk", "effective_date"),
    required=("account_rk", "effective_date"),
)

CURRENCY_DICTIONARY = Table(
    "dict_currency",
    {
        "currency_cd": "string",
        "currency_name": "string",
        "effective_from_date": "date",
        "effective_to_date": "date",
    },
    key=("currency_cd", "effective_from_date"),
    required=("currency_cd", "effective_from_date"),
)

DELIVERY_LINES = Table(
    "delivery_lines",
    {
        "file_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    key=("file_id", "line_no"),
    required=("file_id", "file_name", "line_no"),
)

# Marts. In the daily marts, run_no identifies the run that wrote each row.

TURNOVER_MART = Table(
    "dm_account_turnover_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "credit_amount": MONEY_TYPE,
        "credit_amount_rub": MONEY_TYPE,
        "debet_amount": MONEY_TYPE,
        "debet_amount_rub": MONEY_TYPE,
        "run_no": "int",
    },
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    starts_empty=True,
)

BALANCE_MART = Table(
    "dm_account_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "balance_out": MONEY_TYPE,
        "balance_out_rub": MONEY_TYPE,
        "run_no": "int",
    },
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    starts_empty=True,
)

# Form 101 reports four figures, each for ruble accounts, foreign-currency accounts and in total.
# Every measure column is followed by a copy prefixed with r_.
REPORT_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in REPORT_FIGURES
    for suffix in ("rub", "val", "total")
)
REPORT_TOTALS = tuple(f"{figure}_total" for figure in REPORT_FIGURES)
REPORT_ROW_KEY = ("chapter", "ledger_account", "characteristic")
# Key and sort order of a filed report. The key excludes chapter.
FILING_KEY = ("from_date", "to_date", "ledger_account", "characteristic")
FILING_ORDER = ("from_date", "ledger_account", "characteristic", "chapter", "to_date")

TRIAL_BALANCE = Table(
    "dm_f101_round_f",
    {
        "from_date": "date",
        "to_date": "date",
        **dict.fromkeys(REPORT_ROW_KEY, "string"),
        **{
            name: MONEY_TYPE
            for measure in REPORT_MEASURES
            for name in (measure, f"r_{measure}")
        },
    },
    key=("from_date", "to_date", *REPORT_ROW_KEY),
    partition_by=("from_date", "to_date"),
    starts_empty=True,
)

LOAN_HOLIDAY_MART = Table(
    "dm_loan_holiday_info",
    {
        "deal_rk": "bigint",
        "effective_from_date": "date",
        "effective_to_date": "date",
        "agreement_rk": "bigint",
        "client_rk": "bigint",
        "department_rk": "bigint",
        "product_rk": "bigint",
        "product_name": "string",
        "deal_type_cd": "string",
        "deal_start_date": "date",
        "deal_name": "string",
        "deal_number": "string",
        "deal_sum": TOTAL_TYPE,
        **HOLIDAY_COLUMNS,
    },
)

CLIENT_BALANCE_MART = Table(
    "dm_account_balance_turnover",
    {
        "account_rk": "bigint",
        "currency_name": "string",
        "department_rk": "bigint",
        "effective_date": "date",
        "account_in_sum": MONEY_TYPE,
        "account_out_sum": MONEY_TYPE,
    },
)

TABLES = (
    POSTINGS,
    SOURCE_BALANCES,
    BALANCE_EXTRACT,
    ACCOUNTS,
    CURRENCIES,
    RATES,
    CHART_OF_ACCOUNTS,
    CLIENTS,
    DEALS,
    PRODUCTS,
    HOLIDAYS,
    CLIENT_ACCOUNTS,
    DAILY_SUMS,
    CURRENCY_DICTIONARY,
    DELIVERY_LINES,
    TURNOVER_MART,
    BALANCE_MART,
    TRIAL_BALANCE,
    LOAN_HOLIDAY_MART,
    CLIENT_BALANCE_MART,
)

# Feeds.

SOURCE_BALANCE_FEED = Feed("ft_balance_f.csv", SOURCE_BALANCES)
POSTING_FEED = Feed("ft_posting_f.csv", POSTINGS, not_delivered=("loaded_at",))
ACCOUNT_FEED = Feed("md_account_d.csv", ACCOUNTS)
CURRENCY_FEED = Feed("md_currency_d.csv", CURRENCIES)
RATE_FEED = Feed("md_exchange_rate_d.csv", RATES)
CHART_FEED = Feed("md_ledger_account_s.csv", CHART_OF_ACCOUNTS)
DEAL_FEED = Feed("deal_info.csv", DEALS)
PRODUCT_FEED = Feed("product_info.csv", PRODUCTS)
CURRENCY_DICTIONARY_FEED = Feed("dict_currency.csv", CURRENCY_DICTIONARY)
TRIAL_BALANCE_FEED = Feed("dm_f101_round_f.csv", TRIAL_BALANCE)

DETAIL_FEEDS = (
    SOURCE_BALANCE_FEED,
    POSTING_FEED,
    ACCOUNT_FEED,
    CURRENCY_FEED,
    RATE_FEED,
    CHART_FEED,
)
RAW_FEEDS = (DEAL_FEED, PRODUCT_FEED, CURRENCY_DICTIONARY_FEED)
LOAD_FEEDS = DETAIL_FEEDS + RAW_FEEDS
