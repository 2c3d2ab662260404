"""Deduplicate client versions."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from saldo.functions import any_of, zero_if_null
from saldo.operators.keys import assert_unique, find_duplicate_keys
from saldo.plans.clients import deduplicate
from saldo.schemas import CLIENTS, Table
from saldo.session import observe_metrics
from saldo.sources.warehouse import Warehouse

DUPLICATE_CLIENT_KEYS = Table(
    "dq_client_repeated_keys",
    {"client_rk": "bigint", "effective_from_date": "date", "row_count": "bigint"},
    key=CLIENTS.key,
)


class CleanupResult(NamedTuple):
    """Deduplication metrics. ``null_keys`` counts remaining rows with a null in the primary key."""

    repeated_keys: int
    rows_kept: int
    rows_removed: int
    null_keys: int


def deduplicate_clients(warehouse: Warehouse) -> CleanupResult:
    """Record duplicate keys, then overwrite the clients with one row per key, checking uniqueness."""
    with warehouse.step(CLIENTS.name) as run:
        clients = warehouse.read(CLIENTS)
        duplicate_key_count = warehouse.replace(
            DUPLICATE_CLIENT_KEYS, find_duplicate_keys(clients, CLIENTS.key)
        )
        deduplicated_df, observation = observe_metrics(
            deduplicate(clients, surplus=F.count("*") - 1),
            rows_removed=zero_if_null(F.sum("surplus")),
            null_keys=F.count_if(any_of(map(F.isnull, CLIENTS.key))),
        )
        rows_written = warehouse.replace(
            CLIENTS, deduplicated_df, check=partial(assert_unique, key=CLIENTS.key)
        )
        result = CleanupResult(duplicate_key_count, rows_written, **observation.get)
        run.rows_processed, run.details = rows_written, result._asdict()
        if result.null_keys:
            run.warn(f"rows with a null in their key: {result.null_keys}")
    return result
