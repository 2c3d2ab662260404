"""Tests that live tables stay correct regardless of batch boundaries and stream restarts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from saldo.queries.sql import get_query_sql
from saldo.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    CLIENTS,
    DAILY_SUMS,
    DELIVERY_LINES,
    POSTINGS,
    SOURCE_BALANCES,
)
from saldo.sources.tables import stream_table, table_path
from saldo.sources.warehouse import Warehouse, read_table
from saldo.streaming.alerts import BreakAlerts
from saldo.streaming.postings import HourlyLoads, LiveClosingBalances, LiveTurnover
from saldo.streaming.versions import LiveAccounts, LiveClients
from tests.support import (
    JANUARY,
    account,
    as_multiset,
    delivered,
    fail,
    populate_warehouse,
    frame,
    jan,
    posting,
    rows,
    run_sql,
)

LIVE_TABLES = {
    "stream_account_turnover": LiveTurnover,
    "stream_closing_balance": lambda warehouse: LiveClosingBalances(warehouse, JANUARY),
    "stream_load_monitor": HourlyLoads,
    "stream_account_upsert": LiveAccounts,
    "stream_client_dedup": LiveClients,
    "stream_balance_breaks": BreakAlerts,
}


class FailingWarehouse(Warehouse):
    """Warehouse that fails just before or after publishing a given table's second batch."""

    failing_table = None
    publishes_first = False

    def _publish(self, table, manifest, marks=None):
        should_fail = table.name == self.failing_table and marks == {"batch_id": 1}
        if self.publishes_first or not should_fail:
            super()._publish(table, manifest, marks)
        if should_fail:
            fail()


def run_stream(live_table, folder, input_df):
    input_df.write.mode("append").parquet(table_path(folder, live_table.source))
    live_table.follow(folder).awaitTermination()


@pytest.fixture(scope="module")
def interrupted_streams(spark, awkward_tables, tmp_path_factory):
    """Return futures for each live table's rows after three unordered micro-batches.

    The second batch fails twice: once before it is published and once after.
    """

    def run_with_restarts(table_factory):
        folder = tmp_path_factory.mktemp("stream")
        warehouse_args = spark, folder / "warehouse", awkward_tables
        live_table = table_factory(Warehouse(*warehouse_args))
        source_df = read_table(spark, awkward_tables, live_table.source)
        partition_cols = ["file_id"] if live_table.source is DELIVERY_LINES else []
        source_df.repartition(3, *partition_cols).write.parquet(
            table_path(folder, live_table.source)
        )
        stream_df = stream_table(spark, folder, live_table.source, files_per_batch=1)

        for fail_after_publish in (False, True):
            failing_warehouse = FailingWarehouse(*warehouse_args)
            failing_warehouse.failing_table, failing_warehouse.publishes_first = (
                live_table.changes.name,
                fail_after_publish,
            )
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                table_factory(failing_warehouse).start(stream_df).awaitTermination()
        live_table.fold_every = 1
        live_table.start(stream_df).awaitTermination()
        assert live_table.last_batch == 2
        return live_table.read().drop("source_line_no").collect()

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_with_restarts, factory)
            for name, factory in LIVE_TABLES.items()
        }


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_restarts_do_not_lose_or_duplicate_rows(
    interrupted_streams, awkward_tables, name
):
    _, expected = run_sql(awkward_tables, get_query_sql(name))
    assert as_multiset(interrupted_streams[name].result()) == as_multiset(expected)


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    def append_clients(*clients):
        frame(spark, CLIENTS, clients).write.mode("append").parquet(
            table_path(tmp_path, CLIENTS)
        )

    live_table = LiveClients(warehouse)
    append_clients((1, jan(1), None, "open"))
    query = live_table.follow(tmp_path, every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_clients((1, jan(1), jan(9), "arrives later but ends sooner"))
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows(live_table.read(), "client_name", "rows_seen") == [("open", 2)]


def test_late_rows_update_then_retract_alert(spark, warehouse, tmp_path):
    alerts = BreakAlerts(warehouse)
    steps = [
        ([(1, jan(1), 0, 10), (1, jan(90), 30, 40)], [(jan(90), jan(1), 20)]),
        ([(1, jan(40), 10, 25)], [(jan(90), jan(40), 5)]),
        ([(1, jan(41), 25, 30), (1, jan(-5), 0, 1)], [(jan(1), jan(-5), -1)]),
    ]
    for daily_sums, expected_alerts in steps:
        run_stream(alerts, tmp_path, frame(spark, DAILY_SUMS, daily_sums))
        assert (
            rows(alerts.read(), "effective_date", "prev_date", "difference")
            == expected_alerts
        )


def test_rows_written_per_batch_are_independent_of_state_size(spark, tmp_path):
    def build_accounts_file(keys):
        lines = [";".join(map(str, account(n, jan(n % 300)))) for n in keys]
        return delivered(len(keys), ACCOUNT_FEED, ";".join(ACCOUNTS.columns), *lines)

    row_factories = {
        POSTINGS: lambda keys: [
            posting(1 + n % 31, debit=n, credit=n, amount=1) for n in keys
        ],
        CLIENTS: lambda keys: [(n, jan(n % 300)) for n in keys],
        DAILY_SUMS: lambda keys: [
            (n, jan(n % 300 + len(keys) % 7), 1, 2) for n in keys
        ],
        DELIVERY_LINES: build_accounts_file,
    }

    def count_second_batch_rows(name, state_size):
        folder = tmp_path / f"{name}-{state_size}"
        live_table = LIVE_TABLES[name](Warehouse(spark, folder / "warehouse"))
        files = []
        for size in (state_size, 100):
            run_stream(
                live_table,
                folder,
                frame(
                    spark,
                    live_table.source,
                    row_factories[live_table.source](range(size)),
                ),
            )
            files.append(
                set(live_table.warehouse.read(live_table.changes).inputFiles())
            )
        assert files[0] < files[1]
        return spark.read.parquet(*files[1] - files[0]).count()

    cases = product(LIVE_TABLES.keys() - {"stream_load_monitor"}, (500, 5000))
    with ThreadPoolExecutor(5) as pool:
        assert set(pool.map(count_second_batch_rows, *zip(*cases))) == {100}


def test_compacts_changelog_when_size_doubles_and_detects_lost_checkpoint(
    spark, warehouse
):
    live_table = LiveTurnover(warehouse)
    row_counts = []
    live_table.fold_every = 1
    for batch_id, days in enumerate([(1, 2), (1,), (2,)]):
        batch_df = frame(
            spark, POSTINGS, [posting(n, debit=1, credit=1, amount=5) for n in days]
        )
        live_table.apply(batch_df, batch_id)
        row_counts.append(warehouse.read(live_table.changes).count())

    assert row_counts == [2, 3, 2]
    assert rows(live_table.read(), "debet_amount") == [(10,), (10,)]
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        live_table.apply(batch_df, 0)


def test_live_tables_return_static_rows_before_first_batch(warehouse):
    populate_warehouse(
        warehouse, {ACCOUNTS: [account(1)], SOURCE_BALANCES: [(jan(0), 1, 1, 100)]}
    )

    assert rows(LiveClosingBalances(warehouse, JANUARY).read()) == [(1, 100, 100)]
    assert rows(LiveAccounts(warehouse).read()) == [(*account(1), None, None)]
