"""Balance continuity alerts updated from a stream of daily sums that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import MONEY_TYPE, TOTAL_TYPE
from saldo.operators.keys import keep_last
from saldo.schemas import DAILY_SUMS
from saldo.sources.audit import AuditRecord
from saldo.streaming.live_table import LiveTable

_ALERT_SCHEMA = (
    f"struct<effective_date: date, account_in_sum: {MONEY_TYPE}, "
    f"prev_date: date, prev_account_out_sum: {MONEY_TYPE}, difference: {TOTAL_TYPE}>"
)


class BreakAlerts(LiveTable):
    """Balance continuity breaks across all daily sums received so far.

    A new row can create an alert for its own date, and create, update or clear the alert for the
    account's next date, however much later that is. Spark's keyed state therefore holds each
    account's distinct days, so its size is bounded by the date range. Each batch appends the active
    alerts for only the accounts it contains, superseding their earlier alerts.
    """

    name = "live_break_alerts"
    source = DAILY_SUMS
    change_columns = {
        "account_rk": "bigint",
        "batch_id": "bigint",
        "alerts": f"array<{_ALERT_SCHEMA}>",
    }

    def read(self) -> DataFrame:
        """Return the active alerts as of the last committed batch."""
        return super().read().select("account_rk", F.inline("alerts"))

    def _prepare(self, stream: DataFrame) -> DataFrame:
        daily_sums = F.collect_set(F.struct("effective_date", *DAILY_SUMS.attributes))
        return stream.groupBy("account_rk").agg(F.sort_array(daily_sums).alias("days"))

    def _changes_in(
        self, batch: DataFrame, batch_id: int, audit_record: AuditRecord
    ) -> DataFrame:
        candidates = F.transform(
            "days", lambda day, i: _build_alert(day, F.get("days", i - 1))
        )
        alerts = F.filter(candidates, lambda candidate: candidate["difference"] != 0)
        return batch.withColumns({"batch_id": F.lit(batch_id), "alerts": alerts})

    def _fold(self, changes: DataFrame) -> DataFrame:
        return keep_last(changes, ["account_rk"], ["batch_id"])


def _build_alert(day: Column, prev_day: Column) -> Column:
    opening = day["account_in_sum"]
    closing = prev_day["account_out_sum"]
    values = (
        day["effective_date"],
        opening,
        prev_day["effective_date"],
        closing,
        opening - closing,
    )
    return F.struct(*values).cast(_ALERT_SCHEMA)
