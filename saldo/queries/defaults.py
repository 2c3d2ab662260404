"""Default dates and periods for queries."""

from datetime import date, datetime

from saldo.periods import Period

REPORT_DATE = date(2018, 2, 1)
LEDGER_MONTH = Period.reported_on(REPORT_DATE)
CLOSED_AT = datetime(2018, 2, 1)
LOAN_YEAR = Period.year(2023)
