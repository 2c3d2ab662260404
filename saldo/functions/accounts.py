"""Column expressions for account numbers, account types and currency codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account types are the Cyrillic capitals U+0410 and U+041F; Latin look-alikes are unknown types.
ACTIVE = "А"
PASSIVE = "П"

# Both currency codes of the ruble.
RUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5


def ledger_account(account_number: str = "account_number") -> Column:
    """Extract the ``ledger_account`` prefix from an account number."""
    return F.substring(account_number, 1, LEDGER_ACCOUNT_LENGTH).alias("ledger_account")


def chart_code(ledger_account: str = "ledger_account") -> Column:
    """Cast a ledger account to its numeric chart of accounts code; null unless all digits."""
    text = F.col(ledger_account)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def is_ruble(currency_code: str = "currency_code") -> Column:
    """Check whether a currency code is one of the ruble codes."""
    return F.col(currency_code).isin(*RUBLE_CODES)


def is_active(char_type: str = "char_type") -> Column:
    """Return true for an active account, false for a passive one and null for an unknown type."""
    return F.when(F.col(char_type) == ACTIVE, True).when(
        F.col(char_type) == PASSIVE, False
    )


def signed_movement(is_active_account: Column, net_debit: Column) -> Column:
    """Return the balance change: debits increase an active account and decrease a passive one."""
    return F.when(is_active_account, net_debit).when(~is_active_account, -net_debit)
