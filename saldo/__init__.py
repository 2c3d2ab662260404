"""Bank ledger warehouse on Spark: loads, daily marts, the trial balance and data repairs."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
