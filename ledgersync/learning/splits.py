"""Train/test splits for model training and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, right

# Invoice line models train on data before this date and predict on data from this date onwards.
TRAINING_CUTOFF = date(2025, 7, 1)


def is_held_out(account_id: Column | str) -> Column:
    """Return whether an account is in the holdout set (about 20%, by its ID's last hex digit)."""
    return right(account_id, lit(1)).isin("0", "1", "2")
