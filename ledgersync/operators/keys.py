"""Surrogate key generation for new rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col

from ledgersync.operators.ordered import with_row_number
from ledgersync.session import run_concurrently


def allocate_keys(
    new_rows: DataFrame,
    existing_keys: DataFrame,
    order_by: Sequence[str],
    key_column: str = "id",
) -> DataFrame:
    """Assign consecutive keys greater than every value in any column of ``existing_keys``.

    Include foreign keys as well as primary keys so that a dangling reference cannot accidentally
    resolve to a new row. Keys are assigned in ``order_by`` order, so they are deterministic across
    runs and partitionings.
    """
    max_key, numbered_rows = run_concurrently(
        new_rows.sparkSession,
        lambda: existing_keys.agg(
            F.max(array_max(array(*existing_keys.columns)))
        ).first()[0],
        lambda: with_row_number(new_rows, order_by, key_column),
    )
    return numbered_rows.withColumn(key_column, col(key_column) + (max_key or 0))
