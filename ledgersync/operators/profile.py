"""Column profiling for quick data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute null counts per column, plus blank counts and max length for strings, in one pass."""
    profiles = []
    for index, field in enumerate(df.schema):
        value = df[index]
        text = (
            value
            if isinstance(field.dataType, StringType)
            else lit(None).cast("string")
        )
        profiles.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(value.isNull()).alias("n_null"),
                count_if(trim(text) == "").alias("n_empty"),
                F.max(length(text)).alias("max_length"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
