"""Streaming sources for feeds: directories that continuously receive Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgersync.session import new_temp_path
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.tables import CATALOG_TABLE_PREFIX, Tables


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_feed(tables: Tables, table: str, batches: int = 3) -> DataFrame:
    """Replay an entire archived feed, unchanged, in about ``batches`` micro-batches.

    Use this to backfill a stream's target. Micro-batches consist of whole files, so an archive
    that is a catalog table or has too few files is first copied to a temporary directory.
    """
    spark = tables.spark
    df = tables[table]
    path = tables.source_of(table)
    if path.startswith(CATALOG_TABLE_PREFIX) or len(df.inputFiles()) < batches:
        path = new_temp_path(spark, table)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    return read_feed(spark, path, table, math.ceil(len(df.inputFiles()) / batches))
