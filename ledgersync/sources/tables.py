"""Input table readers that validate schemas before any processing starts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersync.presets import LEDGERS, Ledger
from ledgersync.session import run_concurrently
from ledgersync.sources.schemas import SCHEMAS

CATALOG_TABLE_PREFIX = "table:"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def validate_schema(df: DataFrame, required_schema: StructType, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``SchemaError`` listing every invalid column."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in required_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df


def read_table(
    spark: SparkSession, source: str, required_schema: StructType
) -> DataFrame:
    """Read and validate a Parquet path or a ``table:NAME`` catalog table, keeping extra columns."""
    if source.startswith(CATALOG_TABLE_PREFIX):
        spark.catalog.refreshTable(source.removeprefix(CATALOG_TABLE_PREFIX))
        df = spark.table(source.removeprefix(CATALOG_TABLE_PREFIX))
    else:
        df = spark.read.parquet(source)
    return validate_schema(df, required_schema, source)


class Tables:
    """The input tables at one location, accessed by name.

    The location is a directory of ``NAME.parquet`` entries, or ``table:DATABASE`` for catalog
    tables. Keyword arguments override the source of individual tables.
    """

    def __init__(
        self, spark: SparkSession, location: str, **source_overrides: str
    ) -> None:
        self.spark = spark
        self._location = location.rstrip("/")
        self._elsewhere = source_overrides
        self._given: dict[str, DataFrame] = {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = read_table(
                self.spark, self.source_of(name), SCHEMAS[name]
            )
        return self._opened[name]

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables concurrently and return them in the given order."""
        return run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def reopened(self, **overrides: DataFrame) -> Tables:
        """Return a refreshed view of this location, with ``overrides`` replacing the named tables."""
        tables = Tables(self.spark, self._location, **self._elsewhere)
        validated = {
            name: validate_schema(df, SCHEMAS[name], name)
            for name, df in overrides.items()
        }
        tables._given = self._given | validated
        return tables

    def ledgers(self) -> dict[Ledger, DataFrame]:
        """Return the customer and vendor tables, keyed by ledger."""
        return dict(zip(LEDGERS, self.read(*(ledger.table for ledger in LEDGERS))))

    def source_of(self, name: str) -> str:
        """Resolve a table's source to a path or ``table:NAME``."""
        if name in self._elsewhere:
            return self._elsewhere[name]
        if self._location.startswith(CATALOG_TABLE_PREFIX):
            return f"{self._location}.{name}"
        return f"{self._location}/{name}.parquet"
