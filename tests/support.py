"""Helpers for building test DataFrames and asserting on results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ledgersync.operators.articles import parse_articles
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.store import Transaction
from ledgersync.sources.tables import Tables


def timestamp_at(**offset):
    """Return 2025-01-01 plus an offset given as ``timedelta`` keyword arguments."""
    return datetime(2025, 1, 1) + timedelta(**offset)


def account(account_id, number=None, **fields):
    """Build a CRM account row, linked to customer ``number`` if one is given."""
    description = None if number is None else f"Kundennummer: {number}"
    return {
        "id": account_id,
        "name": f"Firm {account_id}",
        "description": description,
        **fields,
    }


def make_account_change(seq, minute, account_id, number=None, **fields):
    """Build a change event holding the state of an account at the given minute."""
    timestamps = {
        "ts": timestamp_at(minutes=minute),
        "received_ts": timestamp_at(minutes=minute),
    }
    return {"seq": seq, **timestamps, **account(account_id, number, **fields)}


def make_posting_fields(account_guid):
    """Return all three posting fields set to ``account_guid``."""
    return {
        "post_txn": account_guid,
        "post_lot": account_guid,
        "post_acc": account_guid,
    }


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the schema of input table ``name``; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(name, *rows):
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


def make_df(schema_ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def catalog(*lines):
    """Parse catalog lines into articles, prepending a header and numbering the lines from 1."""
    numbered_lines = enumerate(["Nr;Bezeichnung;Preis", *lines])
    return parse_articles(make_df("line_no long, line string", numbered_lines))


def write_tables(directory, **tables):
    """Write input tables as Parquet files and return an ``Tables`` source for the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{directory}/{name}.parquet")
    return Tables(SparkSession.active(), str(directory))


@contextmanager
def stopped_at(name):
    """Inject a failure right after table ``name`` is written and expect the job or stream to raise it."""
    original_write = Transaction._write

    def write_and_fail(transaction, table_name, df):
        output_dir = original_write(transaction, table_name, df)
        if table_name == name:
            raise InterruptedError("stopped by the test")
        return output_dir

    with patch.object(Transaction, "_write", write_and_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def rows_written(store):
    """Yield a counter that is populated on exit with the number of rows written to each table of ``store``."""
    counts = Counter()
    tables_dir = Path(store.root, "tables")
    existing_files = set(tables_dir.glob("*/*.parquet"))
    yield counts
    for file in set(tables_dir.glob("*/*.parquet")) - existing_files:
        counts += Counter(
            {file.parent.name.rpartition("-")[0]: pq.read_metadata(file).num_rows}
        )


def plain(value):
    """Normalize a Spark or DuckDB value to a hashable, comparable form."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(df, *columns):
    """Count the occurrences of each row, projected onto ``columns`` if any are given."""
    return Counter(map(plain, df.select(*columns or ["*"]).collect()))


def assert_rows(df, columns, expected):
    """Assert that the space-separated ``columns`` contain exactly the expected tuples, in any order."""
    assert to_multiset(df, *columns.split()) == Counter(map(plain, expected))


def index_by_key(df, key):
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def reference_connected_components(nodes, edges):
    """Return the connected components of a graph as a set of frozensets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
