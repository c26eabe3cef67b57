"""JDBC database access with partitioned reads and atomic upserts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ledgersync.sources.tables import validate_schema

URL_CONFIG_KEY = "spark.ledgersync.database.url"

_MAX_COPY_ATTEMPTS = 3


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert into one table: ``key``, ``change_type`` (update or insert) and new values."""

    schema: str
    table: str
    key: str
    rows: DataFrame


class Database:
    """A JDBC database that Spark accesses with at most ``connections`` connections per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.connections = connections
        self._properties = dict(properties or {})
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._is_mysql = url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
        self._created: set[tuple[str, str]] = set()

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the session's configured database, defaulting to embedded Derby in local mode."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        if url:
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_CONFIG_KEY}: executors cannot see an embedded database"
            )
        return cls(spark, "jdbc:derby:memory:ledgersync;create=true")

    def read(
        self, schema: str, table: str, key: str, required_schema: StructType
    ) -> DataFrame:
        """Validate a table's schema and read it in equal range partitions of its unique ``key``.

        Column names are lowercased, regardless of their case in the database.
        """
        qualified_name = self._name(schema, table)
        column_map = self._spelling(qualified_name)
        validate_schema(
            self._scan(qualified_name).toDF(*column_map),
            required_schema,
            qualified_name,
        )
        return self._scan(
            qualified_name, self._key_ranges(qualified_name, column_map[key])
        ).toDF(*column_map)

    @contextmanager
    def own_schema(self, prefix: str) -> Iterator[str]:
        """Create a temporary schema, dropping it and its ``create_table`` tables on exit."""
        schema = _generate_unique_name(prefix)
        self.execute(f"CREATE SCHEMA {self._name(schema)}")
        try:
            yield schema
        finally:
            for created_table in [
                table_id for table_id in self._created if table_id[0] == schema
            ]:
                self._drop_created(*created_table)
            self.execute(
                f"DROP SCHEMA {self._name(schema)}{'' if self._is_mysql else ' RESTRICT'}"
            )

    def create_table(self, df: DataFrame, schema: str, table: str, key: str) -> None:
        """Write a DataFrame to a new table with an index on ``key``.

        Spark commits each task separately, so a task that runs twice writes duplicate rows. The
        write is retried if the row counts do not match.
        """
        qualified_name = self._name(schema, table)
        expected_count = df.count()
        for _ in range(_MAX_COPY_ATTEMPTS):
            self._fill_new_table(df, qualified_name, key)
            self._created.add((schema, table))
            if self._value(f"SELECT COUNT(*) FROM {qualified_name}") == expected_count:
                self.execute(
                    f"CREATE INDEX {_generate_unique_name('key')} ON {qualified_name} ({self._name(key)})"
                )
                return
            self._drop_created(schema, table)
        raise RuntimeError(f"Could not copy each row to {qualified_name} exactly once")

    def apply(self, change_sets: Sequence[ChangeSet]) -> int:
        """Apply all change sets in one transaction and return the number of rows written.

        Spark's JDBC writer can only insert, so executors load staging tables and the database
        upserts from them. The rows should be checkpointed, as they are read more than once.
        """
        with ExitStack() as cleanup:
            statements = []
            for change_set in change_sets:
                if not change_set.rows.isEmpty():
                    staging_table = change_set.schema, _generate_unique_name("staging")
                    self.create_table(change_set.rows, *staging_table, change_set.key)
                    cleanup.callback(self._drop_created, *staging_table)
                    statements += self._copy_statements(
                        change_set, self._name(*staging_table)
                    )
            return self.execute(*statements)

    def execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the number of affected rows."""
        with self._transaction() as jdbc_statement:
            return sum(jdbc_statement.executeUpdate(sql) for sql in statements)

    def _fill_new_table(self, df: DataFrame, table: str, key: str) -> None:
        writer = df.repartition(self.connections, key).write
        if df.schema[key].dataType == StringType():
            writer = writer.option("createTableColumnTypes", f"`{key}` VARCHAR(255)")
        writer.jdbc(self.url, table, "errorifexists", self._properties)

    def _drop_created(self, schema: str, table: str) -> None:
        self._created.remove((schema, table))
        self.execute(f"DROP TABLE {self._name(schema, table)}")

    def _copy_statements(self, change_set: ChangeSet, staging_table: str) -> list[str]:
        """Build the UPDATE and INSERT statements that upsert from a staging table.

        MySQL joins the two tables once. Standard SQL without MERGE needs a subquery per column.
        """
        table = self._name(change_set.schema, change_set.table)
        column_map = self._spelling(table)
        columns = change_set.rows.drop("change_type").columns
        source_exprs = {column_map[name]: f"s.{self._name(name)}" for name in columns}
        key = column_map[change_set.key]
        update_exprs = {
            column: expr for column, expr in source_exprs.items() if column != key
        }
        type_filter = f"WHERE s.{self._name('change_type')} LIKE"
        if self._is_mysql:
            assignments = ", ".join(
                f"t.{column} = {expr}" for column, expr in update_exprs.items()
            )
            join_clause = (
                f"{table} t JOIN {staging_table} s ON {source_exprs[key]} = t.{key}"
            )
            update_sql = (
                f"UPDATE {join_clause} SET {assignments} {type_filter} 'update'"
            )
        else:
            correlated_from = (
                f"FROM {staging_table} s WHERE {source_exprs[key]} = {table}.{key}"
            )
            assignments = ", ".join(
                f"{c} = (SELECT {v} {correlated_from})" for c, v in update_exprs.items()
            )
            update_keys_query = f"SELECT {source_exprs[key]} FROM {staging_table} s {type_filter} 'update'"
            update_sql = (
                f"UPDATE {table} SET {assignments} WHERE {key} IN ({update_keys_query})"
            )
        new_rows_query = f"SELECT {', '.join(source_exprs.values())} FROM {staging_table} s {type_filter} 'insert'"
        return [
            update_sql,
            f"INSERT INTO {table} ({', '.join(source_exprs)}) {new_rows_query}",
        ]

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"fetchsize": "10000", **self._properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _spelling(self, table: str) -> dict[str, str]:
        """Map a table's lowercased column names to their quoted identifiers."""
        return {
            column.lower(): self._name(column) for column in self._scan(table).columns
        }

    def _key_ranges(self, table: str, key: str) -> list[str]:
        """Build predicates that partition a table evenly, using the database's own sort order."""
        partition_size = math.ceil(
            self._value(f"SELECT COUNT(*) FROM {table}") / self.connections
        )
        offset_clause = f"OFFSET {partition_size} ROWS FETCH NEXT 1 ROWS ONLY"
        if self._is_mysql:
            offset_clause = f"LIMIT 1 OFFSET {partition_size}"
        predicates, lower_bound = [], f"{key} IS NOT NULL"
        for _ in range(self.connections - 1):
            boundary = self._value(
                f"SELECT {key} FROM {table} WHERE {lower_bound} ORDER BY {key} {offset_clause}"
            )
            if boundary is None:
                break
            literal = self._dialect.compileValue(boundary)
            predicates.append(f"{lower_bound} AND {key} < {literal}")
            lower_bound = f"{key} >= {literal}"
        return [*predicates, f"{lower_bound} OR {key} IS NULL"]

    def _name(self, *parts: str) -> str:
        return ".".join(self._dialect.quoteIdentifier(part) for part in parts)

    def _value(self, query: str):
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return result_set.getObject(1) if result_set.next() else None

    @contextmanager
    def _transaction(self):
        """Yield a JDBC statement in a transaction, using Spark's own connection factory."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self._properties)
        )
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
