"""Tests for syncing against an embedded SQL database."""

import pytest
from py4j.protocol import Py4JJavaError

from ledgersync.cli import main
from ledgersync.sources.database import ChangeSet, Database
from ledgersync.sources.schemas import SCHEMAS
from ledgersync.sources.tables import SchemaError
from tests.small_books import SAMPLE_TABLES
from tests.support import account, assert_rows, make_df, write_tables

CHANGES_SCHEMA = "id long, change_type string, amount long"


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


@pytest.fixture
def schema(database):
    with database.own_schema("test") as name:
        database.create_table(
            make_df("id long, amount long", [(1, 10), (2, 20)]), name, "t", "id"
        )
        yield name


def read_target_table(database, schema):
    return database.read(schema, "t", "id", make_df("id long", []).schema)


def test_posts_invoices_in_table_with_uppercase_columns(database, schema, tmp_path):
    invoices = write_tables(tmp_path, **SAMPLE_TABLES)["invoices"].drop("date_opened")
    database.create_table(
        invoices.toDF(*map(str.upper, invoices.columns)), schema, "BILLS", "GUID"
    )
    db_args = [
        "--url",
        database.url,
        "--ledger-schema",
        schema,
        "--table",
        "invoices=BILLS",
    ]
    main(
        [
            "post-in-database",
            *db_args,
            "--postings",
            f"{tmp_path}/invoice_postings.parquet",
        ]
    )
    posted = database.read(schema, "BILLS", "guid", invoices.schema)
    assert_rows(posted, "guid post_lot", [("open", "bank"), ("billed", "bank")])


def test_read_raises_on_missing_column(database, schema):
    with pytest.raises(SchemaError, match="column street is missing"):
        database.read(schema, "t", "id", SCHEMAS["addresses"])


def test_constraint_violation_rolls_back_all_changes(database, schema):
    database.execute(f'ALTER TABLE "{schema}"."t" ADD CHECK ("amount" > 0)')
    valid_df = make_df(CHANGES_SCHEMA, [(1, "update", 11)])
    invalid_df = make_df(CHANGES_SCHEMA, [(3, "insert", -1)])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.apply(
            [ChangeSet(schema, "t", "id", df) for df in (valid_df, invalid_df)]
        )
    assert_rows(read_target_table(database, schema), "id amount", [(1, 10), (2, 20)])


def test_restages_rows_duplicated_by_task_retry(database, schema, monkeypatch):
    original_fill = database._fill_new_table

    def fill_with_duplicates_once(df, *args):
        monkeypatch.undo()
        original_fill(df.union(df), *args)

    monkeypatch.setattr(database, "_fill_new_table", fill_with_duplicates_once)
    changes = make_df(CHANGES_SCHEMA, [(1, "update", None), (3, "insert", 30)])
    assert database.apply([ChangeSet(schema, "t", "id", changes)]) == 2
    assert_rows(
        read_target_table(database, schema), "id amount", [(1, None), (2, 20), (3, 30)]
    )


# Expected SQL for writing back two columns. The JDBC URLs are placeholders and are never opened.
EXPECTED_STATEMENTS = {
    "jdbc:mysql://nowhere.invalid/": [
        "UPDATE `books`.`t` t JOIN staged s ON s.`id` = t.`ID` SET t.`A` = s.`a`, t.`B` = s.`b`"
        " WHERE s.`change_type` LIKE 'update'",
        "INSERT INTO `books`.`t` (`ID`, `A`, `B`) SELECT s.`id`, s.`a`, s.`b` FROM staged s"
        " WHERE s.`change_type` LIKE 'insert'",
    ],
    "jdbc:derby:nowhere": [
        'UPDATE "books"."t" SET "A" = (SELECT s."a" FROM staged s WHERE s."id" = "books"."t"."ID"),'
        ' "B" = (SELECT s."b" FROM staged s WHERE s."id" = "books"."t"."ID")'
        """ WHERE "ID" IN (SELECT s."id" FROM staged s WHERE s."change_type" LIKE 'update')""",
        'INSERT INTO "books"."t" ("ID", "A", "B") SELECT s."id", s."a", s."b" FROM staged s'
        """ WHERE s."change_type" LIKE 'insert'""",
    ],
}


@pytest.mark.parametrize("url", EXPECTED_STATEMENTS)
def test_generates_dialect_specific_upsert_statements(spark, url, monkeypatch):
    offline_db = Database(spark, url)
    monkeypatch.setattr(
        offline_db, "_scan", lambda table: make_df("ID long, A int, B int", [])
    )
    changes = ChangeSet(
        "books", "t", "id", make_df("id long, change_type string, a int, b int", [])
    )
    assert offline_db._copy_statements(changes, "staged") == EXPECTED_STATEMENTS[url]


def test_mysql_uses_limit_pagination_and_plain_drop_schema(spark, monkeypatch):
    offline_db = Database(spark, "jdbc:mysql://nowhere.invalid/", connections=2)
    statements = []
    monkeypatch.setattr(
        offline_db, "_value", lambda query: statements.append(query) or 10
    )
    monkeypatch.setattr(offline_db, "execute", statements.append)
    with offline_db.own_schema("trial") as name:
        ranges = offline_db._key_ranges("t", "k")
    assert ranges == ["k IS NOT NULL AND k < 10", "k >= 10 OR k IS NULL"]
    pagination_query = "SELECT k FROM t WHERE k IS NOT NULL ORDER BY k LIMIT 1 OFFSET 5"
    assert statements[-2:] == [pagination_query, f"DROP SCHEMA `{name}`"]
