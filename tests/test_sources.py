"""Tests for reading tables and catalog files, and for publishing results."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ledgersync.operators.changes import ChangeSet
from ledgersync.session import new_temp_path
from ledgersync.sources import store as stores
from ledgersync.sources.catalog import (
    read_article_catalog,
    read_text_lines,
    write_catalog_text,
)
from ledgersync.sources.store import Store
from ledgersync.sources.tables import SchemaError, Tables
from tests.support import assert_rows, make_df, table


def test_schema_error_lists_all_missing_or_mistyped_columns(spark, tmp_path):
    make_df("guid long, name string", []).write.parquet(
        str(tmp_path / "ledger_accounts.parquet")
    )
    error_pattern = "guid is bigint, expected string.*parent_guid is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        Tables(spark, str(tmp_path))["ledger_accounts"]


def test_metastore_tables_and_extra_columns_are_accepted(spark):
    accounts_df = table("ledger_accounts", {"guid": "a"}).withColumn("code", lit(7))
    accounts_df.write.saveAsTable("ledger_accounts")
    database_source = Tables(spark, "table:default")
    override_source = Tables(spark, "/nowhere", ledger_accounts="table:ledger_accounts")
    for source in (database_source, override_source):
        assert_rows(source["ledger_accounts"], "guid code", [("a", 7)])


@pytest.mark.parametrize(("sep", "line_break"), [(";", "\n"), ("|", "\r\n")])
def test_catalog_fields_are_parsed_by_position_and_kept_verbatim(
    spark, tmp_path, sep, line_break
):
    lines = ["A0;a header", '007; "Öl ;3,50;bag;500 g', "", "  ", "# remark"]
    path = tmp_path / "articles.csv"
    path.write_bytes(line_break.join(lines).replace(";", sep).encode())
    expected = [
        (2, "007", ' "Öl ', "3,50", f"bag{sep}500 g"),
        (5, "# remark", "", "", ""),
    ]
    articles = read_article_catalog(spark, str(path), sep, line_break)
    assert_rows(articles, "line_no article_id description price rest", expected)


def test_line_order_is_preserved_across_files_and_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    lines = [
        f"{n * 7919 % 1000};ä\r{'x' * (n % 40)}" if n % 9 else "" for n in range(1000)
    ]
    rows_with_gaps = [(3 * n, line) for n, line in enumerate(lines)]
    write_catalog_text(
        make_df("line_no long, line string", rows_with_gaps[::-1]), f"{tmp_path}/text"
    )
    assert_rows(
        read_text_lines(spark, f"{tmp_path}/text"), "line_no line", enumerate(lines, 1)
    )


def test_missing_catalog_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_article_catalog(spark, f"{tmp_path}/gone.csv")


def test_temp_path_is_under_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_publish_is_atomic_across_tables(spark, store):
    with store.publish() as draft:
        draft.replace(a=spark.range(1), b=spark.range(1))
        assert list(store.current()) == []
    with pytest.raises(PySparkException), store.publish() as draft:
        draft.replace(a=spark.range(2))
        draft.replace(b=spark.range(2).select(col("id") % 0))
    assert [df.count() for df in store.current().values()] == [1, 1]


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slow_draft:
        slow_draft.notes["writer"] = "slow"
        with Store(spark, store.root).publish() as fast_draft:
            fast_draft.notes["writer"] = "quick"
    assert store.current().notes == {"writer": "quick"}


def test_current_returns_latest_version(store):
    for version in range(1, 20):
        with store.publish() as draft:
            draft.notes["number"] = version
        assert store.current().notes == {"number": version}


def test_compaction_preserves_rows_and_deletes_no_files(spark, store):
    for start in (0, 2):
        with store.publish() as draft:
            draft.append(log=spark.range(start, start + 2))
    store.compact()
    assert len(store.current().folders("log")) == 1
    assert_rows(store.current()["log"], "id", zip(range(4)))
    assert store.unused_folders() == sorted(draft.folders("log"))
    assert all(Path(folder).exists() for folder in store.unused_folders())


def test_change_sets_override_rows_and_are_periodically_compacted(store, monkeypatch):
    monkeypatch.setattr(stores, "AMENDMENTS_BEFORE_FOLDING", 3)
    rows = dict.fromkeys(range(40), "first")
    with store.publish() as draft:
        draft.replace(t=make_df("id long, text string", rows.items()))
    steps = [([1, 2], {1: None, 50: "new"}), ([50], {2: "back"}), ([1], {1: "again"})]
    steps += [([2], {}), (range(20), {})]
    for (changed_keys, after), n_folders in zip(steps, (2, 3, 2, 3, 1)):
        before = {key: rows.pop(key) for key in changed_keys if key in rows}
        rows |= after
        with store.publish() as draft:
            image_dfs = (
                make_df("id long, text string", image.items())
                for image in (before, after)
            )
            draft.amend(t=ChangeSet(["id"], *image_dfs))
        assert_rows(store.current()["t"], "id text", rows.items())
        assert len(store.current().folders("t")) == n_folders
