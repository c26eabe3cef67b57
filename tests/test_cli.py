"""End-to-end tests for every CLI command, from argument parsing to the published table."""

import pytest

from ledgersync.cli import main
from tests.small_books import SAMPLE_TABLES
from tests.support import assert_rows, write_tables

# Each case is (command line, published table, expected row count).
CLI_CASES = [
    ("audit vendor --source {0}", "vendor_link_audit", 3),
    ("sync-all --source {0}", "addresses", 2),
    ("sync-edits customer --source {0}", "last_updates", 1),
    (
        "stage-changes customer --source {0} --on-duplicate skip",
        "ledger_customers_changes",
        1,
    ),
    ("merge-snapshot --source {0}", "crm_accounts", 4),
    ("address-history --source {0}", "address_history", 5),
    ("merge-duplicates --source {0}", "merged_accounts", 4),
    ("load-catalog --catalog {0}/articles.csv", "articles", 1),
    (
        "fill-lines --catalog {0}/articles.csv --requests {0}/line_requests",
        "invoice_lines",
        1,
    ),
    ("append-entries --catalog {0}/articles.csv --source {0}", "invoice_entries", 2),
    (
        "post-invoices --source {0} --table invoice_postings={0}/invoice_postings",
        "invoices",
        2,
    ),
    ("sync-and-post --source {0}", "winning_postings", 1),
    ("billing-run --source {0} --export {0}/export", "held_letters", 1),
    ("export-letters --source {0}", "letters", 1),
    (
        "stream-sync vendor --feed {0}/crm_account_changes --source {0}",
        "ledger_vendors",
        1,
    ),
    ("stream-findings --feed {0}/crm_account_changes --source {0}", "link_findings", 6),
    ("stream-change-rate --feed {0}/crm_account_changes", "daily_changes", 1),
    (
        "stream-bursts --feed {0}/crm_account_changes --files-per-batch 1",
        "edit_bursts",
        1,
    ),
    (
        "stream-lines --feed {0}/line_requests --catalog {0}/articles.csv",
        "invoice_lines",
        1,
    ),
    ("stream-postings --feed {0}/invoice_postings --source {0}", "invoices", 2),
    ("stream-autocomplete --feed {0}/invoice_entries", "autocomplete_updates", 1),
    (
        "stream-alerts --feed {0}/line_requests --posting-feed {0}/invoice_postings --source {0}",
        "alerts",
        2,
    ),
    ("query party_directory --source {0}", "party_directory", 3),
]


@pytest.fixture
def run(tmp_path, store):
    source_dir = tmp_path / "source"
    write_tables(source_dir, **SAMPLE_TABLES)
    for name, rows in SAMPLE_TABLES.items():
        write_tables(source_dir / name, **{name: rows})
    (source_dir / "articles.csv").write_text("Nr;Bezeichnung;Preis\nA1;Tea;3,50\n")
    target_args = ["--target", store.root]
    return lambda command: main(
        [arg.format(source_dir) for arg in command.split()] + target_args
    )


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    CLI_CASES,
    ids=[case[0].split()[0] for case in CLI_CASES],
)
def test_command_publishes_its_table(run, store, line, table, n_rows):
    assert run(line) == 0
    assert store.current()[table].count() == n_rows


def test_custom_marker_changes_resolved_links(run, store, capsys):
    assert run("sync-one customer --source {0} --marker Lieferantennummer:") == 0
    assert_rows(
        store.current()["ledger_customers"], "addr_name", [("Firm v",), (None,)]
    )
    assert (run("tables"), run("show ledger_customers"), run("compact")) == (0, 0, 0)
    stdout = capsys.readouterr().out
    assert "customer_link_audit\t" in stdout and "Firm v" in stdout


def test_existing_target_rejects_changed_link_config(run, capsys):
    assert run("sync-edits customer --source {0}") == 0
    assert run("sync-edits customer --source {0} --ref-width 9") == 1
    assert "start a new target" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("sync-all --source {0}/nowhere", "nowhere"),
        (
            "sync-all --source {0} --table contacts={0}/addresses",
            "column dtype is missing",
        ),
        ("load-catalog --catalog {0}/gone.csv", "gone.csv"),
        ("query no_such_query --source {0}", "no_such_query"),
        ("show no_such_table", "no_such_table"),
    ],
)
def test_error_prints_message_and_returns_nonzero_exit_code(
    run, store, capsys, line, complaint
):
    assert run(line) == 1
    assert complaint in capsys.readouterr().err
    assert list(store.current()) == []
