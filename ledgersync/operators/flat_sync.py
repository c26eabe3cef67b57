"""Sync names and addresses from CRM accounts to ledger customers and vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgersync.functions.addresses import (
    get_ledger_columns,
    build_ledger_values,
    format_letter_address,
)
from ledgersync.functions.columns import count_true, alias_columns
from ledgersync.functions.text import is_blank
from ledgersync.operators.joins import has_hot_key, skew_join, update_from
from ledgersync.operators.links import JOIN_KEY, select_account_per_key, with_number_key
from ledgersync.presets import CUSTOMERS, VENDORS, Ledger


def format_address_lines(accounts: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per account and address kind, formatted as a five-line mailing address."""
    address_structs = [
        struct(lit(kind).alias("kind"), *alias_columns(format_letter_address(kind)))
        for kind in kinds
    ]
    return accounts.select(
        col("id").alias("account_id"), inline(array(*address_structs))
    )


def sync_ledger(
    accounts: DataFrame, parties: DataFrame, ledger: Ledger, on_duplicate: str = "first"
) -> DataFrame:
    """Overwrite the address columns of every linked ledger row, even with null values.

    No rows are inserted or deleted. Unlinked rows and all other columns are unchanged.
    """
    selected_accounts = select_account_per_key(
        accounts, ledger.link, build_ledger_values(ledger), on_duplicate
    )
    updates = selected_accounts.select(JOIN_KEY, *get_ledger_columns(ledger))
    keyed_parties = with_number_key(parties, ledger.link)
    return update_from(
        keyed_parties, updates, JOIN_KEY, hot_keys=has_hot_key(keyed_parties, JOIN_KEY)
    ).drop(JOIN_KEY)


def sync_customers(
    accounts: DataFrame, customers: DataFrame, on_duplicate: str = "first"
) -> DataFrame:
    """Update ledger customers with the billing and shipping address of their linked account."""
    return sync_ledger(accounts, customers, CUSTOMERS, on_duplicate)


def sync_vendors(
    accounts: DataFrame, vendors: DataFrame, on_duplicate: str = "first"
) -> DataFrame:
    """Update ledger vendors with the billing address of their linked account."""
    return sync_ledger(accounts, vendors, VENDORS, on_duplicate)


def with_incoming_values(
    accounts: DataFrame, parties: DataFrame, ledger: Ledger, on_duplicate: str = "first"
) -> DataFrame:
    """Dry-run a sync: add ``account_id`` and a struct of ``incoming`` values to the ledger table.

    Both are null for unlinked rows.
    """
    incoming = {"incoming": struct(*alias_columns(build_ledger_values(ledger)))}
    selected_accounts = select_account_per_key(
        accounts, ledger.link, incoming, on_duplicate
    ).drop("n_claimants")
    return skew_join(
        with_number_key(parties, ledger.link), selected_accounts, JOIN_KEY
    ).drop(JOIN_KEY)


def find_pending_updates(
    accounts: DataFrame, parties: DataFrame, ledger: Ledger, on_duplicate: str = "first"
) -> DataFrame:
    """Return ``guid``, ``account_id``, ``n_changed`` and new values of rows a sync would change."""
    n_changed = count_true(
        ~equal_null(name, f"incoming.{name}") for name in get_ledger_columns(ledger)
    ).alias("n_changed")
    linked = with_incoming_values(accounts, parties, ledger, on_duplicate).filter(
        isnotnull("account_id")
    )
    compared = linked.select("guid", "account_id", n_changed, "incoming.*")
    return compared.filter(col("n_changed") > 0)


def summarize_drift(
    accounts: DataFrame, parties: DataFrame, ledger: Ledger
) -> DataFrame:
    """Count, per address column, the linked rows a sync would keep, fill, erase or replace."""
    column_stats = []
    for name in get_ledger_columns(ledger):
        old, new = col(name), col("incoming")[name]
        change_type = (
            when(old.eqNullSafe(new) | (is_blank(old) & is_blank(new)), "same")
            .when(is_blank(old), "filled")
            .when(is_blank(new), "erased")
            .otherwise("replaced")
        )
        counts = [
            count_if(change_type == kind).alias(f"n_{kind}")
            for kind in ("same", "filled", "erased", "replaced")
        ]
        column_stats.append(struct(lit(name).alias("column_name"), *counts))
    linked = with_incoming_values(accounts, parties, ledger).filter(
        isnotnull("account_id")
    )
    totals = linked.agg(array(*column_stats).alias("tallies"))
    return totals.select(lit(ledger.link.role).alias("role"), inline("tallies"))
