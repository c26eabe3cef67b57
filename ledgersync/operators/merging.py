"""Merge the duplicate accounts of a company into a single surviving record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct

from ledgersync.functions.addresses import LEDGER_PREFIX, get_address_parts
from ledgersync.functions.columns import count_true
from ledgersync.functions.markers import rewrite_note_markers
from ledgersync.functions.text import is_blank
from ledgersync.operators.duplicates import cluster_duplicate_accounts
from ledgersync.operators.history import VERSION_ORDER
from ledgersync.operators.joins import last_per_key, with_membership
from ledgersync.operators.links import (
    ROLE_JOIN_KEY,
    extract_links_by_role,
    union_parties,
)
from ledgersync.presets import Ledger
from ledgersync.session import checkpoint


def merge_duplicates(
    accounts: DataFrame, ledgers: Mapping[Ledger, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated accounts and a merge history with original notes and ``survivor_id``.

    ``accounts`` must hold the current version of each account. Each cluster keeps its lowest id,
    which is the one a sync already prefers. The survivor takes the latest non-blank name, type and
    notes. For each address type it takes the most complete address as a unit, so fields from
    different addresses are never mixed. Its notes are rewritten to hold one marker per role.
    Accounts without duplicates are unchanged.
    """
    survivor_mapping = checkpoint(
        cluster_duplicate_accounts(accounts).select(
            "account_id", col("cluster_id").alias("survivor_id")
        )
    )
    clusters = survivor_mapping.withColumnRenamed("account_id", "id")
    cluster_members = accounts.join(clusters, "id")

    def select_best_value(value: Column | str, completeness: Column) -> Column:
        return max_by(value, struct(completeness, *VERSION_ORDER, "id"))

    address_parts = {
        address_type: list(get_address_parts(address_type).values())
        for address_type in LEDGER_PREFIX
    }
    unique_accounts = accounts.join(clusters, "id", "left_anti").drop(*VERSION_ORDER)
    address_columns = [part for parts in address_parts.values() for part in parts]
    merged_records = cluster_members.groupBy("survivor_id").agg(
        *(
            select_best_value(name, ~is_blank(col(name).cast("string"))).alias(name)
            for name in unique_accounts.drop("id").drop(*address_columns).columns
        ),
        *(
            select_best_value(
                struct(*parts), count_true(~is_blank(part) for part in parts)
            ).alias(address_type)
            for address_type, parts in address_parts.items()
        ),
    )
    refs = {ledger.link: col(ledger.link.ref_column) for ledger in ledgers}
    survivors = (
        merged_records.join(
            _select_surviving_refs(accounts, survivor_mapping, ledgers),
            "survivor_id",
            "left",
        )
        .select(
            "*",
            *(f"{address_type}.*" for address_type in address_parts),
            col("survivor_id").alias("id"),
        )
        .withColumn("description", rewrite_note_markers(col("description"), refs))
    )
    merge_history = cluster_members.select(
        col("id").alias("account_id"), "survivor_id", "name", "description"
    )
    return (
        unique_accounts.union(survivors.select(unique_accounts.columns)),
        merge_history,
    )


def _select_surviving_refs(
    accounts: DataFrame,
    survivor_mapping: DataFrame,
    ledgers: Mapping[Ledger, DataFrame],
) -> DataFrame:
    """Select one ref per cluster and role, preferring known numbers, then the most frequent."""
    specs = [ledger.link for ledger in ledgers]
    ref_counts = (
        extract_links_by_role(accounts, specs)
        .filter(isnotnull("ref"))
        .join(survivor_mapping, "account_id")
        .groupBy("survivor_id", *ROLE_JOIN_KEY)
        .agg(count("*").alias("votes"), F.min("ref").alias("ref"))
    )
    candidates = with_membership(
        ref_counts, union_parties(ledgers), ROLE_JOIN_KEY, "known"
    )
    selected_refs = last_per_key(
        candidates, ["survivor_id", "role"], ["known", "votes", "ref"]
    )
    pivoted = selected_refs.groupBy("survivor_id").pivot(
        "role", [spec.role for spec in specs]
    )
    return pivoted.agg(F.min("ref")).toDF(
        "survivor_id", *(spec.ref_column for spec in specs)
    )
