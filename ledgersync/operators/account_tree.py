"""Chart of accounts hierarchy: account paths and rollups over descendants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    reverse,
    size,
    struct,
    when,
)

from ledgersync.functions.billing import amount_or_zero, compute_entry_amount
from ledgersync.functions.columns import alias_columns
from ledgersync.operators.graphs import resolve_chains


def build_account_paths(ledger_accounts: DataFrame) -> DataFrame:
    """Return each account's ``status`` (ok, orphan or cycle) and its hierarchy columns.

    These are null unless the status is ok: the colon-separated ``path``, ``depth``, ``top_guid``
    and ``lineage``, the guids from the account itself up to the root.
    """
    path_element = struct("guid", coalesce("name", lit("")).alias("name"))
    nodes = ledger_accounts.select("guid", "parent_guid", array(path_element))
    chains = resolve_chains(nodes.toDF("node", "next", "trail"))
    hierarchy_cols = {
        "path": array_join(reverse("trail.name"), ":"),
        "depth": size("trail"),
        "top_guid": col("last"),
        "lineage": col("trail.guid"),
    }
    is_rooted = col("status") == "ok"
    return chains.replace({"ends": "ok", "dangling": "orphan"}, subset="status").select(
        col("node").alias("guid"),
        "status",
        *alias_columns(
            {name: when(is_rooted, value) for name, value in hierarchy_cols.items()}
        ),
    )


def roll_up_income(entries: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Aggregate entry counts and amounts per account, with and without its descendants.

    Entries are pre-aggregated by path, so only one row per account is exploded to its ancestors.
    If accounts share a path, its entries are assigned to the one with the smallest guid.
    """
    accounts = build_account_paths(ledger_accounts).filter(col("status") == "ok")
    path_lineages = accounts.groupBy("path").agg(
        min_by("lineage", "guid").alias("lineage")
    )
    path_totals = entries.groupBy(col("income_account").alias("path")).agg(
        count("*").alias("entries"), F.sum(compute_entry_amount()).alias("amount")
    )
    is_own = col("height") == 0
    account_totals = (
        path_totals.join(path_lineages, "path")
        .select("entries", "amount", posexplode("lineage").alias("height", "guid"))
        .groupBy("guid")
        .agg(
            F.sum(when(is_own, col("entries"))).alias("own_entries"),
            F.sum(when(is_own, col("amount"))).alias("own_amount"),
            F.sum("entries").alias("total_entries"),
            F.sum("amount").alias("total_amount"),
        )
    )
    rollup = accounts.select("guid", "path").join(account_totals, "guid", "left")
    return rollup.fillna(0, ["own_entries", "total_entries"]).withColumns(
        {name: amount_or_zero(name) for name in ("own_amount", "total_amount")}
    )
