"""Link CRM accounts to target rows using the reference numbers in their notes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from ledgersync.functions.columns import evaluate_once, alias_columns
from ledgersync.functions.markers import extract_first_ref, has_conflicting_type
from ledgersync.functions.text import match_key
from ledgersync.operators.joins import skew_join, union_by_name
from ledgersync.presets import Ledger, LinkSpec

# Join key between account refs and ledger numbers.
JOIN_KEY = "number_key"
# The number comes first because sorting is faster when the key prefixes differ.
ROLE_JOIN_KEY = (JOIN_KEY, "role")

# Which account wins when several reference the same target row: lowest id, highest id, or none.
DUPLICATE_POLICIES = ("first", "last", "skip")


def parse_notes(accounts: DataFrame, *specs: LinkSpec) -> DataFrame:
    """Replace the long ``description`` column with ``has_notes`` and one ref column per spec.

    Operators accept both raw and parsed accounts, so jobs parse once and store the smaller form.
    """
    if "description" not in accounts.columns:
        return accounts
    refs = {spec.ref_column: extract_first_ref("description", spec) for spec in specs}
    parsed_columns = evaluate_once({"has_notes": isnotnull("description"), **refs})
    return accounts.select("*", parsed_columns).drop("description")


def with_ref(accounts: DataFrame, spec: LinkSpec) -> DataFrame:
    """Add ``ref`` and its join key to each account; both are null if there is no marker."""
    ref = col(spec.ref_column)
    return parse_notes(accounts, spec).withColumns(
        {"ref": ref, JOIN_KEY: match_key(ref)}
    )


def with_number_key(target: DataFrame, spec: LinkSpec) -> DataFrame:
    """Add the join key for each target row's number; it is null if the row cannot be linked."""
    key = match_key(spec.number_column)
    if spec.contact_type:
        key = when(col("dtype") == spec.contact_type, key)
    return target.withColumn(JOIN_KEY, key)


def extract_links(accounts: DataFrame, spec: LinkSpec) -> DataFrame:
    """Return ``(account_id, account_name, ref)`` for accounts whose notes contain the marker."""
    links = extract_links_by_role(accounts, [spec]).filter(isnotnull("ref"))
    return links.select("account_id", "account_name", "ref")


def extract_links_by_role(accounts: DataFrame, specs: Iterable[LinkSpec]) -> DataFrame:
    """Return one row per account and role, linked or not, in a single scan of the accounts."""
    specs = list(specs)
    role_structs = [
        struct(
            lit(spec.role).alias("role"),
            col(spec.ref_column).alias("ref"),
            has_conflicting_type("type", spec).alias("other_type"),
        )
        for spec in specs
    ]
    links = parse_notes(accounts, *specs).select(
        col("id").alias("account_id"),
        col("name").alias("account_name"),
        "has_notes",
        inline(array(*role_structs)),
    )
    return links.withColumn(JOIN_KEY, match_key("ref"))


def union_parties(ledgers: Mapping[Ledger, DataFrame]) -> DataFrame:
    """Union flat ledgers into one table, adding the role, owner type and join key."""
    return union_by_name(
        with_number_key(parties, ledger.link).select(
            lit(ledger.link.role).alias("role"),
            lit(ledger.owner_type).alias("owner_type"),
            "guid",
            "id",
            "name",
            JOIN_KEY,
        )
        for ledger, parties in ledgers.items()
    )


def select_account_per_key(
    accounts: DataFrame,
    spec: LinkSpec,
    values: Mapping[str, Column] | None = None,
    on_duplicate: str = "first",
) -> DataFrame:
    """Return ``n_claimants`` and the winner's ``account_id`` and ``values`` per referenced key."""
    if on_duplicate not in DUPLICATE_POLICIES:
        raise ValueError(
            f"on_duplicate is {on_duplicate!r}; choose from {DUPLICATE_POLICIES}"
        )
    agg_func = max_by if on_duplicate == "last" else min_by
    account_struct = struct(col("id").alias("account_id"), *alias_columns(values or {}))
    accounts_with_ref = with_ref(accounts, spec).filter(isnotnull("ref"))
    winners = accounts_with_ref.groupBy(JOIN_KEY).agg(
        count("*").alias("n_claimants"), agg_func(account_struct, "id").alias("winner")
    )
    if on_duplicate == "skip":
        winners = winners.filter(col("n_claimants") == 1)
    return winners.select(JOIN_KEY, "n_claimants", "winner.*")


def resolve_links(
    accounts: DataFrame, target: DataFrame, spec: LinkSpec, on_duplicate: str = "first"
) -> DataFrame:
    """Return the linked target rows with ``account_id``, ``account_name`` and ``n_claimants``."""
    winners = select_account_per_key(
        accounts, spec, {"account_name": col("name")}, on_duplicate
    )
    return skew_join(with_number_key(target, spec), winners, JOIN_KEY, "inner").drop(
        JOIN_KEY
    )


def compare_policies(
    accounts: DataFrame, target: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Return the ``resolve_links`` result for every ``policy``, using one aggregation and join."""
    account_struct = struct(
        col("id").alias("account_id"), col("name").alias("account_name")
    )
    accounts_with_ref = with_ref(accounts, spec).filter(isnotnull("ref"))
    first_and_last = accounts_with_ref.groupBy(JOIN_KEY).agg(
        count("*").alias("n_claimants"),
        F.min(account_struct).alias("first"),
        F.max(account_struct).alias("last"),
    )
    winners = first_and_last.withColumn(
        "skip", when(col("n_claimants") == 1, col("first"))
    )
    id_columns = [*target.columns, "n_claimants"]
    return (
        skew_join(with_number_key(target, spec), winners, JOIN_KEY, "inner")
        .unpivot(id_columns, list(DUPLICATE_POLICIES), "policy", "winner")
        .filter(isnotnull("winner"))
        .select("policy", *id_columns, "winner.*")
    )
