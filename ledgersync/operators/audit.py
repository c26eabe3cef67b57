"""Audit checks for mismatched, duplicate, missing and dangling links.

Findings are advisory. They never block or filter a sync.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from ledgersync.functions.columns import collect_true_labels
from ledgersync.functions.markers import has_conflicting_type
from ledgersync.functions.text import match_key
from ledgersync.operators.joins import skew_join, null_salted_join, union_by_name
from ledgersync.operators.links import (
    JOIN_KEY,
    ROLE_JOIN_KEY,
    extract_links,
    extract_links_by_role,
    union_parties,
    with_number_key,
    with_ref,
)
from ledgersync.operators.lists import collect_ordered
from ledgersync.presets import Ledger, LinkSpec

TYPE_MISMATCH = 1
DUPLICATE = 2
UNLINKED = 3
DANGLING = 4
SEVERITY = {
    TYPE_MISMATCH: "warning",
    DUPLICATE: "error",
    UNLINKED: "info",
    DANGLING: "error",
}

# Message template for each check.
MESSAGES = {
    TYPE_MISMATCH: "Reference and account type of {source} account do not match: %s (%s)",
    DUPLICATE: "%s {source} accounts refer to the same {target} %s: %s (%s)",
    UNLINKED: "{source} account has no reference to a {target}: %s (%s)",
    DANGLING: "{source} account has invalid reference to {target}: %s (%s) -> %s",
}


def _format_findings(
    df: DataFrame, spec: LinkSpec, check_no: int, subject_col: str, *detail_cols: str
) -> DataFrame:
    """Format each input row as a report row. The message is null if any detail column is null."""
    template = MESSAGES[check_no].format(
        source=spec.source_label, target=spec.target_label
    )
    is_complete = lit(True)
    for detail_col in detail_cols:
        is_complete &= isnotnull(detail_col)
    return df.select(
        lit(check_no).alias("check_no"),
        col(subject_col).alias("subject"),
        lit(SEVERITY[check_no]).alias("message_type"),
        when(is_complete, format_string(template, *detail_cols)).alias("message"),
    )


def audit_type_mismatch(accounts: DataFrame, spec: LinkSpec) -> DataFrame:
    """Report a warning for each account whose type conflicts with the type its marker implies."""
    mismatched = with_ref(accounts, spec).filter(
        isnotnull("ref") & has_conflicting_type("type", spec)
    )
    return _format_findings(mismatched, spec, TYPE_MISMATCH, "id", "name", "id")


def audit_duplicate_links(links: DataFrame, spec: LinkSpec) -> DataFrame:
    """Report one error per ref shared by multiple accounts, listing all of them in id order."""
    keyed = links.withColumn(JOIN_KEY, match_key("ref"))
    grouped = collect_ordered(
        keyed, JOIN_KEY, ["account_id"], _collapse_links, _collapse_links, at_least=2
    )
    duplicates = grouped.select("n_items", "packed.*")
    detail_cols = ("n_items", "ref", "account_name", "account_id")
    return _format_findings(duplicates, spec, DUPLICATE, "ref", *detail_cols)


def _collapse_links(links: Column) -> Column:
    """Collapse an array of links into one, with the minimum ref and concatenated names and ids."""
    names = links["account_name"]
    return struct(
        array_min(links["ref"]).alias("ref"),
        when(array_min(names).isNotNull(), array_join(names, ", ")).alias(
            "account_name"
        ),
        array_join(links["account_id"], ", ").alias("account_id"),
    )


def audit_unlinked_accounts(accounts: DataFrame, spec: LinkSpec) -> DataFrame:
    """Report an info finding for each account that has notes but no marker."""
    unlinked = with_ref(accounts, spec).filter(col("has_notes") & isnull("ref"))
    return _format_findings(unlinked, spec, UNLINKED, "id", "name", "id")


def audit_dangling_links(
    links: DataFrame, target: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Report an error for each link whose ref does not match the number of any target row."""
    target_keys = with_number_key(target, spec).select(JOIN_KEY).distinct()
    dangling = skew_join(
        links.withColumn(JOIN_KEY, match_key("ref")), target_keys, JOIN_KEY, "left_anti"
    )
    return _format_findings(
        dangling, spec, DANGLING, "account_id", "account_name", "account_id", "ref"
    )


def build_audit_report(
    accounts: DataFrame, target: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Run all four checks and return ``(check_no, subject, message_type, message)`` rows."""
    links = extract_links(accounts, spec)
    return union_by_name(
        [
            audit_type_mismatch(accounts, spec),
            audit_duplicate_links(links, spec),
            audit_unlinked_accounts(accounts, spec),
            audit_dangling_links(links, target, spec),
        ]
    )


def run_link_checks(
    accounts: DataFrame, ledgers: Mapping[Ledger, DataFrame]
) -> DataFrame:
    """Return the failed checks per account and ledger as ``(role, account_id, ref, checks)``."""
    links = extract_links_by_role(accounts, (ledger.link for ledger in ledgers))
    links_and_parties = union_by_name([links, union_parties(ledgers)])
    key_counts = links_and_parties.groupBy(*ROLE_JOIN_KEY).agg(
        count("account_id").alias("n_claimants"), count("guid").alias("n_holders")
    )
    failure_conditions = {
        TYPE_MISMATCH: isnotnull("ref") & col("other_type"),
        DUPLICATE: col("n_claimants") > 1,
        UNLINKED: isnull("ref") & col("has_notes"),
        DANGLING: col("n_holders") == 0,
    }
    invalid_keys = key_counts.filter(
        failure_conditions[DUPLICATE] | failure_conditions[DANGLING]
    )
    checks = collect_true_labels(failure_conditions).alias("checks")
    joined = null_salted_join(links, invalid_keys, ROLE_JOIN_KEY, "account_id")
    return joined.select("role", "account_id", "ref", checks)


def list_account_findings(
    accounts: DataFrame, ledgers: Mapping[Ledger, DataFrame]
) -> DataFrame:
    """Return audit findings as one row per role, check and account, without formatted messages."""
    findings = run_link_checks(accounts, ledgers).withColumn(
        "check_no", explode("checks")
    )
    return findings.select("role", "check_no", "account_id", _severity(), "ref")


def _severity() -> Column:
    severity_by_check = map_from_arrays(
        lit(list(SEVERITY)), lit(list(SEVERITY.values()))
    )
    return severity_by_check[col("check_no")].alias("message_type")


def diff_findings(
    old_accounts: DataFrame, new_accounts: DataFrame, parties: DataFrame, ledger: Ledger
) -> DataFrame:
    """Classify each finding as ``new``, ``resolved`` or ``open`` between two account snapshots."""
    old, new = (
        run_link_checks(accounts, {ledger: parties}).select(
            "account_id",
            col("ref").alias(f"{version}_ref"),
            col("checks").alias(version),
        )
        for version, accounts in (("old", old_accounts), ("new", new_accounts))
    )
    no_checks = array().cast("array<int>")
    old_checks = coalesce("old", no_checks)
    new_checks = coalesce("new", no_checks)
    state = (
        when(~array_contains(old_checks, col("check_no")), "new")
        .when(~array_contains(new_checks, col("check_no")), "resolved")
        .otherwise("open")
    )
    return (
        old.join(new, "account_id", "full")
        .withColumn("check_no", explode(array_union(old_checks, new_checks)))
        .select("account_id", "check_no", state.alias("state"), "old_ref", "new_ref")
    )
