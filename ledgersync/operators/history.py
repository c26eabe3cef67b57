"""CRM account history, built from a stored snapshot and a change feed.

Versions of an account are ordered by ``(ts, seq)``, regardless of arrival order. Both are null
for the snapshot row, which sorts first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ledgersync.functions.addresses import get_address_parts
from ledgersync.functions.columns import alias_columns
from ledgersync.functions.times import start_of_month, time_bucket
from ledgersync.operators.joins import (
    last_per_key,
    skew_join,
    null_salted_join,
    union_by_name,
)
from ledgersync.operators.links import (
    JOIN_KEY,
    resolve_links,
    with_number_key,
    with_ref,
)
from ledgersync.operators.ordered import (
    Scan,
    as_of_join,
    apply_by_group_size,
    next_value,
    position,
    previous_non_null,
    running_total,
    scan,
    scan_in_blocks,
)
from ledgersync.presets import Ledger, LinkSpec
from ledgersync.session import checkpoint

VERSION_ORDER = ("ts", "seq")


def build_account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot rows and changes into one table with ``ts`` and ``seq``."""
    return union_by_name([accounts, changes.drop("received_ts")])


def get_current_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each account.

    The result keeps ``ts`` and ``seq``, so a late-arriving older change cannot overwrite a newer
    one when the next batch is merged in.
    """
    return last_per_key(build_account_versions(accounts, changes), "id", VERSION_ORDER)


def merge_snapshot(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current accounts with a ``change_type`` of ``insert``, ``update`` or ``none``."""
    value_columns = [
        name for name in accounts.columns if name not in ("id", *VERSION_ORDER)
    ]
    versions = build_account_versions(
        accounts.withColumn("_stored", lit(True)), changes
    )
    merged = versions.groupBy("id").agg(
        max_by(struct(*value_columns), struct(*VERSION_ORDER)).alias("new"),
        max_by(struct(*value_columns), "_stored").alias("old"),
        F.max(struct(*VERSION_ORDER)).alias("version"),
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(col("old") != col("new"), "update")
        .otherwise("none")
    )
    return merged.select("id", "new.*", "version.*", change_type.alias("change_type"))


def _name_and_address() -> Column:
    return struct("name", *alias_columns(get_address_parts("billing"))).alias(
        "letterhead"
    )


def build_address_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's name and billing address."""

    def build_periods(versions: DataFrame, scan_fn: Scan) -> DataFrame:
        with_previous = scan_fn(
            versions, "id", VERSION_ORDER, before=previous_non_null(col("letterhead"))
        )
        period_starts = with_previous.filter(~equal_null("letterhead", "before")).drop(
            "before"
        )
        return scan_fn(
            period_starts,
            "id",
            VERSION_ORDER,
            number=position(),
            valid_to=next_value(col("ts")),
        )

    versions = build_account_versions(accounts, changes).select(
        "id", *VERSION_ORDER, _name_and_address()
    )
    return apply_by_group_size(versions, "id", build_periods).select(
        col("id").alias("account_id"),
        col("number").cast("int").alias("period_no"),
        col("ts").alias("valid_from"),
        "valid_to",
        "letterhead.*",
    )


def find_link_changes(
    accounts: DataFrame, changes: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Return changes to an account's link as ``linked``, ``unlinked`` or ``moved`` events."""
    versions = with_ref(build_account_versions(accounts, changes), spec)
    refs = versions.select("id", *VERSION_ORDER, "ref", JOIN_KEY)
    with_previous = scan(
        refs, "id", VERSION_ORDER, old=previous_non_null(struct("ref", JOIN_KEY))
    )
    old = col("old")
    event = when(old["ref"].isNull(), "linked").when(isnull("ref"), "unlinked")
    return with_previous.filter(
        isnotnull("seq") & ~old[JOIN_KEY].eqNullSafe(col(JOIN_KEY))
    ).select(
        "seq",
        col("id").alias("account_id"),
        "ts",
        event.otherwise("moved").alias("event"),
        old["ref"].alias("old_ref"),
        col("ref").alias("new_ref"),
    )


def compute_monthly_link_health(
    accounts: DataFrame, changes: DataFrame, target: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Count valid, dangling and missing links at the end of each month that has a change.

    To avoid repeating every account for every month, each state transition is counted once and
    the totals are a running sum of the monthly deltas.
    """
    versions = with_ref(build_account_versions(accounts, changes), spec).select(
        "id", start_of_month(col("ts")).alias("month"), *VERSION_ORDER, JOIN_KEY
    )
    month_end_versions = last_per_key(versions, ["id", "month"], VERSION_ORDER)
    target_key_counts = (
        with_number_key(target, spec)
        .groupBy(JOIN_KEY)
        .agg(count("*").alias("n_holders"))
    )
    states = {
        "n_valid": isnotnull("n_holders"),
        "n_dangling": isnull("n_holders") & isnotnull(JOIN_KEY),
        "n_unlinked": isnull(JOIN_KEY),
    }
    # Each account has at most one row per month, so the number of months bounds the partition size.
    account_window = Window.partitionBy("id").orderBy("month")
    deltas = {
        name: condition.cast("long")
        - lag(condition.cast("long"), 1, 0).over(account_window)
        for name, condition in states.items()
    }
    monthly_deltas = (
        null_salted_join(month_end_versions, target_key_counts, JOIN_KEY, "id")
        .select("month", *alias_columns(deltas))
        .groupBy("month")
        .agg(*(F.sum(name).alias(f"net_{name}") for name in states))
    )
    running_totals = {name: running_total(col(f"net_{name}")) for name in states}
    n_accounts = col("n_valid") + col("n_dangling") + col("n_unlinked")
    monthly_totals = scan_in_blocks(
        monthly_deltas, None, ["month"], **running_totals
    ).filter(isnotnull("month"))
    return monthly_totals.select("month", n_accounts.alias("n_accounts"), *states)


def get_addresses_at_opening(
    invoices: DataFrame,
    parties: DataFrame,
    accounts: DataFrame,
    changes: DataFrame,
    ledger: Ledger,
) -> DataFrame:
    """Return the name and billing address of each invoice's owner as of ``date_opened``."""
    owners = resolve_links(accounts, parties, ledger.link).select(
        col("guid").alias("owner_guid"), "account_id"
    )
    ledger_invoices = invoices.filter(col("owner_type") == ledger.owner_type)
    events = skew_join(ledger_invoices, owners, "owner_guid", "inner").select(
        "account_id", col("guid").alias("invoice_guid"), "date_opened"
    )
    versions = build_account_versions(accounts, changes).select(
        col("id").alias("account_id"), *VERSION_ORDER, _name_and_address()
    )
    matched = as_of_join(
        checkpoint(events),
        versions,
        "account_id",
        "date_opened",
        VERSION_ORDER,
        inclusive=True,
    )
    return matched.select(
        "invoice_guid", "account_id", "version.seq", "version.letterhead.*"
    )


def changes_to_sessions(changes: DataFrame) -> DataFrame:
    """Convert each change to a single-event session, as input for ``merge_sessions``."""
    return changes.select(
        col("id").alias("account_id"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).cast("long").alias("n_changes"),
        col("seq").alias("last_seq"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge an account's sessions that overlap or are at most ``gap`` apart."""
    aggregations = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_changes").alias("n_changes"),
        max_by("last_seq", struct("last_ts", "last_seq")).alias("last_seq"),
    ]
    # Sessions that start in the same time bucket always merge. Pre-aggregating them limits the
    # window to one row per bucket, however often an account is updated.
    bucketed = sessions.groupBy("account_id", time_bucket(col("first_ts"), gap)).agg(
        *aggregations
    )
    account_window = Window.partitionBy("account_id").orderBy("first_ts")
    session_cutoff = (
        F.max("last_ts").over(account_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    sessionized = bucketed.withColumn(
        "starts", col("first_ts") > session_cutoff
    ).withColumn("burst", count_if("starts").over(account_window))
    return sessionized.groupBy("account_id", "burst").agg(*aggregations).drop("burst")
