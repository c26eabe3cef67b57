"""Data quality reports that diagnose missing or incorrect links and suggest repairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    size,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgersync.functions.columns import count_or_zero, evaluate_once, count_true
from ledgersync.functions.markers import extract_all_refs, extract_normalized_number
from ledgersync.functions.text import (
    jaccard_similarity,
    match_key,
    extract_trigrams,
    words,
)
from ledgersync.operators.joins import (
    skew_join,
    null_salted_join,
    union_by_name,
    tiled_join,
    with_membership,
)
from ledgersync.operators.links import (
    JOIN_KEY,
    ROLE_JOIN_KEY,
    extract_links_by_role,
    parse_notes,
    union_parties,
    with_number_key,
    with_ref,
)
from ledgersync.presets import CUSTOMERS, VENDORS, Ledger, LinkSpec
from ledgersync.session import checkpoint

Ledgers = Mapping[Ledger, DataFrame]


def _extract_ledger_links(accounts: DataFrame, ledgers: Ledgers) -> DataFrame:
    return extract_links_by_role(accounts, (ledger.link for ledger in ledgers))


def _summarize_invoice_activity(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy(col("owner_guid").alias("guid"), "owner_type").agg(
        count("*").alias("n_invoices"), F.max("date_opened").alias("last_opened")
    )


def summarize_link_health(accounts: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Count accounts per role and status: ``linked``, or the reason they are not linked.

    Accounts are aggregated per ref, so no individual account rows are shuffled. For a valid ref,
    every account except the winner counts as ``shadowed``.
    """
    ref_counts = (
        _extract_ledger_links(accounts, ledgers)
        .groupBy(*ROLE_JOIN_KEY, "has_notes")
        .agg(
            count("*").alias("n"),
            count_if("other_type").alias("n_other"),
            min_by("other_type", "account_id").cast("long").alias("winner_other"),
        )
    )
    failure_reason = (
        when(~col("has_notes"), "no_description")
        .when(isnull(JOIN_KEY), "unlinked")
        .when(~col("known"), "dangling")
    )
    status_rows = stack(
        lit(2),
        *(
            coalesce(failure_reason, lit("linked")),
            lit(1).cast("long"),
            col("winner_other"),
        ),
        coalesce(failure_reason, lit("shadowed")),
        *(col("n") - 1, col("n_other") - col("winner_other")),
    )
    status_counts = (
        with_membership(ref_counts, union_parties(ledgers), ROLE_JOIN_KEY, "known")
        .select("role", status_rows.alias("status", "n", "n_other"))
        .filter(col("n") > 0)
        .groupBy("role", "status")
        .agg(F.sum("n").alias("n_accounts"), F.sum("n_other").alias("n_other_type"))
    )
    return status_counts.withColumn(
        "share", col("n_accounts") / accounts.select(count("*")).scalar()
    )


def find_unlinked_parties(
    accounts: DataFrame, ledgers: Ledgers, invoices: DataFrame
) -> DataFrame:
    """Find ledger rows that are never updated because no account links to them.

    The result includes each row's invoice activity.
    """
    linked_keys = (
        _extract_ledger_links(accounts, ledgers).select(*ROLE_JOIN_KEY).distinct()
    )
    unlinked_parties = skew_join(
        union_parties(ledgers), linked_keys, ROLE_JOIN_KEY, "left_anti"
    )
    with_activity = skew_join(
        unlinked_parties, _summarize_invoice_activity(invoices), ["guid", "owner_type"]
    )
    return with_activity.select(
        "role", "guid", "id", "name", count_or_zero("n_invoices"), "last_opened"
    )


def find_duplicate_numbers(
    accounts: DataFrame, targets: Mapping[str, tuple[DataFrame, LinkSpec]]
) -> DataFrame:
    """Find duplicate numbers within each named target and count the accounts referencing them."""
    target_numbers = union_by_name(
        with_number_key(target, spec).select(
            lit(source).alias("source"),
            lit(spec.role).alias("role"),
            JOIN_KEY,
            col(spec.number_column).alias("number"),
        )
        for source, (target, spec) in targets.items()
    )
    duplicates = (
        target_numbers.filter(isnotnull(JOIN_KEY))
        .groupBy("source", *ROLE_JOIN_KEY)
        .agg(F.min("number").alias("number"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    spec_by_role = {spec.role: spec for _, spec in targets.values()}
    links = extract_links_by_role(accounts, spec_by_role.values())
    account_counts = links.groupBy(*ROLE_JOIN_KEY).agg(count("*").alias("n_accounts"))
    with_counts = skew_join(duplicates, account_counts, ROLE_JOIN_KEY)
    return with_counts.select("source", "number", "n_rows", count_or_zero("n_accounts"))


def find_conflicting_markers(accounts: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Return each marker where an account's notes reference different numbers for the same role."""
    role_structs = [
        struct(
            lit(ledger.link.role).alias("role"),
            extract_all_refs("description", ledger.link),
        )
        for ledger in ledgers
    ]
    refs_by_role = accounts.select(
        "id", inline(array(*role_structs)).alias("role", "refs")
    )
    occurrences = (
        refs_by_role.filter(array_size("refs") > 1)
        .filter(size(array_distinct(transform("refs", match_key))) > 1)
        .select("role", "id", posexplode("refs").alias("place", "ref"))
        .withColumn(JOIN_KEY, match_key("ref"))
    )
    return with_membership(
        occurrences, union_parties(ledgers), ROLE_JOIN_KEY, "known"
    ).select(
        "role",
        col("id").alias("account_id"),
        (col("place") + 1).alias("occurrence"),
        "ref",
        "known",
    )


def propose_link_repairs(
    accounts: DataFrame, target: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Propose a number for each dangling link by normalizing whitespace and zero padding."""
    with_candidates = accounts.withColumn(
        "candidate", extract_normalized_number("description", spec)
    )
    links = checkpoint(
        with_ref(with_candidates, spec)
        .filter(isnotnull("ref"))
        .select(col("id").alias("account_id"), "ref", JOIN_KEY, "candidate")
    )
    target_numbers = with_number_key(target, spec).select(
        JOIN_KEY, col(spec.number_column).alias("number")
    )
    known_numbers = (
        union_by_name([target_numbers, links])
        .groupBy(JOIN_KEY)
        .agg(
            F.min("number").alias("proposed_id"),
            count("account_id").alias("n_claimants"),
        )
        .filter(isnotnull("proposed_id"))
    )
    dangling_links = skew_join(
        links, target_numbers.select(JOIN_KEY).distinct(), JOIN_KEY, "left_anti"
    )
    rekeyed_links = dangling_links.withColumn(JOIN_KEY, match_key("candidate"))
    proposals = null_salted_join(rekeyed_links, known_numbers, JOIN_KEY, "account_id")
    is_claimed = zeroifnull("n_claimants") > 0
    return proposals.select(
        "account_id", "ref", "proposed_id", is_claimed.alias("already_claimed")
    )


def find_unmarked_mentions(accounts: DataFrame, ledgers: Ledgers) -> DataFrame:
    """Find ledger rows whose number appears as a word in the notes of an account with no marker."""
    specs = [ledger.link for ledger in ledgers]
    parsed = parse_notes(accounts.withColumn("notes", col("description")), *specs)
    unmarked = parsed.filter(
        count_true(isnotnull(spec.ref_column) for spec in specs) == 0
    )
    mentions = unmarked.select(
        col("id").alias("account_id"),
        col("name").alias("account_name"),
        explode(array_distinct(transform(words("notes"), match_key))).alias(JOIN_KEY),
    )
    parties = union_parties(ledgers)
    # Filter by key length before the join; this drops most words, including the most frequent ones.
    key_lengths = parties.select(collect_set(length(JOIN_KEY))).scalar()
    candidates = mentions.filter(array_contains(key_lengths, length(JOIN_KEY)))
    return candidates.join(parties.hint("merge"), JOIN_KEY).select(
        "account_id",
        "role",
        *(col(name).alias(f"party_{name}") for name in ("guid", "id", "name")),
        "account_name",
    )


def find_name_mismatches(
    accounts: DataFrame, parties: DataFrame, spec: LinkSpec, threshold: float = 0.2
) -> DataFrame:
    """Find valid links whose account and party names have a trigram similarity below ``threshold``.

    Such links probably connect two different companies.
    """
    links = extract_links_by_role(accounts, [spec]).filter(isnotnull("ref"))
    links = checkpoint(links.select("account_id", "account_name", JOIN_KEY))
    winners = links.groupBy(JOIN_KEY).agg(F.min("account_id").alias("winner"))
    keyed_parties = with_number_key(parties, spec).select("guid", "name", JOIN_KEY)
    pairs = tiled_join(
        links,
        checkpoint(skew_join(keyed_parties, winners, JOIN_KEY, "inner")),
        JOIN_KEY,
    ).select(
        "account_id",
        col("guid").alias(f"{spec.role}_guid"),
        "account_name",
        col("name").alias(f"{spec.role}_name"),
        extract_trigrams("account_name").alias("ours"),
        extract_trigrams("name").alias("theirs"),
        "winner",
    )
    both_have_trigrams = least(array_size("ours"), array_size("theirs")) > 0
    score_columns = {
        "similarity": when(both_have_trigrams, jaccard_similarity("ours", "theirs")),
        "wins": col("account_id") == col("winner"),
    }
    scored_pairs = pairs.select("*", evaluate_once(score_columns)).drop(
        "ours", "theirs", "winner"
    )
    return scored_pairs.filter(col("similarity") < threshold)


def find_dual_role_parties(
    accounts: DataFrame, ledgers: Ledgers, invoices: DataFrame
) -> DataFrame:
    """Find customer and vendor pairs linked to the same account, with invoice counts for each."""
    parties = skew_join(
        union_parties(ledgers),
        _summarize_invoice_activity(invoices),
        ["guid", "owner_type"],
    )
    ref_columns = [ledger.link.ref_column for ledger in (CUSTOMERS, VENDORS)]
    parsed = parse_notes(accounts, CUSTOMERS.link, VENDORS.link)
    pairs = parsed.select("id", "name", *ref_columns).dropna(subset=ref_columns)
    for ledger, count_column in ((VENDORS, "n_bills"), (CUSTOMERS, "n_sales")):
        role = ledger.link.role
        role_parties = parties.filter(col("role") == role).select(
            JOIN_KEY,
            col("guid").alias(f"{role}_guid"),
            count_or_zero("n_invoices").alias(count_column),
        )
        keyed_pairs = pairs.withColumn(JOIN_KEY, match_key(ledger.link.ref_column))
        pairs = tiled_join(
            checkpoint(keyed_pairs), role_parties.filter(isnotnull(JOIN_KEY)), JOIN_KEY
        )
    return pairs.select(
        col("id").alias("account_id"),
        "customer_guid",
        "vendor_guid",
        col("name").alias("account_name"),
        "n_sales",
        "n_bills",
    )
