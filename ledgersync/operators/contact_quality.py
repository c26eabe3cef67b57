"""Contact data quality checks: referential integrity, shipping chains and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    when,
)

from ledgersync.functions.addresses import format_city_line
from ledgersync.functions.columns import collect_true_labels
from ledgersync.operators.graphs import resolve_chains
from ledgersync.operators.joins import null_salted_join, union_by_name
from ledgersync.operators.links import JOIN_KEY, with_number_key
from ledgersync.presets import CONTACT_LINK, CUSTOMER_LINK


def _summarize_references(
    contacts: DataFrame, foreign_key: str, referenced_table: DataFrame
) -> DataFrame:
    """For each primary or foreign key value, report whether it exists and what references it."""
    references = contacts.select(
        col(foreign_key).alias("subject_id"), col("id").alias("referrer")
    )
    all_keys = union_by_name(
        [references, referenced_table.select(col("id").alias("subject_id"))]
    )
    return (
        all_keys.filter(isnotnull("subject_id"))
        .groupBy("subject_id")
        .agg(
            bool_or(isnull("referrer")).alias("exists"),
            bool_or(col("referrer") == col("subject_id")).alias("refers_to_itself"),
            count("referrer").alias("n_referrers"),
            F.min("referrer").alias("first_referrer"),
        )
    )


def find_contact_issues(contacts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find dangling foreign keys, self-references, and shared or orphaned rows.

    These issues can cause a sync to skip or overwrite addresses.
    """
    exists = col("exists")
    n_referrers = col("n_referrers")
    address_issues = {
        "missing_address": ~exists,
        "shared_address": exists & (n_referrers > 1),
        "unused_address": n_referrers == 0,
    }
    shipping_issues = {
        "missing_shipping_contact": ~exists,
        "shared_shipping_contact": exists & (n_referrers > 1),
        "own_shipping_contact": col("refers_to_itself"),
    }
    checks = [
        (_summarize_references(contacts, "fk_address", addresses), address_issues),
        (
            _summarize_references(contacts, "fk_alternatecontact", contacts),
            shipping_issues,
        ),
    ]
    return union_by_name(
        summary.withColumn("issue", explode(collect_true_labels(issues)))
        for summary, issues in checks
    ).select("issue", "subject_id", "n_referrers", "first_referrer")


def resolve_shipping_chains(contacts: DataFrame) -> DataFrame:
    """Resolve each chain of shipping links to its last contact.

    A sync follows only one hop, so contacts further along the chain are left stale.
    """
    paths = resolve_chains(
        contacts.select("id", "fk_alternatecontact").toDF("node", "next")
    )
    has_link = (col("status") != "ends") | (col("hops") > 0)
    is_acyclic = col("status") != "cycle"
    return paths.filter(has_link).select(
        col("node").alias("contact_id"),
        "status",
        when(is_acyclic, col("last")).alias("last_contact_id"),
        when(is_acyclic, col("hops")).cast("int").alias("hops"),
    )


def reconcile_with_ledger(
    customers: DataFrame, contacts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Check that each customer number is in both sync targets with the same billing address."""
    address_lines = addresses.select(
        col("id").alias("fk_address"),
        array("name", "street", format_city_line("zip", "city"), "countrycode").alias(
            "contact_letter"
        ),
    )
    debitors = with_number_key(contacts, CONTACT_LINK).select(
        JOIN_KEY, "customernumber", "fk_address"
    )
    ledger_rows = with_number_key(customers, CUSTOMER_LINK).select(
        JOIN_KEY,
        "id",
        array("addr_name", "addr_addr1", "addr_addr2", "addr_addr4").alias(
            "ledger_letter"
        ),
    )
    key_summary = (
        union_by_name(
            [
                ledger_rows,
                null_salted_join(debitors, address_lines, "fk_address", JOIN_KEY),
            ]
        )
        .filter(isnotnull(JOIN_KEY))
        .groupBy(JOIN_KEY)
        .agg(
            F.min(coalesce("id", "customernumber")).alias("number"),
            count("id").alias("n_customers"),
            count("customernumber").alias("n_contacts"),
            (F.max("ledger_letter") == F.max("contact_letter")).alias("agree"),
        )
    )
    status = (
        when(col("n_contacts") == 0, "ledger_only")
        .when(col("n_customers") == 0, "contacts_only")
        .when(greatest("n_customers", "n_contacts") > 1, "ambiguous")
        .when(isnull("agree"), "no_address")
        .when(col("agree"), "same")
        .otherwise("different")
    )
    return key_summary.select(
        "number", "n_customers", "n_contacts", status.alias("status")
    )
