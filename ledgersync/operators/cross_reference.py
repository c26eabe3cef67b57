"""Cross-system entity resolution: identify the records that belong to the same company."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from ledgersync.functions.text import match_key
from ledgersync.operators.graphs import assign_clusters
from ledgersync.operators.joins import skew_join, null_salted_join, union_by_name
from ledgersync.operators.links import (
    JOIN_KEY,
    parse_notes,
    union_parties,
    with_number_key,
)
from ledgersync.presets import CONTACT_LINK, Ledger
from ledgersync.session import checkpoint


def cluster_linked_records(
    accounts: DataFrame, ledgers: Mapping[Ledger, DataFrame], contacts: DataFrame
) -> DataFrame:
    """Cluster the accounts, ledger rows and contacts that are linked directly or transitively.

    Accounts and target rows that match on a number are collapsed into a single node up front,
    however many there are. Only accounts with two numbers and shipping links produce edges.
    """
    records = _union_records(accounts, ledgers, contacts)
    record_keys = checkpoint(
        records.withColumn("own_node", monotonically_increasing_id())
        .withColumn("is_bridge", size("numbers") > 1)
        .select("*", posexplode_outer("numbers").alias("place", "number"))
        .drop("numbers")
    )
    is_account = col("record").startswith("account:")
    hub_nodes = record_keys.groupBy("number").agg(
        when(bool_or(~is_account), F.min(when(is_account, col("own_node")))).alias(
            "hub"
        )
    )
    record_nodes = checkpoint(
        null_salted_join(
            record_keys, hub_nodes.filter(isnotnull("hub")), "number", "own_node"
        )
        .withColumn("node", coalesce("hub", "own_node"))
        .drop("number", "hub")
    )
    shipping_nodes = record_nodes.select("contact_id", "node").toDF(
        "ships_to", "receiver"
    )
    edge_dfs = [
        record_nodes.filter("is_bridge").select("node", "own_node"),
        skew_join(record_nodes, shipping_nodes, "ships_to", "inner").select(
            "node", "receiver"
        ),
    ]
    unique_records = record_nodes.filter(zeroifnull("place") == 0)
    members = unique_records.select(col("record").alias("member"), "node")
    clusters = assign_clusters(
        members, union_by_name(df.toDF("a", "b") for df in edge_dfs)
    )
    return clusters.withColumnRenamed("member", "record")


def _union_records(
    accounts: DataFrame, ledgers: Mapping[Ledger, DataFrame], contacts: DataFrame
) -> DataFrame:
    """Union all sources into one row per ``record``, with its join keys in ``numbers``.

    Contacts also carry their own id and that of their shipping contact.
    """

    def build_record_id(record_type: Column | str, id_column: str) -> Column:
        return concat(lit(record_type), lit(":"), id_column).alias("record")

    def qualify_key(key: Column | str, role: Column | str) -> Column:
        return concat(key, lit(":"), lit(role))

    links = [ledger.link for ledger in ledgers]
    role = col("role")
    referenced_keys = array(
        *(qualify_key(match_key(link.ref_column), link.role) for link in links)
    )
    account_records = parse_notes(accounts, *links).select(
        build_record_id("account", "id"),
        array_compact(referenced_keys).alias("numbers"),
    )
    party_records = union_parties(ledgers).select(
        build_record_id(role, "guid"),
        array(qualify_key(JOIN_KEY, role)).alias("numbers"),
    )
    contact_records = with_number_key(contacts, CONTACT_LINK).select(
        build_record_id("contact", "id"),
        array(qualify_key(JOIN_KEY, CONTACT_LINK.role)).alias("numbers"),
        col("id").alias("contact_id"),
        col("fk_alternatecontact").alias("ships_to"),
    )
    return union_by_name([account_records, party_records, contact_records])
