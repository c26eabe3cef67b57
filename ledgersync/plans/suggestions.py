"""Machine learning queries, evaluated by accuracy on held-out rows rather than against SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersync.learning.link_suggestions import suggest_links
from ledgersync.learning.picks import predict_article_selections
from ledgersync.learning.slips import score_line_anomalies
from ledgersync.learning.text_labels import (
    predict_account_types,
    predict_income_accounts,
)
from ledgersync.operators.articles import parse_articles
from ledgersync.operators.invoice_lines import deduplicate_requests
from ledgersync.sources.tables import Tables


def suggest_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching ledger customer for each account by name and address."""
    return suggest_links(
        *Tables(spark, data_dir).read("crm_accounts", "ledger_customers")
    )


def predict_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's type from its name and notes."""
    return predict_account_types(Tables(spark, data_dir)["crm_accounts"])


def predict_income_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the income account of each recent invoice line from its description."""
    return predict_income_accounts(Tables(spark, data_dir)["invoice_entries"])


def predict_article_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which article to preselect for each recent ambiguous search."""
    table_names = ("line_requests", "article_lines", "invoice_entries")
    requests, article_lines, entries = Tables(spark, data_dir).read(*table_names)
    return predict_article_selections(
        deduplicate_requests(requests), parse_articles(article_lines), entries
    )


def unusual_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lines of unbilled invoices for anomalies in price, quantity or account."""
    return score_line_anomalies(
        *Tables(spark, data_dir).read("invoice_entries", "invoices")
    )
