"""Queries that search the article catalog and turn requests into invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersync.jobs import invoicing as jobs
from ledgersync.operators import invoice_lines, search, search_insights
from ledgersync.operators.articles import (
    classify_article_usage,
    find_catalog_issues,
    parse_articles,
    compute_price_deviations,
)
from ledgersync.operators.duplicates import find_similar_articles
from ledgersync.operators.joins import union_by_name
from ledgersync.session import new_temp_path
from ledgersync.sources.catalog import read_article_catalog, write_catalog_text
from ledgersync.sources.store import Store
from ledgersync.sources.tables import Tables


def catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from text into a table, preserving raw lines and file order."""
    catalog = _load_articles_from_text(Tables(spark, data_dir))
    return jobs.run_catalog_load(catalog, Store.scratch(spark, "articles"))


def invoice_line_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's invoice line, or the reason no line was produced."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "lines")
    outputs = jobs.run_line_fill(
        _load_articles_from_text(tables), tables["line_requests"], store
    )
    return jobs.get_fill_outcomes(outputs)


def validate_line_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed quantity or its validation error."""
    requests = Tables(spark, data_dir)["line_requests"]
    outputs = jobs.run_request_validation(requests, Store.scratch(spark, "requests"))
    results = union_by_name([outputs["valid_requests"], outputs["invalid_requests"]])
    return results.select("request_id", "typed", "quantity", "error")


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching articles for each search term."""
    tables = Tables(spark, data_dir)
    matches = search.search_articles(tables["line_requests"], _load_articles(tables))
    return matches.select("term", "line_no", "article_id", "description", "price")


def search_articles_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching articles, treating each search term as a basic regular expression."""
    tables = Tables(spark, data_dir)
    matches = search.search_articles(
        tables["line_requests"], _load_articles(tables), regex=True
    )
    return matches.select("term", "line_no", "article_id")


def classify_request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by whether it matches zero, one or multiple articles."""
    return invoice_lines.classify_matches(
        *_load_requests_and_matches(Tables(spark, data_dir))
    )


def list_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered candidates for ambiguous searches that have no valid pick yet."""
    return invoice_lines.list_candidates(
        *_load_requests_and_matches(Tables(spark, data_dir))
    )


def select_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog line selected by each request, regardless of its quantity and flags."""
    selected = invoice_lines.select_articles(
        *_load_requests_and_matches(Tables(spark, data_dir))
    )
    return selected.select(
        "request_id", "status", "n_matches", "position", "line_no", "article_id"
    )


def autocomplete_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill autocomplete requests from the most recent prior entry for the same article."""
    tables = Tables(spark, data_dir)
    autocomplete_requests = _load_requests(tables).filter("autocomplete")
    resolved = invoice_lines.resolve_requests(
        autocomplete_requests, _load_articles(tables)
    )
    return invoice_lines.autocomplete_invoice_lines(resolved, tables["invoice_entries"])


def preview_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the invoice line that each dry-run request would produce."""
    tables = Tables(spark, data_dir)
    resolved = invoice_lines.resolve_requests(
        _load_requests(tables).filter("dry_run"), _load_articles(tables)
    )
    return invoice_lines.preview_invoice_lines(resolved)


def append_invoice_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append filled lines to their invoices and return each line's entry ID or rejection reason."""
    tables = Tables(spark, data_dir)
    outputs = jobs.run_entry_append(
        _load_articles(tables), tables, Store.scratch(spark, "entries")
    )
    return union_by_name([outputs["appended_lines"], outputs["refused_lines"]]).select(
        "request_id",
        "invoice_guid",
        "outcome",
        "entry_id",
        "description",
        "quantity",
        "price",
    )


def append_completed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append entries with autocomplete applied and return them with the source of their values."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "completed-entries")
    outputs = jobs.run_entry_append(
        _load_articles(tables), tables, store, complete=True
    )
    entry_sources = outputs["appended_lines"].select(
        "request_id", "entry_id", "source", "source_id"
    )
    return entry_sources.join(outputs["invoice_entries"], "entry_id").select(
        *(
            "request_id",
            "entry_id",
            "invoice_guid",
            "entry_ts",
            "description",
            "quantity",
        ),
        *invoice_lines.AUTOCOMPLETE_FIELDS,
        *("source", "source_id"),
    )


def failed_search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer corrections for zero-result searches from the article selected next."""
    tables = Tables(spark, data_dir)
    return search_insights.infer_search_corrections(
        _load_requests(tables), _load_articles(tables)
    )


def fuzzy_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest articles for misspelled single-word searches."""
    tables = Tables(spark, data_dir)
    return search_insights.suggest_fuzzy_matches(
        tables["line_requests"], _load_articles(tables)
    )


def frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms that account for at least 0.5% of all requests."""
    return search_insights.find_frequent_terms(_load_requests(Tables(spark, data_dir)))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog lines with missing fields, invalid prices, duplicates or conflicting IDs."""
    return find_catalog_issues(_load_articles(Tables(spark, data_dir)))


def near_duplicate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with different IDs, the same price and nearly identical descriptions."""
    return find_similar_articles(_load_articles(Tables(spark, data_dir)))


def article_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sold and unsold articles, plus invoiced descriptions missing from the catalog."""
    tables = Tables(spark, data_dir)
    return classify_article_usage(_load_articles(tables), tables["invoice_entries"])


def price_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each article's invoiced prices deviate from its list price."""
    tables = Tables(spark, data_dir)
    return compute_price_deviations(_load_articles(tables), tables["invoice_entries"])


def _load_articles(tables: Tables) -> DataFrame:
    return parse_articles(tables["article_lines"])


def _load_requests(tables: Tables) -> DataFrame:
    return invoice_lines.deduplicate_requests(tables["line_requests"])


def _load_requests_and_matches(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return _load_requests(tables), search.find_matches(
        tables["line_requests"], _load_articles(tables)
    )


def _load_articles_from_text(tables: Tables) -> DataFrame:
    catalog_dir = new_temp_path(tables.spark, "catalog")
    write_catalog_text(tables["article_lines"], catalog_dir)
    return read_article_catalog(tables.spark, catalog_dir)
