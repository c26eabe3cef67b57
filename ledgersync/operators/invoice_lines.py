"""Build invoice lines from requests, each with a search term, a quantity and an optional pick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    row_number,
    struct,
    when,
)

from ledgersync.functions.billing import format_article_label, is_digits
from ledgersync.functions.columns import count_or_zero
from ledgersync.functions.terms import normalize_query, term_or_empty
from ledgersync.functions.text import is_blank
from ledgersync.operators.joins import (
    prefilter_by_keys,
    skew_join,
    materialize_with_join_hint,
    null_salted_join,
    union_by_name,
)
from ledgersync.operators.ordered import as_of_join, with_row_number
from ledgersync.operators.search import Catalog, find_matches
from ledgersync.presets import DEFAULT_LINE_CONFIG, LineRules
from ledgersync.session import checkpoint

# Message template for dry-run previews.
PREVIEW_TEMPLATE = "would fill in: %s, %s, %s, %s"

REJECTED_STATUSES = ("bad_quantity", "no_match", "not_selected")
AUTOCOMPLETE_FIELDS = ("action", "income_account", "price")
_ARTICLE_COLUMNS = ("line_no", "article_id", "description", "price")
_HISTORY_COLUMNS = ("description", "entry_ts", "entry_id", *AUTOCOMPLETE_FIELDS)
# A query is skewed if its match count exceeds this fraction of the average matches per task. The
# number of skewed queries is therefore bounded by the task count, regardless of table size.
_LONG_LIST = 0.1


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def validate_line_requests(requests: DataFrame) -> DataFrame:
    """Parse ``quantity`` as a number or set ``error``, preserving the raw text as ``typed``.

    A null quantity defaults to 1. Any other value must be ASCII digits that fit in a BIGINT;
    0 is allowed.
    """
    raw_quantity = coalesce("quantity", lit("1"))
    quantity = when(is_digits(raw_quantity), raw_quantity.try_cast("long"))
    error = when(~is_digits(raw_quantity), "not_digits").when(
        quantity.isNull(), "too_large"
    )
    return requests.withColumns(
        {"typed": col("quantity"), "quantity": quantity, "error": error}
    )


def with_hit_numbers(matches: DataFrame) -> DataFrame:
    """Add ``hit_no``, a global row number ordered by query and then by file order.

    Uses a single distributed sort. A window would rank all matches of a blank term, which is the
    entire catalog, in one task.
    """
    return with_row_number(matches, ["query", "line_no"], "hit_no")


def with_match_count(
    requests: DataFrame, matches: DataFrame, regex: bool = False
) -> DataFrame:
    """Add the normalized ``query`` and its ``n_matches`` to each request.

    If ``matches`` has ``hit_no``, also add ``offset``, such that ``hit_no = offset + position``.
    """
    aggregations = [count("*").alias("n_matches")]
    if "hit_no" in matches.columns:
        aggregations.append((F.min("hit_no") - 1).alias("offset"))
    counts = matches.groupBy("query").agg(*aggregations)
    with_counts = skew_join(
        requests.withColumn("query", normalize_query("term", regex)), counts, "query"
    )
    return with_counts.withColumn("n_matches", count_or_zero("n_matches"))


def selected_position() -> Column:
    """Return the selected position: 1 for a unique match, else ``pick`` if in range, else null."""
    n_matches = col("n_matches")
    pick = col("pick").cast("long")
    return when(n_matches == 1, 1).when(pick.between(1, n_matches), pick)


def classify_matches(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_matches`` and a ``status`` (none, unique or ambiguous) per ``request_id``."""
    n_matches = col("n_matches")
    status = (
        when(n_matches == 0, "none")
        .when(n_matches == 1, "unique")
        .otherwise("ambiguous")
    )
    with_counts = with_match_count(requests, matches)
    return with_counts.select("request_id", "n_matches", status.alias("status"))


def list_candidates(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """List matches by ``position`` for each ambiguous raw term with requests lacking a valid pick.

    Matches are counted first so that only the listed ones are shuffled, and only once.
    """
    hits = checkpoint(matches.select("query", "line_no", "line"))
    search_key = struct(term_or_empty("term").alias("term"), "query", "n_matches")
    ambiguous_terms = checkpoint(
        with_match_count(requests, hits)
        .filter(col("n_matches") > 1)
        .groupBy(search_key.alias("search"))
        .agg(count_if(selected_position().isNull()).alias("n_waiting"))
        .select("search.*", "n_waiting")
    )
    hits_per_task = hits.count() / int(
        hits.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_pending = col("n_waiting") > 0
    is_skewed = col("n_matches") > _LONG_LIST * hits_per_task
    pending_hits = prefilter_by_keys(hits, ambiguous_terms.filter(is_pending), "query")
    skewed_terms = materialize_with_join_hint(ambiguous_terms.filter(is_skewed))
    ranked_dfs = [
        _rank_hits_with_window(
            skew_join(pending_hits, skewed_terms, "query", "left_anti"),
            ambiguous_terms.filter(is_pending & ~is_skewed),
        ),
        _rank_hits_with_global_sort(pending_hits, skewed_terms.filter(is_pending)),
    ]
    return union_by_name(ranked_dfs).select(
        "term", "position", "line_no", "line", "n_matches", "n_waiting"
    )


def _rank_hits_with_window(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """Rank each term's hits as ``position``. The window and the join share one shuffle."""
    position = (
        row_number().over(Window.partitionBy("query").orderBy("line_no")).cast("long")
    )
    return hits.withColumn("position", position).join(terms, "query")


def _rank_hits_with_global_sort(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """Rank hits with a distributed sort, for the few terms with too many hits for one task."""
    numbered_hits = with_hit_numbers(skew_join(hits, terms, "query", "left_semi"))
    offsets = numbered_hits.groupBy("query").agg((F.min("hit_no") - 1).alias("offset"))
    with_offsets = skew_join(
        numbered_hits,
        materialize_with_join_hint(offsets.join(terms, "query")),
        "query",
        "inner",
    )
    return with_offsets.withColumn("position", col("hit_no") - col("offset"))


def select_articles(
    requests: DataFrame, matches: DataFrame, regex: bool = False
) -> DataFrame:
    """Add the ``article_id``, ``description`` and ``price`` of each request's selected match.

    ``status`` is ``selected``, ``no_match`` or ``not_selected``. The article columns are null for
    the last two.
    """
    # Unless its pick is greater than 1, a request selects either the first match or nothing.
    join_keys = {
        "query": normalize_query("term", regex),
        "_place": greatest("pick", lit(1)),
    }
    keyed_requests = requests.withColumns(join_keys)
    with_candidates = (
        skew_join(
            keyed_requests,
            _get_candidate_articles(keyed_requests, matches, regex),
            list(join_keys),
        )
        .withColumn("n_matches", count_or_zero("n_matches"))
        .withColumn("position", selected_position())
    )
    article_columns = {
        name: when(isnotnull("position"), col(name)) for name in _ARTICLE_COLUMNS
    }
    status = (
        when(col("n_matches") == 0, "no_match")
        .when(isnull("position"), "not_selected")
        .otherwise("selected")
    )
    return with_candidates.withColumns({**article_columns, "status": status}).drop(
        *join_keys
    )


def _get_candidate_articles(
    requests: DataFrame, matches: DataFrame, regex: bool
) -> DataFrame:
    """Return ``n_matches`` and the article for each matched ``query`` and requested ``_place``.

    Counting and numbering use match ids; only the candidates are joined to the article columns.
    """
    match_id = monotonically_increasing_id().alias("match_id")
    matches = checkpoint(matches.select("query", match_id, *_ARTICLE_COLUMNS))
    first_matches = matches.groupBy("query").agg(
        lit(1).alias("_place"),
        count("*").alias("n_matches"),
        min_by("match_id", "line_no").alias("match_id"),
    )
    picks = requests.filter(col("_place") > 1).select("query", "_place", "term", "pick")
    picks = checkpoint(picks.dropDuplicates(["query", "_place"]))
    match_ids = matches.select("query", "line_no", "match_id")
    hits = with_hit_numbers(prefilter_by_keys(match_ids, picks, "query"))
    hit_no = (col("offset") + selected_position()).alias("hit_no")
    numbered_picks = with_match_count(picks, hits, regex).select(
        "query", "_place", "n_matches", hit_no
    )
    picked_matches = null_salted_join(
        numbered_picks, hits.select("hit_no", "match_id"), "hit_no", "query"
    )
    candidates = checkpoint(
        union_by_name([first_matches, picked_matches.drop("hit_no")])
    )
    articles = prefilter_by_keys(matches.drop("query"), candidates, "match_id")
    return null_salted_join(candidates, articles, "match_id", "query").drop("match_id")


def resolve_requests(
    requests: DataFrame, articles: Catalog, regex: bool = False
) -> DataFrame:
    """Validate the requests, search the catalog and select an article for each.

    ``status`` is the first of ``bad_quantity``, ``no_match``, ``not_selected``, ``dry_run`` and
    ``filled`` that applies. Requests with an invalid quantity skip the search, and a bad request
    never fails the batch.
    """
    validated = validate_line_requests(requests)
    matches = find_matches(validated.filter(isnull("error")), articles, regex)
    selected = select_articles(validated, matches, regex)
    status = (
        when(isnotnull("error"), "bad_quantity")
        .when(col("status") != "selected", col("status"))
        .when(col("dry_run"), "dry_run")
        .otherwise("filled")
    )
    n_matches = when(isnull("error"), col("n_matches"))
    return selected.withColumns({"status": status, "n_matches": n_matches})


def build_catalog_lines(
    resolved: DataFrame, config: LineRules = DEFAULT_LINE_CONFIG
) -> DataFrame:
    """Build a line at the catalog price for each filled request, with its ``autocomplete`` flag."""
    return resolved.filter(col("status") == "filled").select(
        "request_id",
        "ts",
        "invoice_guid",
        format_article_label().alias("description"),
        "quantity",
        lit(config.action).alias("action"),
        lit(config.income_account).alias("income_account"),
        "price",
        col("autocomplete").eqNullSafe(True).alias("autocomplete"),
    )


def clear_autocomplete_fields(lines: DataFrame) -> DataFrame:
    """Null out action, account and price on catalog lines flagged ``autocomplete``."""
    cleared_fields = {
        name: when(~col("autocomplete"), col(name)) for name in AUTOCOMPLETE_FIELDS
    }
    return lines.withColumns(cleared_fields).drop("autocomplete")


def build_invoice_lines(
    resolved: DataFrame, config: LineRules = DEFAULT_LINE_CONFIG
) -> DataFrame:
    """Build a line per filled request; ``autocomplete`` leaves action, account and price null."""
    return clear_autocomplete_fields(build_catalog_lines(resolved, config))


def preview_invoice_lines(resolved: DataFrame) -> DataFrame:
    """Return ``(request_id, message)`` describing the line each dry run would have created."""
    quantity = coalesce("typed", lit("1"))
    message = format_string(
        PREVIEW_TEMPLATE, "article_id", "description", quantity, "price"
    )
    dry_runs = resolved.filter(col("status") == "dry_run")
    return dry_runs.select("request_id", message.alias("message"))


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Return the rejected requests with their original input and the reason in ``status``."""
    return resolved.filter(col("status").isin(*REJECTED_STATUSES)).select(
        "request_id",
        "ts",
        "invoice_guid",
        "term",
        "typed",
        "pick",
        "n_matches",
        "status",
    )


def _with_latest_entry(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``version``: the latest strictly earlier ``history`` row with the same description."""
    last_requests = lines.groupBy("description").agg(F.max("ts").alias("last_request"))
    entries = skew_join(
        history, materialize_with_join_hint(last_requests), "description", "inner"
    )
    prior_entries = entries.filter(col("entry_ts") < col("last_request")).drop(
        "last_request"
    )
    return as_of_join(
        lines,
        checkpoint(prior_entries),
        "description",
        "ts",
        ("entry_ts", "entry_id"),
        inclusive=False,
    )


def autocomplete_invoice_lines(resolved: DataFrame, history: DataFrame) -> DataFrame:
    """Autocomplete flagged requests from the latest earlier entry with the same description."""
    lines = build_catalog_lines(resolved).filter("autocomplete")
    lines = checkpoint(lines.select("request_id", "ts", "description", "quantity"))
    return _with_latest_entry(lines, history.select(*_HISTORY_COLUMNS)).select(
        "request_id",
        "description",
        "quantity",
        col("version.entry_id").alias("source_entry_id"),
        *(f"version.{name}" for name in AUTOCOMPLETE_FIELDS),
    )


def apply_autocomplete(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Autocomplete stored ``build_catalog_lines`` output before it is written as entries.

    A flagged line copies from the latest earlier entry or unflagged line that has the same
    description and a price, falling back to the catalog values. ``source`` and ``source_id``
    record the lineage. ``entry_id`` is the tiebreaker, so each line's id must be greater than
    those of the existing entries and follow ``request_id`` order.
    """
    lineage_columns = lit("entry").alias("source"), col("entry_id").alias("source_id")
    existing_entries = entries.select(*_HISTORY_COLUMNS, *lineage_columns)
    unflagged_lines = lines.filter(~col("autocomplete"))
    new_entries = unflagged_lines.withColumnRenamed("ts", "entry_ts")
    candidates = existing_entries.union(
        new_entries.select(*_HISTORY_COLUMNS, lit("request"), "request_id")
    )
    priced_candidates = candidates.filter(~is_blank("price"))
    all_lines = union_by_name(
        [
            unflagged_lines,
            _with_latest_entry(lines.filter("autocomplete"), priced_candidates),
        ]
    )
    completed_fields = {
        name: nvl2("version", f"version.{name}", name) for name in AUTOCOMPLETE_FIELDS
    }
    completed_fields["source"] = coalesce("version.source", lit("catalog"))
    completed_fields["source_id"] = col("version.source_id")
    return all_lines.withColumns(completed_fields).drop("version", "autocomplete")
