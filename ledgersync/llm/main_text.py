"""Extract the main content of a web page using a minimum cut over its text blocks.

A classifier predicts each block's log-odds of being content, which sets the capacity of its source
or sink edge. Consecutive blocks and siblings in the element tree are connected by edges. As a
result, a short line or link inside the article is kept, while an isolated sentence among menus is
dropped.

No manual labels are needed. Markup that identifies a block (``<nav>``, ``class="comments"``) is used
both as direct evidence and as a weak label, so the classifier generalizes to pages without it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline, xxhash64

from ledgersync.llm.batches import map_texts
from ledgersync.llm.logistic import fit_logistic
from ledgersync.llm.min_cut import find_min_cut_source_side
from ledgersync.llm.page_layout import BOILERPLATE, CONTENT, PRIOR_WEIGHTS, PageLayout

MAX_PAGES = 1000
MAX_BLOCKS = 20_000
# Edge capacities are quantized to integer multiples of this value.
_SCORE_RESOLUTION = 1 / 16
# Labels derived from markup are noisy, so cap the total sample weight at this many clean examples.
_SAMPLE_WEIGHT = 50


def fit_block_weights(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_blocks: int = MAX_BLOCKS
) -> np.ndarray:
    """Fit the classifier on up to ``max_blocks`` markup-labeled blocks from ``max_pages`` pages.

    Pages and blocks are both sampled by hash. With no labeled blocks, return the ``PRIOR_WEIGHTS``.
    """
    example_type = pa.struct(
        {"features": pa.list_(pa.float64()), "is_content": pa.bool_()}
    )

    def extract_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_labeled_blocks, htmls.to_pylist()), pa.list_(example_type)
        )

    keyed_pages = pages.select("html", xxhash64("html").alias("key"))
    sampled_keys = keyed_pages.select("key").distinct().orderBy("key").limit(max_pages)
    sample = keyed_pages.join(broadcast(sampled_keys), "key").dropDuplicates(["key"])
    return_type = "array<struct<features: array<double>, is_content: boolean>>"
    blocks = sample.select(
        "key", inline(map_texts("html", return_type, lambda: extract_examples))
    )
    examples = blocks.orderBy(xxhash64("key", "features"), "is_content").take(
        max_blocks
    )
    return fit_logistic(
        np.array([row.features for row in examples]).reshape(-1, len(PRIOR_WEIGHTS)),
        np.array([row.is_content for row in examples], float),
        importance=_SAMPLE_WEIGHT / max(len(examples), _SAMPLE_WEIGHT),
        prior=np.array(list(PRIOR_WEIGHTS.values())),
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html`` in order, one per line.

    The text is empty if the page is null, empty or has no content. Malformed HTML is parsed on a
    best-effort basis, and ties are resolved in favor of keeping the block. Rows are processed
    independently, so there is no shuffle, duplicates are preserved and empty input produces empty
    output. An existing ``text`` column is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts("html", "string", lambda: extract_batch))


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return the main text of a single page."""
    layout = PageLayout(html)
    scores = np.rint(
        (layout.features() @ weights + layout.zones) / _SCORE_RESOLUTION
    ).astype(int)
    edges = (
        (a, b, round(strength / _SCORE_RESOLUTION)) for a, b, strength in layout.ties()
    )
    is_content = find_min_cut_source_side(scores.tolist(), edges)
    return "\n".join(
        block.text for block, keep in zip(layout.blocks, is_content) if keep
    )


def _extract_labeled_blocks(html: str) -> list[tuple[list[float], bool]]:
    layout = PageLayout(html)
    features_and_zones = zip(
        layout.features(as_if_unmarked=True).tolist(), layout.zones
    )
    return [
        (row, zone == CONTENT)
        for row, zone in features_and_zones
        if zone in (CONTENT, BOILERPLATE)
    ]
