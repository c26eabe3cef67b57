"""Tests for regrouping text batches into size-bounded chunks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersync.llm.batches import iter_text_chunks


@settings(deadline=None)
@given(
    st.lists(st.lists(st.none() | st.text("aé", max_size=300))), st.integers(1, 2000)
)
def test_chunks_preserve_order_and_exceed_limit_by_at_most_one_text(batches, n_bytes):
    chunks = list(
        iter_text_chunks((pa.array(batch, pa.string()) for batch in batches), n_bytes)
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == [
        text or "" for batch in batches for text in batch
    ]
    assert all(
        len("".join(chunk[:-1].to_pylist()).encode()) < n_bytes for chunk in chunks
    )
