"""Round-trip tests for packing integers into binary rows."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgersync.llm.packing import pack, pack_counts, unpack, unpack_counts

BOUNDARY_VALUES = [0, 1, 127, 128, 2**14 - 1, 2**14, 2**56, 2**63 - 1]


@given(st.lists(st.lists(st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 2**63 - 1))))
def test_rows_round_trip_individually_and_in_batch(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = np.cumsum([0, *map(len, rows)])
    fixed_width_rows = pack(values, offsets)
    varint_rows = pack_counts(values, offsets)
    assert (
        unpack(fixed_width_rows, np.int64).tolist()
        == unpack_counts(varint_rows).tolist()
        == values.tolist()
    )
    for i, row in enumerate(rows):
        assert unpack(fixed_width_rows[i : i + 1], np.int64).tolist() == row
        assert unpack_counts(varint_rows[i : i + 1]).tolist() == row


def test_varint_counts_use_one_byte_per_seven_bits():
    rows = pack_counts(
        np.array(BOUNDARY_VALUES), np.arange(len(BOUNDARY_VALUES) + 1)
    ).to_pylist()
    assert list(map(len, rows)) == [1, 1, 1, 2, 2, 3, 9, 9]
