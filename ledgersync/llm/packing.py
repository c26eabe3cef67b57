"""Pack numeric arrays into binary values to reduce the rows and bytes shuffled.

``row_offsets`` holds the start index of each row in the flat array, followed by the end index of
the last row. All operations are vectorized, so many short rows are no slower than a few long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PackedRows = pa.Array | pa.ChunkedArray

# Counts are varint-encoded in 7-bit groups, least significant first. The eighth bit is the
# continuation flag.
_GROUP_BITS, _MORE = 7, 128
_GROUP_LIMITS = 1 << np.arange(_GROUP_BITS, 63, _GROUP_BITS)


def pack(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` into a binary row, using the fixed width of their dtype."""
    byte_offsets = np.asarray(row_offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(rows: PackedRows, dtype: type) -> np.ndarray:
    """Unpack all rows into a single flat array of ``dtype``."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype)


def pack_counts(counts: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Like ``pack``, but varint-encode non-negative, mostly small counts (one byte below 128)."""
    multibyte_idx = np.flatnonzero(counts >= _MORE)
    widths = np.ones(len(counts) + 1, np.int64)
    widths[0] = 0
    widths[multibyte_idx + 1] += np.searchsorted(
        _GROUP_LIMITS, counts[multibyte_idx], "right"
    )
    byte_offsets = widths.cumsum()
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(counts):
        data[positions] = counts.astype(np.uint8)
        has_more = counts >= _MORE
        data[positions[has_more]] |= _MORE
        positions = positions[has_more] + 1
        counts = counts[has_more] >> _GROUP_BITS
    return pack(data, byte_offsets[row_offsets])


def unpack_counts(rows: PackedRows) -> np.ndarray:
    """Decode rows written by ``pack_counts`` into a single flat array."""
    data = unpack(rows, np.uint8)
    positions = np.flatnonzero(data < _MORE)
    counts = data[positions].astype(np.int64)
    pending_idx = np.arange(len(counts))
    # Decode each varint backwards. Index -1 wraps around to the last byte, which is safe because
    # that byte never has the continuation flag set.
    while (has_more := data[positions - 1] >= _MORE).any():
        pending_idx = pending_idx[has_more]
        positions = positions[has_more] - 1
        counts[pending_idx] = (
            counts[pending_idx] << _GROUP_BITS | data[positions] - _MORE
        )
    return counts
