"""Cutting batches of texts so that a worker handles a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a worker takes at once; a longer text comes on its own.
PORTION_BYTES = 1 << 20


def portions(batches: Iterator[pa.Array], at_most: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """The texts of all ``batches`` in order, as slices of at most so many bytes or of a single text."""
    for texts in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + at_most, side="right")), first + 1)
            yield texts[first:last]
            first = last
