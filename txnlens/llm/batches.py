"""Arrow helpers: run a vectorised function over a text column in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each text in it (one more than texts).

    A null text counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds, data = column.buffers()[1:3]
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts with about ``limit`` bytes each; a longer text is a slice of its own."""
    sizes = np.diff(flat_text(column)[1]) if len(column) else np.zeros(0, np.int64)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += size
    yield column.slice(start)


def by_pieces(measure: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """``measure`` applied to each piece of a column, results joined again."""
    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([measure(piece) for piece in pieces(column)])
    return run
