"""Bounded slices of Arrow data, and what a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


#: Text bytes worked on at a time; arrays made from them take some twenty times as much.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024


def slices(texts: pa.Array, most: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of texts that hold at most so many bytes, or one longer text."""
    sizes = texts.cast(pa.large_string())
    _, offsets, _ = sizes.buffers()
    at = np.frombuffer(offsets, np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        end = min(end, start + rows)
        yield start, end - start
        start = end


def unused(df: DataFrame, name: str) -> str:
    """name, with underscores added until df has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


_made: dict[tuple[int, type], tuple] = {}


def made_once(kind: type, sent):
    """kind(*value of a broadcast), made once in a Python worker and kept for later tasks.

    A worker may go on to other jobs; what it made from another broadcast is dropped then.
    """
    key = (id(sent), kind)
    if key not in _made:
        for old in [x for x in _made if x[0] != id(sent)]:
            del _made[old]
        _made[key] = sent, kind(*sent.value)  # the broadcast is held, so its id stays its own
    return _made[key][1]
