"""Words of many texts at once, as one array of bytes.

Texts come as an Arrow column.  Their bytes are classed with a table and cut into
words by whole-array operations, so no Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of some texts in order, each followed by one space in ``data``."""

    data: np.ndarray     # bytes, A to Z in lower case
    starts: np.ndarray   # where each word starts; one more entry for the end
    bounds: np.ndarray   # first word of each text; one more entry for the end
    joined: np.ndarray   # whether no break stands between a word and the next


def split_words(texts: pa.Array, spaces: bytes, breaks: bytes = b"", mark: bytes = b"") -> Words:
    """Split ``texts`` at every byte of ``spaces`` and ``breaks``; null gives no words.

    ``breaks`` also part phrases, as the end of a text does.  ``mark`` is put before each
    text as a word of its own.
    """
    separators = (spaces + breaks)[:1]
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    texts = pc.binary_join_element_wise(pa.scalar(mark, pa.large_binary()), texts,
                                        pa.scalar(b"", pa.large_binary()),
                                        pa.scalar(separators, pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        nothing = np.zeros(1, np.int64)
        return Words(np.zeros(0, np.uint8), nothing, np.zeros(len(texts) + 1, np.int64),
                     np.zeros(0, bool))
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    is_separator = np.zeros(256, bool)
    is_separator[list(spaces + breaks)] = True
    inside = ~is_separator[raw]
    after = np.empty_like(inside)
    after[0], after[1:] = False, inside[:-1]
    first = np.flatnonzero(inside & ~after)
    kept = inside | after
    data = _LOWER[raw[kept]]
    ends = np.flatnonzero(~inside[kept])
    data[ends] = SPACE
    bounds = np.searchsorted(first, offsets - offsets[0])
    joined = np.ones(len(first), bool)
    if breaks:
        is_break = np.zeros(256, bool)
        is_break[list(breaks)] = True
        broken = np.searchsorted(np.flatnonzero(is_break[raw]), first)
        joined[:-1] = broken[1:] == broken[:-1]
    joined[bounds[1:][bounds[1:] > 0] - 1] = False
    return Words(data, np.concatenate([[0], ends + 1]), bounds, joined)


def text_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22
                ) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``most`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def binary_values(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Consecutive slices of ``data`` as a binary Arrow array, without a copy."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data)])
