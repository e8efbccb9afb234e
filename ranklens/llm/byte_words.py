"""Words of whole arrays of texts at once, found by looking at single bytes.

All separators are ASCII, so a byte of a longer UTF-8 character is never
taken for one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Pieces:
    """The pieces of some texts in reading order: which distinct piece each is, its text, and its first byte."""

    distinct: pa.Array
    code: np.ndarray
    text: np.ndarray
    start: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text starts and the last one ends; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends - ends[0]


def pieces(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Pieces:
    """The longest runs of bytes for which the 256-entry table ``inside`` is true; none crosses a text's end."""
    part = inside[data]
    first = part.copy()
    first[1:] &= ~part[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = part[edges]
    start = np.flatnonzero(first)
    offsets = np.append(np.cumsum(part)[start] - 1, np.count_nonzero(part)) if len(start) else np.zeros(1, np.int64)
    values = pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[part]))])
    coded = values.dictionary_encode()
    return Pieces(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(bounds, start, "right") - 1, start)
