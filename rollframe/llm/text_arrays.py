"""Texts of an Arrow batch as flat byte arrays, and hashes over them.

The operators that look at every byte or word of a corpus work on whole
chunks of documents at once: one byte array with the offsets of its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Space and the control characters from tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``most`` bytes of text.

    Yields the slice, the UTF-8 bytes of its texts end to end, and their
    offsets.  A null text is empty; a text longer than ``most`` is a slice
    of its own.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, ends, content = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits; equal values stay equal."""
    out = values ^ (values >> np.uint64(30))
    out *= _MIX_A
    out ^= out >> np.uint64(27)
    out *= _MIX_B
    out ^= out >> np.uint64(31)
    return out


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive symbols."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    if symbols.dtype == np.uint8:
        out = mixed(np.arange(256, dtype=np.uint64) + _STEP)[symbols]
    else:
        out = mixed(symbols + _STEP)
    return longer_runs(out, 1, length)


def longer_runs(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Hashes of runs of ``length`` symbols from those of all runs of ``width``."""
    while width < length:
        step = min(width, length - width)
        longer = hashes[:-step] * _STEP
        longer += hashes[step:]
        longer ^= longer >> np.uint64(29)
        hashes, width = longer, width + step
    return mixed(hashes)


def running_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` consecutive values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values``, one per byte, over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS):
    """Starts, ends and text numbers of the stretches without separators."""
    inside = ~separators[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.repeat(starts, lengths)
    before = np.cumsum(lengths) - lengths
    place = np.arange(len(first)) - np.repeat(before, lengths)
    letters = mixed(np.arange(256, dtype=np.uint64) + _STEP)
    places = mixed(np.arange(int(lengths.max()), dtype=np.uint64)) | np.uint64(1)
    return mixed(np.add.reduceat(letters[data[first + place]] * places[place], before) + lengths.astype(np.uint64))
