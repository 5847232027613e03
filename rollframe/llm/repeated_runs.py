"""Bringing repeated stretches of a corpus together.

Two documents that share a run of ``window`` symbols share the smallest hash
of the shorter runs inside it.  Consecutive windows with the same smallest hash
make a segment, and segments meet at that hash.  Only segments whose hash
occurs again can hold a repeated window; they alone are cut out of the texts
and sent to the task that compares them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollframe.llm.text_arrays import longer_runs, run_hashes, running_minimum, text_chunks
from rollframe.session import checkpoint_root

# Turns the bytes and offsets of texts into symbols, their offsets, and the
# bytes at which each symbol starts and ends.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

_PACKED = "part int, keys binary, contents binary, ids binary, starts binary, counts binary"
_FOUND = "id long, part int, start int, count int, known boolean"


# Bytes kept of each value on its way to its part.  Keys and contents are compared
# only within a part, so fewer than eight bytes tell them apart at any size.
_WIDTHS = {"keys": 4, "contents": 6, "ids": 8, "starts": 4, "counts": 4}


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, all first bytes first.

    Small numbers then leave long runs of zeros, which compress to nothing.
    """
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(rows: list[bytes], width: int) -> np.ndarray:
    parts = [np.frombuffer(row, np.uint8).reshape(width, -1).T for row in rows]
    out = np.zeros((sum(map(len, parts)), 8), np.uint8)
    out[:, :width] = np.concatenate(parts)
    return out.view(np.int64).ravel()


def segments_of(symbols: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """Cut the windows of a chunk of texts into segments.

    Returns the smallest hash of each segment, a hash of its content, its text
    number, the place and number of its windows, and whether the smallest hash
    occurs in it more than once, without which no window can repeat inside.
    """
    none = np.zeros(0, np.int64)
    if len(symbols) < window:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, none.astype(bool)
    hashes = run_hashes(symbols, anchor)
    lowest = running_minimum(hashes, window - anchor + 1)
    step = np.zeros(len(lowest) + 1, np.int64)
    long = np.diff(offsets) >= window
    np.add.at(step, offsets[:-1][long], 1)
    np.add.at(step, offsets[1:][long] - window + 1, -1)
    whole = np.cumsum(step[:-1]) > 0
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])
    new[offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(lowest)))
    contents = np.add.reduceat(longer_runs(hashes, anchor, window), starts) + counts.astype(np.uint64)
    real = whole[starts]
    starts, counts = starts[real], counts[real]
    text = np.searchsorted(offsets, starts, "right") - 1
    spread = counts + window - anchor
    first = np.cumsum(spread) - spread
    place = np.arange(spread.sum()) + np.repeat(starts - first, spread)
    lows = np.repeat(lowest[starts], spread) == hashes[place]
    often = np.add.reduceat(lows, first, dtype=np.int64) > 1 if len(starts) else none.astype(bool)
    return lowest[starts], contents[real], text, starts - offsets[text], counts, often


def repeated_segments(texts: DataFrame, symbols: Symbols, window: int, anchor: int, parts: int, within: bool) -> DataFrame:
    """Segments of ``texts`` (id, text) whose smallest hash occurs again.

    Returns ``id``, the ``part`` where the segment is to be compared, and the
    ``start`` and ``count`` of its windows in symbols.  Of segments with equal
    content only the two with the smallest ids need comparing; the others are
    ``known`` to be repeated as a whole.  ``within`` also takes repeats inside
    one document.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            symbol, bounds, _, _ = symbols(data, offsets)
            keys, contents, text, starts, counts, often = segments_of(symbol, bounds, window, anchor)
            ids = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64)[text]
            # The lowest bit of a count marks a segment that may repeat windows inside.
            counts = 2 * counts + often
            part = (keys % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            present, first = np.unique(part[order], return_index=True)
            ends = np.append(first, len(order))[1:]
            columns = [pa.array(present, pa.int32())]
            for values, width in zip((keys // np.uint64(parts), contents, ids, starts, counts), _WIDTHS.values()):
                values = values[order]
                columns.append(pa.array([_planes(values[a:b], width) for a, b in zip(first, ends)], pa.binary()))
            yield pa.record_batch(columns, ["part", *_WIDTHS])

    def compare(table: pa.Table) -> pa.Table:
        part = table["part"][0]
        keys, contents, ids, starts, counts = (
            _from_planes(table[name].to_pylist(), width) for name, width in _WIDTHS.items()
        )
        order = np.lexsort((starts, ids, contents, keys))
        keys, contents, ids, starts, counts = (x[order] for x in (keys, contents, ids, starts, counts))
        again = _in_groups(keys, ids, within) | (within & (counts % 2 == 1))
        counts //= 2
        place = np.arange(len(keys))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (contents[1:] != contents[:-1])
        # Rank of the document among those with this content.
        other = new.copy()
        other[1:] |= ids[1:] != ids[:-1] if not within else True
        rank = np.cumsum(other) - np.cumsum(other)[np.maximum.accumulate(np.where(new, place, 0))]
        return pa.table(
            [ids[again], pa.repeat(part, int(again.sum())), starts[again].astype(np.int32),
             counts[again].astype(np.int32), rank[again] >= 2],
            ["id", "part", "start", "count", "known"],
        )

    checkpoint_root(texts.sparkSession)
    return texts.mapInArrow(pack, _PACKED).groupBy("part").applyInArrow(compare, _FOUND).checkpoint()


def _in_groups(keys: np.ndarray, ids: np.ndarray, within: bool) -> np.ndarray:
    """Which sorted keys occur again, in another document unless ``within``."""
    _, group, many = np.unique(keys, return_inverse=True, return_counts=True)
    if within:
        return many[group] > 1
    least, most = np.full(len(many), np.iinfo(np.int64).max), np.full(len(many), np.iinfo(np.int64).min)
    np.minimum.at(least, group, ids)
    np.maximum.at(most, group, ids)
    return (least < most)[group]


def compared(
    texts: DataFrame, found: DataFrame, symbols: Symbols, window: int, repeats: Callable[[list, list[bytes]], list]
) -> DataFrame:
    """Compare the unknown segments of ``found`` part by part.

    ``repeats(ids, contents)`` gets the segments of one part and returns, as
    (segment, start, count), the repeated windows.  Returns all repeated windows
    of every document: ``id``, ``start``, ``count``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            _, bounds, begins, ends = symbols(data, offsets)
            wanted = rows.column(2).fill_null([])
            owner = np.repeat(np.arange(len(rows)), np.diff(wanted.offsets.to_numpy()))
            part, start, count = (wanted.flatten().field(k) for k in range(3))
            first = bounds[owner] + start.to_numpy()
            last = first + count.to_numpy() + window - 2
            pieces = [bytes(data[a:b]) for a, b in zip(begins[first], ends[last])]
            yield pa.record_batch(
                [part, rows.column(0).take(pa.array(owner)), start, pa.array(pieces, pa.binary())],
                ["part", "id", "start", "content"],
            )

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
        rows = np.array(repeats(ids.tolist(), table["content"].to_pylist()), np.int64).reshape(-1, 3)
        return pa.table(
            [ids[rows[:, 0]], (starts[rows[:, 0]] + rows[:, 1]).astype(np.int32), rows[:, 2].astype(np.int32)],
            ["id", "start", "count"],
        )

    unknown = found.where("not known").groupBy("id").agg(F.collect_list(F.struct("part", "start", "count")).alias("wanted"))
    # A left join reads the texts just as the caller's own join of the result
    # does, so Spark shuffles them once for both.
    pieces = texts.join(unknown, "id", "left").select("id", "text", "wanted").mapInArrow(
        cut, "part int, id long, start int, content binary"
    )
    matched = pieces.groupBy("part").applyInArrow(match, "id long, start int, count int")
    return matched.unionByName(found.where("known").select("id", "start", "count"))


def covered(starts: np.ndarray, counts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in one of the repeated windows."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + counts + window - 1, -1)
    return np.cumsum(step[:-1]) > 0


def part_count(texts: DataFrame, part_bytes: int) -> int:
    """Parts that hold about ``part_bytes`` of the corpus each."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // part_bytes))
