"""Finding benchmark texts in documents despite small edits.

Benchmark items are cut into short probes that overlap, so that a quote of a
part holds a whole probe wherever it starts.  A document that holds a probe
with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its q-grams
along neighbouring diagonals (the q-gram lemma), so q-grams are counted in
overlapping bands of diagonals and only bands that reach that count are
aligned.  Edits side by side, as in a replaced word, spoil fewer q-grams than
scattered ones, so far more of them are allowed.  Probes go to the tasks in blocks of bounded size; a larger benchmark
means more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.text_arrays import mixed, text_chunks

# Bytes of a probe, bytes from one probe to the next, and bytes of a q-gram.
PROBE_BYTES = 64
PROBE_STEP = 8
GRAM_BYTES = 8
# Edits allowed anywhere in a probe, and in up to two replaced words of a probe
# that is long enough to be told from chance without them.
EDIT_SHARE = 5 / 64
WORD_SHARE = 1 / 4
WORDS = 2
LEAST_WITH_WORDS = 32
# Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = np.uint64(22)
_CELL_BITS = np.uint64(20)


def _plain_bytes() -> np.ndarray:
    """ASCII that is no letter or digit becomes a space; all else stays."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        table[code] = code if chr(code).isalnum() else 32
    return table


_PLAIN = _plain_bytes()


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts without punctuation, with single spaces between words."""
    letters = _PLAIN[data]
    blank = letters == 32
    after_blank = np.ones(len(data), bool)
    after_blank[1:] = blank[:-1]
    after_blank[offsets[:-1][offsets[:-1] < len(data)]] = True
    kept = ~(blank & after_blank)
    return letters[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def grams(text: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    if len(text) < GRAM_BYTES:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(text) - GRAM_BYTES + 1, "<u8", np.ascontiguousarray(text), strides=(1,))


class Probes(NamedTuple):
    """Probes of one block and the index of its q-grams.

    ``items``, ``texts``, ``first`` and ``least`` have one entry per item that is
    long enough to have probes; ``short`` has the items of each other text.
    ``grams`` are those of whole items, each with its owner and place.  An
    item's probes are numbered from ``first`` on, in the order of ``starts``.
    """

    items: list[int | None]
    short: dict[bytes, list[int | None]]
    texts: list[bytes]
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    first: np.ndarray
    least: np.ndarray
    filter: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def probes_of(items: list[tuple[int | None, str | None]]) -> Probes:
    """Cut items into overlapping probes, the last one ending with its item.

    Items shorter than one q-gram cannot tell a copy from chance within a text
    and have no probe.
    """
    short = {}
    owners, texts, starts, lengths, first = [], [], [], [], [0]
    for item, text in items:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        letters = bytes(plain(raw, np.array([0, len(raw)]))[0]).strip()
        if len(letters) < GRAM_BYTES:
            if letters:
                short.setdefault(letters, []).append(item)
            continue
        last = max(0, len(letters) - PROBE_BYTES)
        places = [*range(0, last, PROBE_STEP), last]
        owners.append(item)
        texts.append(letters)
        starts.extend(places)
        lengths.extend([min(PROBE_BYTES, len(letters))] * len(places))
        first.append(len(starts))
    lengths = np.array(lengths, np.int64)
    edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - GRAM_BYTES) // GRAM_BYTES)
    in_words = np.where(lengths < LEAST_WITH_WORDS, 0, (lengths * WORD_SHARE).astype(np.int64))
    spoilt = np.maximum(edits * GRAM_BYTES, np.where(in_words > 0, in_words + WORDS * (GRAM_BYTES - 1), 0))
    needed = np.maximum(1, lengths - GRAM_BYTES + 1 - spoilt)
    edits = np.maximum(edits, in_words)
    first = np.array(first, np.int64)
    least = np.minimum.reduceat(needed, first[:-1]) if texts else needed
    whole = [grams(np.frombuffer(text, np.uint8)) for text in texts]
    keys = np.concatenate([np.zeros(0, np.uint64), *whole])
    owner = np.repeat(np.arange(len(whole)), [len(x) for x in whole])
    place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in whole]]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(1 << int(_FILTER_BITS), bool)
    seen[(mixed(keys) >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)] = True
    return Probes(
        owners, short, texts, np.array(starts, np.int64), lengths, edits, needed, first, least,
        seen, keys[order], owner[order], place[order],
    )


def edits_within(probe: bytes, region: bytes, most: int) -> bool:
    """Whether ``region`` holds ``probe`` with at most ``most`` edits.

    The match may start and end anywhere in the region, which is cut to the
    band of diagonals that was counted.
    """
    letters = np.frombuffer(region, np.uint8)
    steps = np.arange(len(letters) + 1)
    row = np.zeros(len(letters) + 1, np.int64)
    for count, letter in enumerate(probe, 1):
        upper = np.minimum(row[1:] + 1, row[:-1] + (letters != letter))
        row = np.minimum.accumulate(np.concatenate([[count], upper]) - steps) + steps
        if row.min() > most:
            return False
    return True


def leaks_in(data: np.ndarray, offsets: np.ndarray, probes: Probes) -> list[tuple[int, int | None]]:
    """Pairs of text number and benchmark item found in a chunk of texts."""
    letters, bounds = plain(data, offsets)
    pairs = {
        (int(text), item)
        for text in np.flatnonzero(np.diff(bounds) <= GRAM_BYTES) if probes.short
        for item in probes.short.get(bytes(letters[bounds[text] : bounds[text + 1]]).strip(), [])
    }
    pairs.update(_quotes(letters, bounds, probes))
    return sorted(pairs, key=lambda pair: (pair[0], pair[1] is None, pair[1]))


def _quotes(letters: np.ndarray, bounds: np.ndarray, probes: Probes) -> set[tuple[int, int | None]]:
    """Texts that hold a probe, with its item."""
    found = grams(letters)
    at = np.flatnonzero(probes.filter[(mixed(found) >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)])
    low = np.searchsorted(probes.grams, found[at], "left")
    many = np.searchsorted(probes.grams, found[at], "right") - low
    at, low, many = at[many > 0], low[many > 0], many[many > 0]
    if not len(at):
        return set()
    hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    at = np.repeat(at, many)
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + GRAM_BYTES <= bounds[text + 1]
    at, text, hit = at[inside], text[inside], hit[inside]
    # Before probes are looked at one by one, q-grams are counted by item and
    # band of diagonals.  Two neighbouring bands hold all that an alignment
    # uses; counts that share a cell can only keep too much.
    item, place = probes.owners[hit], probes.places[hit]
    band = (at - place) // (int(probes.edits.max()) + 1)

    def cells(band: np.ndarray) -> np.ndarray:
        return (mixed((band * len(probes.texts) + item).astype(np.uint64)) >> (np.uint64(64) - _CELL_BITS)).astype(np.int64)

    counts = np.bincount(cells(band), minlength=1 << int(_CELL_BITS))
    nearby = counts[cells(band)] + np.maximum(counts[cells(band - 1)], counts[cells(band + 1)])
    enough = nearby >= probes.least[item]
    at, text, item, place = at[enough], text[enough], item[enough], place[enough]
    if not len(at):
        return set()
    # Probes that hold the q-gram: from the first that ends behind it to the last that starts before it.
    low = probes.first[item] + np.maximum(0, -(-(place + GRAM_BYTES - PROBE_BYTES) // PROBE_STEP))
    low = np.minimum(low, probes.first[item + 1] - 1)
    many = np.minimum(probes.first[item] + place // PROBE_STEP + 2, probes.first[item + 1]) - low
    probe = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    at, text, place = np.repeat(at, many), np.repeat(text, many), np.repeat(place, many) - probes.starts[probe]
    inside = (place >= 0) & (place + GRAM_BYTES <= probes.lengths[probe])
    at, text, place, probe = at[inside], text[inside], place[inside], probe[inside]
    # Bands are as wide as two edit budgets and start every edit budget, so
    # every stretch of diagonals that an alignment can use lies in one of them.
    width = probes.edits[probe] + 1
    diagonal = at - place
    band = np.concatenate([diagonal // width, diagonal // width - 1])
    lowest, bands = band.min(), int(band.max() - band.min()) + 1
    key = (np.tile(text * len(probes.starts) + probe, 2)) * bands + band - lowest
    # A q-gram that a text repeats counts once for each place in the probe.
    order = np.lexsort((np.tile(place, 2), key))
    key, place = key[order], np.tile(place, 2)[order]
    fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (place[1:] != place[:-1])])
    key, counts = np.unique(key[fresh], return_counts=True)
    owner, band = np.divmod(key, bands)
    text, probe = np.divmod(owner, len(probes.starts))
    enough = counts >= probes.needed[probe]
    item = np.searchsorted(probes.first, probe, "right") - 1
    pairs = set()
    for text, item, probe, band in zip(text[enough], item[enough], probe[enough], band[enough] + lowest):
        pair = (int(text), probes.items[item])
        if pair in pairs:
            continue
        most, start, length = int(probes.edits[probe]), probes.starts[probe], probes.lengths[probe]
        first = max(bounds[text], band * (most + 1) - most)
        last = min(bounds[text + 1], (band + 2) * (most + 1) + length + most)
        if edits_within(probes.texts[item][start : start + length], bytes(letters[first:last]), most):
            pairs.add(pair)
    return pairs


def blocks_of(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Probes]:
    """Read a benchmark (item_id, text) in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", F.lower("text").alias("text")).toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= block_bytes:
            yield probes_of(block)
            block, size = [], 0
    yield probes_of(block)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark items that documents hold: one row per ``doc_id``, ``item_id``.

    Up to two words of usual length may be replaced in a probe, or any five
    letters.  A quote of part of an item counts from ``PROBE_BYTES + PROBE_STEP - 1``
    bytes on (71, about 12 words), and a shorter item as a whole; one of less than
    ``GRAM_BYTES`` bytes counts only where a text holds nothing else.  Case,
    punctuation and spacing are ignored.  Null and empty texts hold
    nothing, and null and empty items are found nowhere.  Items without an id are
    found like others, with a null ``item_id``.  Rows that repeat an id are
    searched each.
    """
    context = docs.sparkSession.sparkContext
    slim = docs.select(docs[id_column].alias("doc_id"), F.lower(docs[text_column]).alias("text"))
    schema = f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, item_id long"

    def search(shared) -> DataFrame:
        def leaks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_chunks(batches, "text"):
                pairs = leaks_in(data, offsets, shared.value)
                yield pa.record_batch(
                    [rows.column(0).take(pa.array([text for text, _ in pairs], pa.int64())),
                     pa.array([item for _, item in pairs], pa.int64())],
                    ["doc_id", "item_id"],
                )

        return slim.mapInArrow(leaks, schema)

    return reduce(DataFrame.unionByName, [search(context.broadcast(block)) for block in blocks_of(benchmark)])


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Keep the rows whose text holds no benchmark item; columns stay as they are."""
    context = docs.sparkSession.sparkContext

    def clean(shared):
        @F.arrow_udf("boolean")
        def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                flags = [np.zeros(0, bool)]
                for _, data, offsets in text_chunks([pa.record_batch([texts], ["text"])], "text"):
                    flags.append(np.ones(len(offsets) - 1, bool))
                    flags[-1][[text for text, _ in leaks_in(data, offsets, shared.value)]] = False
                yield pa.array(np.concatenate(flags))

        return is_clean

    for block in blocks_of(benchmark):
        docs = docs.where(clean(context.broadcast(block))(F.lower(docs[text_column])))
    return docs


def documents_with_benchmark_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return benchmark_leaks(read_corpus_table(spark, tables, "documents"), read_corpus_table(spark, tables, "benchmark"))
