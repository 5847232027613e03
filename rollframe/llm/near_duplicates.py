"""Groups of documents that are nearly the same.

Documents are weighted sets of five-word shingles, weighted by how often a
shingle occurs.  DartMinHash throws darts at the area under the weights: each
unit of weight of a shingle has its own darts, the same in every document, and
of the darts that hit a coordinate of the signature the one thrown earliest is
kept.  Two signatures then agree in a coordinate with the probability that is
the weighted Jaccard similarity of the documents.  Documents that agree in a
whole band of coordinates meet, and the similarity of those that meet is
computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.text_arrays import mixed, run_hashes, span_hashes, spans, text_chunks
from rollframe.operators.components import connected_components
from rollframe.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6
# Shingle sets meet in blocks of about this many bytes where a band still holds several classes.
BLOCK_BYTES = 1 << 21

# Chances of at most 0, 1, 2, … darts on one unit of area (Poisson with mean 1).
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a shorter text is one shingle."""
    starts, ends, text = spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    whole = run_hashes(hashes, words)
    inside = text[: len(whole)] == text[words - 1 :]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    short = (counts > 0) & (counts < words)
    first = np.searchsorted(text, np.flatnonzero(short))
    few = [mixed(np.bitwise_xor.reduce(mixed(hashes[a : a + n] + np.arange(1, n + 1, dtype=np.uint64)), keepdims=True))
           for a, n in zip(first, counts[short])]
    owner = np.concatenate([text[: len(whole)][inside], np.flatnonzero(short)])
    found = np.concatenate([whole[inside], *few])
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def _uniform(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def dart_signatures(owner: np.ndarray, hashes: np.ndarray, texts: int, size: int) -> np.ndarray:
    """One signature of ``size`` coordinates per text; rows of texts without shingles are zero.

    ``hashes`` repeats a shingle as often as the text does, which makes its
    weight.
    """
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    place = np.arange(len(owner))
    unit = place - np.maximum.accumulate(np.where(new, place, 0))
    cells = mixed(hashes + np.uint64(0x9E3779B97F4A7C15) * unit.astype(np.uint64))

    signature = np.zeros((texts, size), np.uint64)
    filled = np.bincount(owner, minlength=texts) == 0
    weight = np.bincount(owner, minlength=texts)
    # Darts come in rounds of one unit of time.  The first go covers the time
    # in which all coordinates are usually hit; it doubles for the texts left.
    rounds = np.ceil(size * (np.log(size) + 2) / np.maximum(weight, 1)).astype(np.int64)
    while not filled.all():
        open_ = ~filled[owner]
        repeats = rounds[owner[open_]]
        cell = np.repeat(cells[open_], repeats)
        text = np.repeat(owner[open_], repeats)
        time = np.arange(len(cell)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        cell = mixed(cell + np.uint64(7) * time.astype(np.uint64))
        darts = np.searchsorted(_DARTS, _uniform(cell))
        number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(np.repeat(cell, darts) + np.uint64(11) * (number.astype(np.uint64) + np.uint64(1)))
        text, time = np.repeat(text, darts), np.repeat(time, darts) + _uniform(mixed(dart))
        slot = text * size + (dart % np.uint64(size)).astype(np.int64)
        by = np.lexsort((time, slot))
        slots, first = np.unique(slot[by], return_index=True)
        signature.ravel()[slots] = dart[by][first]
        filled |= np.bincount(slots // size, minlength=texts) == size
        rounds *= 2
    return signature


def weighted_jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Similarity of two sorted arrays that repeat a value as often as it counts."""
    both, counts = np.unique(np.concatenate([one, other]), return_counts=True)
    mine = np.searchsorted(one, both, "right") - np.searchsorted(one, both, "left")
    shared = np.minimum(mine, counts - mine).sum()
    return shared / max(1, len(one) + len(other) - shared)


def signed(texts: DataFrame, words: int) -> DataFrame:
    """Band hashes of every text: ``id``, ``content`` (a digest) and ``bands``."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            owner, hashes = shingles(data, offsets, words)
            signature = dart_signatures(owner, hashes, len(rows), BANDS * BAND_ROWS)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mixed(bands * np.uint64(31) + signature[:, k::BAND_ROWS] + np.uint64(1))
            some = np.bincount(owner, minlength=len(rows)) > 0
            ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.record_batch(
                [rows.column(0), rows.column(1), pa.ListArray.from_arrays(ends, bands[some].ravel().view(np.int64))],
                ["id", "content", "bands"],
            )

    keyed = texts.select("id", F.unhex(F.sha2("text", 256)).alias("content"), "text")
    return keyed.mapInArrow(sign, "id long, content binary, bands array<long>")


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """The sorted shingles of every text as 32-bit hashes: ``id``, ``shingles``."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            owner, hashes = shingles(data, offsets, words)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            short = short[np.lexsort((short, owner))]
            parts = np.split(short, np.searchsorted(owner, np.arange(1, len(rows))))
            yield pa.record_batch([rows.column(0), pa.array([x.tobytes() for x in parts], pa.binary())], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(collect, "id long, shingles binary")


@F.arrow_udf(T.DoubleType())
def similarity_of(one: pa.Array, other: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two columns of shingle sets."""
    return pa.array([
        weighted_jaccard(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
        for a, b in zip(one, other)
    ], pa.float64())


def _units(sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sets as numbers from 0 on, end to end, and their sizes; each repeat of a shingle is a number of its own."""
    sizes = np.array([len(x) // 4 for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.frombuffer(b"".join(sets), np.uint32)
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    place = np.arange(len(values))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.unique(values.astype(np.uint64) << np.uint64(32) | repeat.astype(np.uint64), return_inverse=True)[1], sizes


def links_between_classes(sets: list[bytes], classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between sets that connect all classes whose sets are at least ``similarity`` alike, without circles.

    From one class on, each set that is reached is compared with all that are
    not; a set that is alike brings the rest of its class with it.
    """
    units, sizes = _units(sets)
    mine = np.zeros(len(units) and int(units.max()) + 1, bool)
    ends = np.cumsum(sizes)
    left, rest, reached, links = np.arange(len(sets)), units, [], []
    while len(left):
        if not reached:
            joining = classes[left] == classes[left[0]]
        else:
            one = reached.pop()
            own = units[ends[one] - sizes[one] : ends[one]]
            mine[own] = True
            shared = np.add.reduceat(mine[rest], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            mine[own] = False
            alike = np.flatnonzero(shared >= similarity * (sizes[one] + sizes[left] - shared))
            found, first = np.unique(classes[left[alike]], return_index=True)
            links += [(one, int(other)) for other in left[alike[first]]]
            joining = np.isin(classes[left], found)
        if joining.any():
            reached.extend(left[joining].tolist())
            rest, left = rest[np.repeat(~joining, sizes[left])], left[~joining]
    return links


def links_in_crowds(crowds: DataFrame, sets: DataFrame, similarity: float, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links that connect the classes of all who meet in a crowd: ``one``, ``other``.

    ``crowds`` has ``crowd``, ``id`` and ``root``, the class so far.  Crowds of
    the same members are compared once.  A large crowd is dealt to blocks, and
    every two blocks meet in a row of their own.
    """
    sized = crowds.join(sets.select("id", F.length("shingles").alias("bytes")), "id")
    member = F.xxhash64("id")
    placed = sized.groupBy("crowd").agg(
        F.struct(F.count("*"), F.bit_xor(member), F.sum(member.cast("decimal(38, 0)"))).alias("members"),
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks"),
    ).groupBy("members").agg(F.min("crowd").alias("crowd"), F.first("blocks").alias("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    )
    met = (
        crowds.join(placed, "crowd")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(others))
        .select("id", "root", F.struct("crowd", F.least("block", "other"), F.greatest("block", "other")).alias("row"))
        .join(sets, "id")
        .groupBy("row")
        .agg(F.collect_list(F.struct("id", "root", "shingles")).alias("members"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for members in batch.column(0):
                ids, roots, packed = (members.values.field(k) for k in range(3))
                links = links_between_classes(packed.to_pylist(), roots.to_numpy(), similarity)
                found.append(ids.to_numpy()[np.array(links, np.int64).reshape(-1, 2)])
            yield pa.record_batch([pa.array(side) for side in np.concatenate(found).T], ["one", "other"])

    return met.select("members").mapInArrow(compare, "one long, other long")


def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The class of every document: the smallest id of its near-duplicates.

    Returns ``id`` and ``class_id``, one row per input row.  Documents are in
    one class when links of at least ``similarity`` connect them.  Equal texts
    are one class; a text without words, or null, is like no other.  Ids must
    be whole numbers.

    Equal texts are compared as one.  Each document is first compared with one
    other, that which meets the most of all it shares a band with; it is likely
    in the middle of their group.  This settles most groups, of any size.  Where
    a band still holds several classes, its members are compared until all that
    are alike are linked.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    all_signed = signed(texts.where("text is not null"), words).where(F.size("bands") > 0)
    contents = all_signed.groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands")).checkpoint()
    met = contents.select("id", F.posexplode("bands").alias("band", "key"))
    crowded = met.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    # Whoever meets the most others is likely in the middle of its group and leads.
    members = met.join(crowded, ["band", "key"]).groupBy("id").agg(
        F.sum("size").alias("degree"), F.collect_list(F.struct("band", "key")).alias("crowds")
    ).checkpoint()
    met = members.select("id", "degree", F.explode("crowds").alias("crowd"))
    sets = shingle_sets(texts.join(members.select("id"), "id", "left_semi"), words).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        for end in ("one", "other"):
            pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"{end}_set")), end)
        return pairs.where(similarity_of("one_set", "other_set") >= similarity).select("one", "other")

    def joined(links: DataFrame) -> DataFrame:
        found = members.select("id").join(connected_components(links), "id", "left")
        return found.select("id", F.coalesce("root", "id").alias("root")).checkpoint()

    leaders = met.groupBy("crowd").agg(F.max(F.struct("degree", (-F.col("id")).alias("id"))).alias("leader"))
    follows = met.join(leaders, "crowd").groupBy("id").agg((-F.max("leader")["id"]).alias("other"))
    links = linked(follows.where("id <> other").withColumnRenamed("id", "one")).checkpoint()
    roots = joined(links)
    placed = met.join(roots, "id").select("crowd", "id", "root")
    apart = placed.groupBy("crowd").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    roots = joined(links.union(links_in_crowds(placed.join(apart.select("crowd"), "crowd"), sets, similarity)))
    by_content = contents.select("content", "id").join(roots, "id", "left").select("content", F.coalesce("root", "id").alias("root"))
    keyed = texts.select("id", F.unhex(F.sha2("text", 256)).alias("content"))
    return keyed.join(by_content, "content", "left").select("id", F.coalesce("root", "id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of every class, the one with the smallest id.

    Of rows that repeat an id, which must hold the same text, one stays.  All
    rows without an id stay.
    """
    classes = near_duplicates(docs, id_column=id_column, text_column=text_column).checkpoint()
    gone = classes.where("not id <=> class_id")
    kept = docs.join(gone.select(F.col("id").alias(id_column)), id_column, "left_anti").select(docs.columns)
    again = classes.where("id is not null").groupBy(F.col("id").alias(id_column)).count().where("count > 1").select(id_column).checkpoint()
    if again.isEmpty():
        return kept
    once = kept.join(again, id_column, "left_semi").dropDuplicates([id_column])
    return kept.join(again, id_column, "left_anti").unionByName(once).select(docs.columns)


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = near_duplicates(read_corpus_table(spark, tables, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")
