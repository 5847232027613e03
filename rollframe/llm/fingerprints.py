"""Near copies of documents by fingerprints of 64 bits.

A SimHash fingerprint sums up the word shingles of a text, so that texts with
most shingles in common differ in few bits.  Fingerprints within ``radius``
bits are found by covering locality-sensitive hashing: every bit position has
a vector of ``radius + 1`` bits, and a table for each vector ``v`` other than
zero keeps the positions whose vector has an odd product with ``v``.  For any
``radius`` positions some ``v`` is orthogonal to all their vectors, so two
fingerprints that differ in these alone are equal in that table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.operators.components import connected_components
from rollframe.session import checkpoint_root

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Text that is cut into words at a time, and fingerprints that are compared at a time.
PIECE_BYTES = 1 << 20
BLOCK = 4096

_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def word_pieces(text: bytes, overlap: int, piece_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in pieces; each starts with the last ``overlap`` words before it."""
    words, start = [], 0
    while start < len(text):
        end = _BLANK.search(text, start + piece_bytes)
        end = end.start() if end else len(text)
        words = words[max(0, len(words) - overlap) :] + text[start:end].split()
        yield words
        start = end


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """A bit is set where over half of the shingle hashes have it; no words give zero.

    Only A to Z are put in lower case.  A text of fewer words is one shingle.
    """
    ones, total, found = np.zeros(64, np.int64), 0, []
    for found in word_pieces(text.lower(), words - 1):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(found[k:] for k in range(words)))], "<u8"
        )
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED) if found else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every row's whole text, as a signed 64-bit number: ``id``, ``print``."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.array([fingerprint(text.as_py() or b"", words) for text in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "print"])

    slim = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return slim.mapInArrow(summed, "id long, print long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one leaves out any ``radius`` of 64 positions."""
    vectors = [1 + place % ((2 << radius) - 1) for place in range(64)]
    return [
        sum(1 << place for place, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, 2 << radius)
    ]


def forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that connect all within ``radius`` bits, without circles."""
    left, ones, others = np.arange(len(prints)), [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= radius
            found, left = left[near], left[~near]
            reached.extend(found)
            others.append(found)
            ones.append(np.full(len(found), one))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + ones), np.concatenate(none + others)


def links_between(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links that connect all distinct ``prints`` (id, print) within ``radius`` bits: ``one``, ``other``.

    Fingerprints that are equal under a mask meet.  Where more than ``block``
    meet, they are dealt to blocks, and every two blocks meet in a row of their own.
    """

    def signed(mask: int) -> Column:
        return F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    met = prints.select("id", "print", F.posexplode(F.array(*map(signed, covering_masks(radius)))).alias("mask", "key"))
    crowds = met.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    block_of = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pairs_of_blocks = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    )
    placed = (
        met.join(crowds, ["mask", "key"])
        .withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("block", block_of)
        .withColumn("other", F.explode(pairs_of_blocks))
        .groupBy("mask", "key", F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.collect_list("id").alias("ids"), F.collect_list("print").alias("prints"))
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(0).offsets.to_numpy()
            ids = batch.column(0).values.to_numpy()
            prints = batch.column(1).values.to_numpy().view(np.uint64)
            links = [np.zeros((2, 0), np.int64)]
            for first, last in zip(ends, ends[1:]):
                links.append(ids[first:last][np.stack(forest(prints[first:last], radius))])
            yield pa.record_batch([pa.array(side) for side in np.concatenate(links, axis=1)], ["one", "other"])

    return placed.select("ids", "prints").mapInArrow(link, "one long, other long")


def fingerprint_groups(
    docs: DataFrame,
    radius: int = RADIUS,
    words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that its links reach.  Null
    texts and texts without words have the fingerprint zero and are linked like
    any other.  Ids must be whole numbers; a row without an id belongs to the
    group of its fingerprint, and to none if no row of that fingerprint has one.
    Other columns are ignored, whatever their names.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, words, id_column, text_column).checkpoint()
    prints = rows.where("id is not null").groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    roots = connected_components(links_between(prints, radius))
    groups = prints.join(roots, "id", "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return rows.join(groups, "print", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and the groups that they form."""
    return fingerprint_groups(read_corpus_table(spark, tables, "documents"))
