"""Phrases whose words occur together more often than apart.

The corpus becomes a relation of word occurrences, stored in the order of
documents and positions: one row per language and chunk of texts, with the
chunk's distinct words and a number for each occurrence.  Neighbouring
positions lie side by side there, so joining phrases with the word that follows
them is a merge within the row.  Phrases grow by one word at a time: those of
one length are grouped and counted, and only occurrences of frequent ones are
extended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.text_arrays import mixed, span_hashes, spans, text_chunks
from rollframe.session import scratch_path

LEAST_COUNT = 10
MOST_WORDS = 3
PHRASES_PER_LANGUAGE = 2000
# A phrase goes when a longer one has at least this share of its occurrences.
COVERED_PERCENT = 50
SCORE_SCALE = 1_000_000
# Bits of the table that tells which phrases may be frequent.
FILTER_BITS = 27

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
_SEPARATORS = _PIECE_ENDS.copy()
_SEPARATORS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def occurrences(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The words of all texts in order.

    Returns per language and chunk of texts the distinct ``words`` with their
    ``ids`` (equal for equal words of a language) and ``counts``, and ``codes``:
    for each occurrence the place of its word, from 1 on, and 0 between pieces.
    """

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            data = _LOWER[data]
            starts, ends, text = spans(data, offsets, _SEPARATORS)
            hashes = span_hashes(data, starts, ends)
            piece = np.cumsum(_PIECE_ENDS[data])[starts] + text
            langs = rows.column(0).dictionary_encode()
            lang_of = langs.indices.to_numpy()[text]
            salts = [np.uint64(xxhash.xxh64_intdigest(lang.as_py())) for lang in langs.dictionary]
            for code, lang in enumerate(langs.dictionary):
                mine = np.flatnonzero(lang_of == code)
                if not len(mine):
                    continue
                distinct, first, word, counts = np.unique(
                    hashes[mine], return_index=True, return_inverse=True, return_counts=True
                )
                breaks = np.cumsum(np.diff(piece[mine], prepend=-1) != 0)
                codes = np.zeros(len(mine) + breaks[-1], np.int32)
                codes[np.arange(len(mine)) + breaks] = word + 1
                words = [bytes(data[a:b]) for a, b in zip(starts[mine[first]], ends[mine[first]])]
                yield pa.record_batch(
                    [pa.array([lang.as_py()]), pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                     pa.array([mixed(distinct ^ salts[code]).view(np.int64)]), pa.array([counts]), pa.array([codes.tobytes()])],
                    ["lang", "words", "ids", "counts", "codes"],
                )

    slim = docs.select(F.coalesce(docs[lang_column], F.lit("und")).alias("lang"), docs[text_column].alias("text"))
    return slim.mapInArrow(number, "lang string, words array<string>, ids array<long>, counts array<long>, codes binary")


def _joined(one: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase that is extended by a word."""
    return mixed(one * _STEP + word)


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the table that a phrase belongs to, and its bit in it."""
    place = mixed(hashes) >> np.uint64(64 - bits)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def possible_phrases(phrases: DataFrame, length: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A table of 2 ** ``bits`` bits, whatever the number of phrases, with theirs set."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = reduce(_joined, [column.to_numpy().view(np.uint64) for column in batch.columns])
            cell, bit = _cells(hashes, bits)
            yield pa.record_batch([pa.array(cell), pa.array(bit.view(np.int64))], ["cell", "bits"])

    marks = phrases.select(_words(length)).mapInArrow(mark, "cell long, bits long")
    marks = marks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[marks["cell"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return table


def _words(length: int, first: int = 0) -> list[str]:
    return [f"word_{k}" for k in range(first, first + length)]


def extended_phrases(codes: np.ndarray, ids: np.ndarray, length: int, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of ``length`` words whose two shorter phrases are possible, and their counts."""
    bits = int(np.log2(len(possible))) + 6
    word = np.append(np.uint64(0), ids)[codes]
    shorter, whole = word, codes > 0
    for k in range(1, length - 1):
        shorter, whole = _joined(shorter[:-1], word[k:]), whole[:-1] & (codes[k:] > 0)
    cell, bit = _cells(shorter, bits)
    alive = whole & (possible[cell] & bit > 0)
    at = np.flatnonzero(alive[:-1] & alive[1:])
    key = codes[at].astype(np.int64)
    for k in range(1, length):
        # Numbering the phrases anew keeps the keys small at any length.
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * (len(ids) + 1) + codes[at + k]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return np.stack([word[at[first] + k] for k in range(length)]), counts


def frequent_phrases(chunks: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words with at least ``least`` occurrences: their word ids and ``count``."""
    context = chunks.sparkSession.sparkContext
    possible = context.broadcast(possible_phrases(shorter, length - 1))

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, ids in zip(*batch.columns):
                phrases, counts = extended_phrases(
                    np.frombuffer(codes.as_buffer(), np.int32), ids.values.to_numpy().view(np.uint64), length, possible.value
                )
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in [*phrases, counts]], [*_words(length), "count"])

    schema = ", ".join(f"{name} long" for name in [*_words(length), "count"])
    found = chunks.select("codes", "ids").mapInArrow(extend, schema)
    return found.groupBy(_words(length)).agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _counted(phrases: DataFrame, count: str, first: int, length: int) -> DataFrame:
    """Counts of shorter phrases, to be joined where a longer one holds them from its word ``first`` on."""
    renamed = [F.col(a).alias(b) for a, b in zip(_words(length), _words(length, first))]
    return phrases.select(*renamed, F.col("count").alias(count))


def _weakest_cut(cuts: list[Column]) -> Column:
    """The cut with the lowest score, of equal ones the first."""
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame,
    most_words: int = MOST_WORDS,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """All phrases of two to ``most_words`` words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    its two parts, ``n`` (all words of the language) and ``score``, which is
    ``a * a / (l * r)`` in millionths, rounded down.  Of the ways to cut a phrase
    in two, the one with the lowest score counts.  A phrase inside a longer one
    that has at least ``covered_percent`` of its occurrences is left out.

    Only A to Z are put in lower case.  Phrases do not cross punctuation marks
    or line ends.  A null language is ``und``; null texts have no words.  Every
    row counts, repeated ones too; other columns are ignored, whatever their names.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "occurrences")
    occurrences(docs, text_column, lang_column).write.option("compression", "zstd").parquet(path)
    chunks = spark.read.parquet(path)
    entries = chunks.select("lang", F.explode(F.arrays_zip("ids", "words", "counts")).alias("entry"))
    totals = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n"))
    totals = totals.groupBy("lang").agg(F.sum("n").alias("n"))
    words = entries.groupBy("lang", F.col("entry.ids").alias("word_0"), F.col("entry.words").alias("phrase")).agg(
        F.sum("entry.counts").alias("count")
    )
    frequent = {1: words.where(F.col("count") >= least).checkpoint()}
    for length in range(2, most_words + 1):
        frequent[length] = frequent_phrases(chunks, frequent[length - 1], length, least).checkpoint()

    found = []
    last = frequent[1].select("word_0", F.col("phrase").alias("last"))
    named = frequent[1].select("lang", "word_0", "phrase")
    for length in range(2, most_words + 1):
        phrases = frequent[length].join(named, _words(length - 1))
        phrases = phrases.join(last.withColumnRenamed("word_0", f"word_{length - 1}"), f"word_{length - 1}")
        phrases = phrases.withColumn("phrase", F.concat_ws(" ", "phrase", "last")).drop("last")
        named = phrases.select("lang", *_words(length), "phrase")
        cuts = []
        for cut in range(1, length):
            phrases = phrases.join(_counted(frequent[cut], f"l{cut}", 0, cut), _words(cut))
            phrases = phrases.join(_counted(frequent[length - cut], f"r{cut}", cut, length - cut), _words(length - cut, cut))
            score = F.expr(
                f"cast({SCORE_SCALE} * cast(count as decimal(19, 0)) * count div (cast(l{cut} as decimal(19, 0)) * r{cut}) as long)"
            )
            cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
        longer = [
            frequent[more].groupBy([F.col(a).alias(b) for a, b in zip(_words(length, first), _words(length))]).agg(F.max("count").alias("longer"))
            for more in range(length + 1, most_words + 1) for first in range(more - length + 1)
        ]
        if longer:
            longest = reduce(DataFrame.union, longer).groupBy(_words(length)).agg(F.max("longer").alias("longer"))
            phrases = phrases.join(longest, _words(length), "left")
            phrases = phrases.where(F.expr(f"longer is null or 100 * longer < {covered_percent} * count"))
        found.append(phrases.select("lang", "phrase", F.col("count").alias("a"), _weakest_cut(cuts).alias("weakest")))
    return reduce(DataFrame.union, found).join(totals, "lang").select(
        "lang", "phrase", "a", F.col("weakest.l").alias("l"), F.col("weakest.r").alias("r"), "n", F.col("weakest.score").alias("score")
    )


def strongest_collocations(docs: DataFrame, most: int = PHRASES_PER_LANGUAGE, **options) -> DataFrame:
    """The ``most`` highest scores of every language, ranked from 1; ties go to the more frequent phrase, then by its text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return strongest_collocations(read_corpus_table(spark, tables, "documents"))
