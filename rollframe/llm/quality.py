"""Scoring documents with gradient-boosted trees over text statistics.

Statistics of whole texts are computed inside Spark tasks.  The trees are
grown from histograms on a bounded sample of labelled documents and kept as
flat arrays, so scoring a chunk of documents is a few array look-ups per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.text_arrays import mixed, span_hashes, spans, sums_by_text, text_chunks

# Labelled documents that the trees may be fitted on.
MAX_FIT_ROWS = 20_000
THRESHOLD = 0.3

_LINE_ENDS = np.zeros(256, bool)
_LINE_ENDS[10] = True


def _mask(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_KINDS = {
    "upper": _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _mask("abcdefghijklmnopqrstuvwxyz"),
    "digit": _mask("0123456789"),
    "stop": _mask(".,;:?'\"-"),
    "mark": _mask("!#$%&()*+/<=>@[\\]^_`{|}~"),
    "blank": _mask(" \t\n\r"),
    "line": _LINE_ENDS,
    "beyond_ascii": np.arange(256) >= 128,
}


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, and how often its commonest one occurs."""
    _, first, often = np.unique(
        hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True
    )
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner[first], often)
    return np.bincount(owner[first], minlength=texts), most


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; shares of an empty text are zero."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    some = np.maximum(size, 1)
    columns = [np.log1p(size)] + [sums_by_text(kind[data], offsets) / some for kind in _KINDS.values()]
    starts, ends, owner = spans(data, offsets)
    words = np.bincount(owner, minlength=texts)
    many = np.maximum(words, 1)
    hashes = span_hashes(data, starts, ends)
    distinct, most = _distinct(hashes, owner, texts)
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    joined = owner[1:] == owner[:-1]
    pairs = mixed(hashes[:-1] + np.uint64(3) * hashes[1:])[joined]
    distinct_pairs, most_pairs = _distinct(pairs, owner[1:][joined], texts)
    columns += [
        np.log1p(words),
        np.bincount(owner, ends - starts, texts) / many,
        distinct / many,
        distinct / np.sqrt(many),
        most / many,
        np.bincount(owner[1:][again], minlength=texts) / many,
        distinct_pairs / many,
        most_pairs / many,
        np.bincount(owner, _KINDS["mark"][data[ends - 1]] if len(ends) else None, texts) / many,
    ]
    starts, ends, owner = spans(data, offsets, _LINE_ENDS)
    lines = np.bincount(owner, minlength=texts)
    distinct, most = _distinct(span_hashes(data, starts, ends), owner, texts)
    columns += [np.log1p(lines), distinct / np.maximum(lines, 1), most / np.maximum(lines, 1), size / np.maximum(lines, 1)]
    return np.column_stack(columns).astype(np.float32)


class Trees(NamedTuple):
    """Boosted trees of one depth, each level by level in flat arrays.

    Node ``n`` of a tree has the children ``2n + 1`` and ``2n + 2``.
    """

    base: float
    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.columns.shape[1]
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node[0] < inner:
                node = 2 * node + 1 + (rows[at, columns[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.1,
    bins: int = 64,
    ridge: float = 1.0,
    least_weight: float = 2.0,
) -> Trees:
    """Fit boosted trees to 0/1 labels by the logistic loss.

    Each level sums gradients into one histogram per node, column and bin,
    and splits every node where the loss falls most.
    """
    width = rows.shape[1]
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.column_stack([np.searchsorted(cuts[:, c], rows[:, c], "left") for c in range(width)])
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner, total = 2**depth - 1, np.full(len(rows), base)
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            sums = [
                np.bincount(place.ravel(), np.repeat(of, width), nodes * width * bins).reshape(nodes, width, bins)
                for of in (slope, bend)
            ]
            left_slope, left_bend = (np.cumsum(of, axis=2)[:, :, :-1] for of in sums)
            all_slope, all_bend = (of.sum(axis=2, keepdims=True) for of in sums)
            gain = (
                left_slope**2 / (left_bend + ridge)
                + (all_slope - left_slope) ** 2 / (all_bend - left_bend + ridge)
                - all_slope**2 / (all_bend + ridge)
            )
            gain[(left_bend < least_weight) | (all_bend - left_bend < least_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            column, cut = np.divmod(best, bins - 1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            out.columns[tree, first : first + nodes] = column
            out.limits[tree, first : first + nodes] = np.where(useful, cuts[cut, column], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.columns[tree, node]] > out.limits[tree, node])
        leaf = node - inner
        out.leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += out.leaves[tree][leaf]
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> DataFrame:
    """Statistics and label of every document of ``docs`` that ``labels`` names."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            stats = text_statistics(data, offsets)
            ends = np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32)
            yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(ends, stats.ravel())], ["label", "stats"])

    rows = docs.select("doc_id", F.col(text_column).alias("text")).join(F.broadcast(labels), "doc_id")
    return rows.select("label", "text").mapInArrow(measure, "label int, stats array<float>")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS, text_column: str = "text") -> Trees:
    """Fit trees to the documents that ``labels`` (doc_id, quality 0/1) covers.

    At most ``max_rows`` labels are used, the first by a hash of the id; rows
    with another label or none are ignored.  Without any labelled document
    every score is 0.5.
    """
    sample = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    rows = labelled_statistics(docs, sample, text_column).toArrow()
    if not rows.num_rows:
        return fit_trees(np.zeros((1, 1), np.float32), np.array([0.5]), trees=0)
    stats = rows["stats"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    return fit_trees(stats, rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees, text_column: str = "text") -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row.

    Null and empty texts are scored by their statistics, which are all zero.
    An existing column of that name is replaced; all others stay.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = text_chunks([pa.record_batch([texts], ["text"])], "text")
            parts = [shared.value.scores(text_statistics(data, offsets)) for _, data, offsets in chunks]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("quality_score", score(docs[text_column]))


def fold(id_column: Column, folds: int) -> Column:
    """A fixed fold of an id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(id_column.cast("string")) % folds


def fitted_on_labels(spark: SparkSession, docs: DataFrame, tables: str) -> Trees:
    """Trees fitted on the labelled documents outside the held-out fold."""
    labels = read_corpus_table(spark, tables, "labels")
    return fit_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by trees that never saw the held-out fold."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    return score_quality(docs, fitted_on_labels(spark, docs, tables)).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
