"""Telling the language of documents from character n-grams.

A multinomial logistic regression over TF-IDF weighted n-grams, fitted one
document at a time by follow-the-regularised-leader with elastic-net
penalties, which keeps most weights at zero.  A temperature fitted on
documents set aside makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.llm.corpus import read_corpus_table
from rollframe.llm.quality import fold
from rollframe.llm.text_arrays import mixed, text_chunks

# Documents that the model may be fitted on, dealt evenly over languages.
MAX_FIT_ROWS = 4_000
GRAM_LENGTHS = (1, 2, 3)
FEATURES = 1 << 14
UNKNOWN = "und"


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _letters() -> np.ndarray:
    """Bytes in which everything in ASCII that is no letter is a space."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        table[code] = code if chr(code).isalpha() else 32
    return table


_LETTERS = _letters()


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 texts, different for different ones, and where texts start in them."""
    first = data & 0xC0 != 0x80
    starts = np.flatnonzero(first)
    found = _LETTERS[data[starts]].astype(np.uint64)
    long = np.flatnonzero(data[starts] >= 0xC0)
    for place in range(1, 4):
        at = starts[long] + place
        long = long[at < len(data)]
        long = long[~first[starts[long] + place]]
        found[long] |= data[starts[long] + place].astype(np.uint64) << np.uint64(8 * place)
    return found, np.concatenate([[0], np.cumsum(first)])[offsets]


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and count of the n-grams in a chunk of texts.

    N-grams are runs of characters, hashed to ``FEATURES`` numbers.  Those that
    start with a blank and those across two texts do not count.
    """
    letters, offsets = characters(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys, run = [np.zeros(0, np.int64)], np.zeros(len(letters), np.uint64)
    for length in range(1, max(GRAM_LENGTHS) + 1):
        count = len(letters) - length + 1
        if count <= 0:
            break
        run = run[:count] * _STEP + letters[length - 1 :]
        if length in GRAM_LENGTHS:
            real = (owner[:count] == owner[length - 1 :]) & (letters[:count] != 32)
            feature = (mixed(run[real] + np.uint64(length)) % np.uint64(FEATURES)).astype(np.int64)
            keys.append(owner[:count][real] * FEATURES + feature)
    keys = np.concatenate(keys)
    texts = len(offsets) - 1
    if texts * FEATURES <= 8 * len(keys):
        table = np.bincount(keys, minlength=texts * FEATURES)
        keys = np.flatnonzero(table)
        counts = table[keys]
    else:
        keys, counts = np.unique(keys, return_counts=True)
    return keys // FEATURES, keys % FEATURES, counts


def weighted(counts: np.ndarray, rarity: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Damped term frequency times rarity, scaled to unit length per text."""
    values = np.log1p(counts) * rarity
    norms = np.sqrt(np.bincount(owner, values**2, texts))
    return values / np.maximum(norms, 1e-12)[owner]


class LanguageModel(NamedTuple):
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of probabilities over the languages for each text."""
        owner, feature, counts = gram_counts(data, offsets)
        texts = len(offsets) - 1
        values = weighted(counts, self.rarity[feature], owner, texts)
        sums = [np.bincount(owner, values * column[feature], texts) for column in self.weights.T]
        return _softmax(np.column_stack(sums) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    passes: int = 3,
    rate: float = 0.5,
    lasso: float = 0.02,
    ridge: float = 0.01,
) -> np.ndarray:
    """Fit weights (feature, class) to sparse rows, one row after another.

    Each weight is the closed-form leader for all gradients so far under the
    two penalties; one whose gradients never exceed ``lasso`` stays zero.
    """
    leads, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def leader(lead: np.ndarray, square: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead) * lasso - lead
        return np.where(np.abs(lead) <= lasso, 0, shrunk / ((1 + np.sqrt(square)) / rate + ridge))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for at in order.permutation(len(rows)):
            feature, values = rows[at]
            lead, square = leads[feature], squares[feature]
            weights = leader(lead, square)
            slope = _softmax(values @ weights)
            slope[labels[at]] -= 1
            slopes = values[:, None] * slope
            more = square + slopes**2
            leads[feature] = lead + slopes - (np.sqrt(more) - np.sqrt(square)) / rate * weights
            squares[feature] = more
    return leader(leads, squares)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    steps = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(losses))])


def rarities(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all ``texts``."""

    def seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(FEATURES, np.int64), 0
        for _, data, offsets in text_chunks(batches, "text"):
            totals += np.bincount(gram_counts(data, offsets)[1], minlength=FEATURES)
            rows += len(offsets) - 1
        yield pa.record_batch({"feature": np.arange(-1, FEATURES), "texts": np.concatenate([[rows], totals])})

    counts = texts.select("text").mapInArrow(seen, "feature long, texts long").groupBy("feature").agg(F.sum("texts"))
    table = np.zeros(FEATURES + 1)
    for feature, total in counts.collect():
        table[feature + 1] = total
    return np.log((1 + table[0]) / (1 + table[1:])) + 1


def even_sample(known: DataFrame, counts: dict[str, int], share: int) -> DataFrame:
    """At most ``share`` distinct texts of each language, the first by a hash.

    ``counts`` holds the number of distinct texts by language.
    """
    # A hash below its language's bound takes a little more than the share; the rank is then exact.
    wanted = share + 6 * share**0.5 + 10
    bounds = F.create_map(*[F.lit(x) for lang, count in counts.items() for x in (lang, min(1.0, wanted / count))])
    spread = F.xxhash64("text")
    near = known.where(F.pmod(spread, F.lit(1_000_003)) < bounds[F.col("lang")] * 1_000_003).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(spread, "text"))
    return near.withColumn("rank", rank).where(F.col("rank") <= share).select("text", "lang")


def fit_language(docs: DataFrame, max_rows: int = MAX_FIT_ROWS, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit a model to documents with a language.

    The rarity of n-grams comes from all rows, weights from at most
    ``max_rows`` distinct ones, the same number for every language and the
    first by a hash of the text.  Case is ignored.  Rows without text or language
    are ignored.  With no rows left the model knows only the language ``und``.
    """
    known = docs.select(F.lower(docs[text_column]).alias("text"), docs[lang_column].alias("lang")).dropna()
    texts = known.select("lang", F.xxhash64("text")).distinct()
    counts = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], np.ones(FEATURES), np.zeros((FEATURES, 1)), 1.0)
    rarity = rarities(known)
    share = max(1, max_rows // len(languages))
    sampled = even_sample(known, counts, share)

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            owner, feature, counts = gram_counts(data, offsets)
            values = weighted(counts, rarity[feature], owner, len(offsets) - 1)
            ends = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
            yield pa.record_batch(
                [rows.column(1), pa.ListArray.from_arrays(ends, feature.astype(np.int32)),
                 pa.ListArray.from_arrays(ends, values.astype(np.float32))],
                ["lang", "features", "weights"],
            )

    sample = sampled.mapInArrow(vectors, "lang string, features array<int>, weights array<float>")
    sample = sample.orderBy(F.hash("features"), "lang").limit(share * len(languages)).toArrow()
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()], np.int64)
    features, values = (sample[name].combine_chunks() for name in ("features", "weights"))
    rows = [(features[k].values.to_numpy(), values[k].values.to_numpy().astype(float)) for k in range(len(labels))]
    held = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), bool)
    weights = follow_the_leader([row for row, out in zip(rows, held) if not out], labels[~held], len(languages))
    scores = np.array([value @ weights[feature] for (feature, value), out in zip(rows, held) if out])
    return LanguageModel(languages, rarity, weights, fitted_temperature(scores, labels[held]))


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row.

    A null text and one without any letter are ``und`` with score 0.
    Existing columns of these names are replaced; all others stay.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(shared.value.languages)
        for texts in batches:
            chunks = text_chunks([pa.record_batch([texts], ["text"])], "text")
            chances = np.concatenate([np.zeros((0, len(names))), *[shared.value.chances(data, offsets) for _, data, offsets in chunks]])
            best = chances.argmax(axis=1)
            score = chances[np.arange(len(best)), best]
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    has_letter = F.coalesce(docs[text_column].rlike(r"\p{L}"), F.lit(False))
    guessed = docs.select(row, has_letter.alias("has_letter"), guess(F.lower(docs[text_column])).alias("guess"))
    return guessed.select(
        "row.*",
        F.when(F.col("has_letter"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("lang_score"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language by a model that never saw the held-out fold."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_language(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
