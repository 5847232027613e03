"""Word analyses over the live text feed and the documents table.

Words are the maximal runs of ASCII letters, digits and underscore of the
lower-cased text (see :mod:`rollframe.functions.words`).  The running word
count emits, for every word occurrence, how often that word has occurred so
far; occurrences are ordered by line arrival ``(received_at, line_id)`` and
then by position in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.words import tokenize
from rollframe.operators.rolling import DEFAULT_ROWS_PER_BUCKET, order_buckets, rolling, running_count
from rollframe.session import require_path
from rollframe.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "line_id", "position"]

# Average characters per word of prose, used only to size work ahead of tokenizing.
CHARS_PER_WORD = 6


def word_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, require_path(tables, "tables folder"), "word_feed")


def tokenize_word_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every word occurrence of every distinct line: line_id, position and word."""
    lines = word_feed(spark, tables).dropDuplicates(["line_id"])
    return tokenize(lines, "line", ["line_id"])


def word_count_running(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """For each word occurrence, the occurrences of that word so far.

    A redelivered line yields the same ``(line_id, position)`` rows as the
    original, so copies are dropped inside the shuffle by word.  The most
    frequent word is split over arrival-order buckets when the feed is large.
    """
    feed = word_feed(spark, tables)
    occurrences = tokenize(feed, "line", ["line_id", "received_at"])
    bucket = order_buckets(feed, "received_at", rows_per_bucket, weight=F.length("line") / CHARS_PER_WORD)
    out = rolling(occurrences, ["word"], ARRIVAL_ORDER, {"count": running_count()},
                  bucket=bucket, distinct_on=["line_id", "position"])
    return out.select("line_id", "position", "word", "count")


def word_count_running_by_channel(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """For each word occurrence, the occurrences of that word so far on the same terminal channel."""
    feed = word_feed(spark, tables)
    occurrences = tokenize(feed, "line", ["line_id", "received_at", "channel"])
    bucket = order_buckets(feed, "received_at", rows_per_bucket, weight=F.length("line") / CHARS_PER_WORD)
    out = rolling(occurrences, ["channel", "word"], ARRIVAL_ORDER, {"count": running_count()},
                  bucket=bucket, distinct_on=["line_id", "position"])
    return out.select("line_id", "position", "channel", "word", "count")


def word_count_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total occurrences of each word: the final value of the running word count.

    Lines are deduplicated first; the count per word is then pre-aggregated
    in every task, so the commonest word costs one partial row per task.
    """
    words = tokenize_word_lines(spark, tables)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words_approx(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts come from a grouped aggregation that spills rather than growing
    memory, and are exact, so they are within any allowed error.  The top
    ``k`` is kept per task and merged, ties broken by the word.
    """
    totals = word_count_totals(spark, tables)
    return totals.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k).select(
        "word", F.col("count").alias("est_count")
    )


def distinct_words_approx(spark: SparkSession, tables: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per terminal channel (HyperLogLog++).

    Each task builds a fixed-size sketch per channel and the sketches merge
    after the shuffle, so memory does not grow with the vocabulary.  A
    redelivered line repeats words already counted, so copies need no
    removal here and the lines are never shuffled.
    """
    words = tokenize(word_feed(spark, tables), "line", ["channel"])
    return words.groupBy("channel").agg(
        F.approx_count_distinct("word", relative_error).cast("double").alias("est_distinct")
    )


def documents_word_count_running(
    spark: SparkSession, tables: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Running word count over the documents' text, ordered by doc_id then position."""
    docs = read_table(spark, require_path(tables, "tables folder"), "documents")
    occurrences = tokenize(docs, "text", ["doc_id"])
    # About one word per CHARS_PER_WORD characters sizes the buckets without tokenizing twice.
    bucket = order_buckets(docs, "doc_id", rows_per_bucket, weight=F.length("text") / CHARS_PER_WORD)
    out = rolling(occurrences, ["word"], ["doc_id", "position"], {"count": running_count()}, bucket=bucket)
    return out.select("doc_id", "position", "word", "count")


_WORDS_SQL = """
word_raw AS (SELECT DISTINCT * FROM word_feed),
occ AS (
  SELECT line_id, received_at, channel, w.position - 1 AS position, w.word
  FROM word_raw,
       LATERAL (SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word,
                       generate_subscripts(regexp_extract_all(lower(line), '[a-z0-9_]+'), 1) AS position) w
  WHERE line IS NOT NULL)
"""

# Reference SQL (DuckDB): every word occurrence with its position.
TOKENIZE_WORD_LINES_SQL = f"""
WITH {_WORDS_SQL}
SELECT line_id, CAST(position AS INTEGER) AS position, word FROM occ
"""

# Reference SQL (DuckDB): running word count in arrival order.
WORD_COUNT_RUNNING_SQL = f"""
WITH {_WORDS_SQL}
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY received_at, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM occ
"""

# Reference SQL (DuckDB): total occurrences per word.
WORD_COUNT_TOTALS_SQL = f"""
WITH {_WORDS_SQL}
SELECT word, count(*) AS count FROM occ GROUP BY word
"""

# Reference SQL (DuckDB): running word count over the documents.
DOCUMENTS_WORD_COUNT_RUNNING_SQL = """
WITH occ AS (
  SELECT doc_id, w.position - 1 AS position, w.word
  FROM documents,
       LATERAL (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word,
                       generate_subscripts(regexp_extract_all(lower(text), '[a-z0-9_]+'), 1) AS position) w
  WHERE text IS NOT NULL)
SELECT doc_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM occ
"""

# Reference SQL (DuckDB): running word count per channel in arrival order.
WORD_COUNT_RUNNING_BY_CHANNEL_SQL = f"""
WITH {_WORDS_SQL}
SELECT line_id, CAST(position AS INTEGER) AS position, channel, word,
       count(*) OVER (PARTITION BY channel, word ORDER BY received_at, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM occ
"""
