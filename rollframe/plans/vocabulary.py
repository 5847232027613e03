"""What people type: the words that follow each other, that trend, and that are probably misspelt.

Words are those of :mod:`rollframe.functions.words`; a redelivered line counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollframe.functions.words import tokenize, words
from rollframe.plans.words import _WORDS_SQL, word_feed, word_count_totals

# A word is a likely typo of one that occurs at least this many times as often.
TYPO_RATIO = 100
# Words up to this length meet by what is left without one letter, longer ones by an end of END_LETTERS.
LONGEST_WITHOUT_LETTER = 33
END_LETTERS = 15


def next_word_suggestions(spark: SparkSession, tables: str, suggestions: int = 3) -> DataFrame:
    """The words that most often come right after each word on the same line, with their share.

    Pairs are counted in every task before they are shuffled, so a common word
    costs one row per follower and task.  Words that nothing follows give no row.
    """
    lines = word_feed(spark, tables).dropDuplicates(["line_id"]).select(words("line").alias("words"))
    lines = lines.where(F.size("words") > 1)
    followed = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next_word"))
    pairs = lines.select(F.inline(followed).alias("word", "next_word"))
    counts = pairs.where("next_word is not null").groupBy("word", "next_word").agg(F.count("*").alias("count"))
    # Every word but the last of a line is followed.
    totals = lines.select(F.explode(F.slice("words", F.lit(1), F.size("words") - 1)).alias("word")).groupBy("word").agg(
        F.count("*").alias("total")
    )
    best = Window.partitionBy("word").orderBy(F.desc("count"), "next_word")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= suggestions)
    return top.join(totals, "word").select(
        "word", "rank", "next_word", "count", (F.col("count").cast("double") / F.col("total")).alias("share")
    )


def trending_words_by_week(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The words of each week whose share of all words rose most over the week before.

    Weeks start on Monday.  A week after one without any word has no rows.
    """
    lines = word_feed(spark, tables).dropDuplicates(["line_id"])
    lines = lines.withColumn("week", F.trunc(F.to_date("received_at"), "week"))
    counts = tokenize(lines, "line", ["week"]).groupBy("week", "word").agg(F.count("*").alias("count"))
    # A count is the present of its own week and the past of the next one.
    none = F.lit(0).cast("bigint")
    present = F.struct("week", "word", "count", none.alias("previous_count"))
    past = F.struct(F.date_add("week", 7).alias("week"), "word", none.alias("count"), F.col("count").alias("previous_count"))
    both = counts.select(F.inline(F.array(present, past))).groupBy("week", "word").agg(
        F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count")
    )
    totals = both.groupBy("week").agg(F.sum("count").alias("total"), F.sum("previous_count").alias("previous_total"))
    rises = (
        both.join(totals.where("total > 0 and previous_total > 0"), "week")
        .withColumn("rise", F.col("count").cast("double") / F.col("total")
                    - F.col("previous_count").cast("double") / F.col("previous_total"))
        .where("rise > 0")
    )
    most = Window.partitionBy("week").orderBy(F.desc("rise"), "word")
    return rises.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= top).select(
        "week", "rank", "word", "count", "previous_count", "rise"
    )


def _meeting_points(word: str) -> Column:
    """Texts of which two words that are one slip apart share at least one.

    They are the word and what is left of it without one of its letters.  For long words they are
    the letters at both ends, one of which a slip leaves as it was.  Words of either length
    around the limit have both kinds.
    """
    c, length = F.col(word), F.length(word)
    without = F.transform(
        F.sequence(F.lit(0), length), lambda i: F.concat(F.substring(c, F.lit(1), i), F.substring(c, i + 2, length))
    )
    ends = F.array(
        F.concat(F.lit("<"), F.left(c, F.lit(END_LETTERS))), F.concat(F.right(c, F.lit(END_LETTERS)), F.lit(">"))
    )
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(
        F.when(length <= LONGEST_WITHOUT_LETTER, without).otherwise(none),
        F.when(length >= LONGEST_WITHOUT_LETTER - 1, ends).otherwise(none),
    ))


def _one_slip(a: str, b: str) -> Column:
    """Whether adding, dropping or replacing one letter, or swapping two neighbours, turns ``a`` into ``b``."""
    letters = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, ".").otherwise(F.concat(x, y))
    )
    swapped = F.array_join(letters, "").rlike(r"\A\.*([a-z])([a-z])\2\1\.*\z")
    return (F.levenshtein(a, b, 1) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b, 2) == 2) & swapped)


def likely_typos(totals: DataFrame) -> DataFrame:
    """Words one slip away from a word at least 100 times as frequent, with the most frequent such word.

    Only words of four or more letters a to z take part.  Words are compared where
    they meet (see :func:`_meeting_points`), never all with all.
    """
    counts = totals.where(F.col("word").rlike(r"\A[a-z]{4,}\z"))
    # There always are points; the outer form keeps Spark from looking for them ahead of the counts.
    rare = counts.select("word", "count", F.explode_outer(_meeting_points("word")).alias("point"))
    common = counts.where(F.col("count") >= TYPO_RATIO).select(
        F.col("word").alias("likely_word"), F.col("count").alias("likely_count")
    )
    common = common.withColumn("point", F.explode_outer(_meeting_points("likely_word")))
    slips = rare.join(common, "point").where(F.col("likely_count") >= F.col("count") * TYPO_RATIO)
    best = F.min(F.struct((-F.col("likely_count")).alias("order"), "likely_word", "likely_count")).alias("best")
    return slips.where(_one_slip("word", "likely_word")).groupBy("word", "count").agg(best).select(
        "word", "count", "best.likely_word", "best.likely_count"
    )


def word_likely_typos(spark: SparkSession, tables: str) -> DataFrame:
    """The likely typos of the text feed (see :func:`likely_typos`)."""
    return likely_typos(word_count_totals(spark, tables))


# Reference SQL (DuckDB): the three most frequent followers of every word.
NEXT_WORD_SUGGESTIONS_SQL = f"""
WITH {_WORDS_SQL},
pairs AS (
  SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY position) AS next_word FROM occ),
counts AS (SELECT word, next_word, count(*) AS count FROM pairs WHERE next_word IS NOT NULL GROUP BY ALL)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word) AS INTEGER) AS rank,
       next_word, count, count / sum(count) OVER (PARTITION BY word) AS share
FROM counts QUALIFY rank <= 3
"""

# Reference SQL (DuckDB): shares of every word in every week, 0 where it is absent.
TRENDING_WORDS_BY_WEEK_SQL = f"""
WITH {_WORDS_SQL},
counts AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week, word, count(*) AS count FROM occ GROUP BY ALL),
totals AS (SELECT week, CAST(sum(count) AS DOUBLE) AS total FROM counts GROUP BY week),
rises AS (
  SELECT now.week, now.word, now.count, coalesce(past.count, 0) AS previous_count,
         now.count / this.total - coalesce(past.count, 0) / before.total AS rise
  FROM counts now JOIN totals this USING (week)
  JOIN totals before ON before.week = now.week - 7
  LEFT JOIN counts past ON past.week = now.week - 7 AND past.word = now.word)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY rise DESC, word) AS INTEGER) AS rank,
       word, count, previous_count, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10
"""

# Reference SQL (DuckDB): every word against every far commoner one.
WORD_LIKELY_TYPOS_SQL = f"""
WITH {_WORDS_SQL},
counts AS (SELECT word, count(*) AS count FROM occ WHERE regexp_full_match(word, '[a-z]{{4,}}') GROUP BY word)
SELECT rare.word, rare.count, common.word AS likely_word, common.count AS likely_count
FROM counts rare JOIN counts common
  ON common.count >= {TYPO_RATIO} * rare.count AND damerau_levenshtein(rare.word, common.word) = 1
QUALIFY row_number() OVER (PARTITION BY rare.word ORDER BY common.count DESC, common.word) = 1
"""
