"""People and places: parsing ``id,value`` line files and joining them by id.

A person or place line is valid when it contains a comma and the text before
the first comma is an optional sign and ASCII digits within INT range; the
rest of the line, exactly as written (commas, blanks and case kept), is the
name or location.  A redelivered line counts once.  Joins pair lines with
equal ids, every pair for repeated ids; a missing side is filled with the
four-letter text ``NULL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.functions.parse import field, split_fields, strict_int
from rollframe.operators.joins import join_filled
from rollframe.session import require_path
from rollframe.sources.tables import read_table

FILL = "NULL"


def _id_value_lines(spark: SparkSession, tables: str, table: str) -> DataFrame:
    lines = read_table(spark, require_path(tables, "tables folder"), table).dropDuplicates(["line_id"])
    parts = split_fields("line", 2)
    return lines.select(
        "line_id",
        F.when(F.size(parts) == 2, strict_int(field(parts, 0))).alias("id"),
        F.when(F.size(parts) == 2, field(parts, 1)).alias("value"),
    )


def parse_person_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid person lines: line_id, id and name (empty names stay empty)."""
    rows = _id_value_lines(spark, tables, "person_lines").where(F.col("id").isNotNull())
    return rows.select("line_id", "id", F.col("value").alias("name"))


def parse_place_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid place lines: line_id, id and location (the text NULL stays text)."""
    rows = _id_value_lines(spark, tables, "place_lines").where(F.col("id").isNotNull())
    return rows.select("line_id", "id", F.col("value").alias("location"))


def _sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    people = parse_person_lines(spark, tables).withColumnRenamed("line_id", "person_line_id")
    places = parse_place_lines(spark, tables).withColumnRenamed("line_id", "place_line_id")
    return people, places


_COLUMNS = ["person_line_id", "place_line_id", "id", "name", "location"]


def person_location_join(
    spark: SparkSession, tables: str, how: str = "inner", strategy: str | None = None
) -> DataFrame:
    """People joined to places by id with ``how``, missing names or locations filled."""
    people, places = _sides(spark, tables)
    joined = join_filled(
        people, places, ["id"], how,
        fill_first={"name": FILL}, fill_second={"location": FILL}, strategy=strategy,
    )
    return joined.select(*_COLUMNS)


def person_location_inner_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid person line paired with every valid place line of the same id."""
    return person_location_join(spark, tables, "inner")


def person_location_left_join(spark: SparkSession, tables: str, strategy: str | None = None) -> DataFrame:
    """Every person with each place of its id, or the location ``NULL`` when it has none."""
    return person_location_join(spark, tables, "left", strategy)


def person_location_right_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every place with each person of its id, or the name ``NULL`` when no person has it."""
    return person_location_join(spark, tables, "right")


def person_location_full_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every person and every place, paired by id where possible, ``NULL`` filling either side."""
    return person_location_join(spark, tables, "full")


def person_location_join_hinted(
    spark: SparkSession, tables: str, strategy: str = "optimizer_chooses"
) -> DataFrame:
    """The inner join under a caller-chosen strategy; every strategy gives the same rows."""
    return person_location_join(spark, tables, "inner", strategy)


def person_location_join_printed(spark: SparkSession, tables: str) -> DataFrame:
    """The left join rendered as printed tuples ``(id,name,location)``."""
    joined = person_location_left_join(spark, tables)
    printed = F.concat(
        F.lit("("), F.col("id").cast("string"), F.lit(","), F.col("name"), F.lit(","), F.col("location"), F.lit(")")
    )
    return joined.select(printed.alias("printed"))


def write_joined(joined: DataFrame, path: str) -> None:
    """Write joined rows as a Parquet table; refuses an existing path."""
    joined.write.mode("errorifexists").parquet(require_path(path, "output path"))


def write_printed(printed: DataFrame, path: str) -> None:
    """Write printed lines as a text folder; refuses an existing path."""
    printed.write.mode("errorifexists").text(require_path(path, "output path"))


_LINES_SQL = """
people AS (
  SELECT line_id AS person_line_id, TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS id,
         substr(line, strpos(line, ',') + 1) AS name
  FROM (SELECT DISTINCT * FROM person_lines)
  WHERE strpos(line, ',') > 0 AND regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL),
places AS (
  SELECT line_id AS place_line_id, TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS id,
         substr(line, strpos(line, ',') + 1) AS location
  FROM (SELECT DISTINCT * FROM place_lines)
  WHERE strpos(line, ',') > 0 AND regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(line, ',', 1) AS INTEGER) IS NOT NULL)
"""

# Reference SQL (DuckDB): valid person lines.
PARSE_PERSON_LINES_SQL = f"WITH {_LINES_SQL} SELECT person_line_id AS line_id, id, name FROM people"

# Reference SQL (DuckDB): valid place lines.
PARSE_PLACE_LINES_SQL = f"WITH {_LINES_SQL} SELECT place_line_id AS line_id, id, location FROM places"

# Reference SQL (DuckDB): people paired with places of the same id.
PERSON_LOCATION_INNER_JOIN_SQL = f"""
WITH {_LINES_SQL}
SELECT person_line_id, place_line_id, p.id, name, location FROM people p JOIN places l ON p.id = l.id
"""

PERSON_LOCATION_JOIN_HINTED_SQL = PERSON_LOCATION_INNER_JOIN_SQL

# Reference SQL (DuckDB): every person, with NULL text when no place has the id.
PERSON_LOCATION_LEFT_JOIN_SQL = f"""
WITH {_LINES_SQL}
SELECT person_line_id, place_line_id, p.id, name,
       CASE WHEN place_line_id IS NULL THEN 'NULL' ELSE location END AS location
FROM people p LEFT JOIN places l ON p.id = l.id
"""

# Reference SQL (DuckDB): every place, with NULL text when no person has the id.
PERSON_LOCATION_RIGHT_JOIN_SQL = f"""
WITH {_LINES_SQL}
SELECT person_line_id, place_line_id, l.id,
       CASE WHEN person_line_id IS NULL THEN 'NULL' ELSE name END AS name, location
FROM people p RIGHT JOIN places l ON p.id = l.id
"""

# Reference SQL (DuckDB): both sides kept, NULL text for the missing one.
PERSON_LOCATION_FULL_JOIN_SQL = f"""
WITH {_LINES_SQL}
SELECT person_line_id, place_line_id, coalesce(p.id, l.id) AS id,
       CASE WHEN person_line_id IS NULL THEN 'NULL' ELSE name END AS name,
       CASE WHEN place_line_id IS NULL THEN 'NULL' ELSE location END AS location
FROM people p FULL JOIN places l ON p.id = l.id
"""

# Reference SQL (DuckDB): the left join printed as tuples.
PERSON_LOCATION_JOIN_PRINTED_SQL = f"""
WITH {_LINES_SQL}
SELECT '(' || p.id || ',' || name || ',' ||
       CASE WHEN place_line_id IS NULL THEN 'NULL' ELSE location END || ')' AS printed
FROM people p LEFT JOIN places l ON p.id = l.id
"""


def id_value_lines(lines: DataFrame, value: str) -> DataFrame:
    """Parse a table of ``(line_id, line)`` into valid ``(line_id, id, <value>)`` rows."""
    parts = split_fields("line", 2)
    parsed = lines.select(
        "line_id",
        F.when(F.size(parts) == 2, strict_int(field(parts, 0))).alias("id"),
        F.when(F.size(parts) == 2, field(parts, 1)).alias(value),
    )
    return parsed.where(F.col("id").isNotNull())


def person_location_join_from_text(
    spark: SparkSession, person_path: str, place_path: str, how: str = "inner", strategy: str | None = None
) -> DataFrame:
    """The person/place join read straight from two text files of ``id,value`` lines.

    A line's position in its file (0-based) serves as its line id.
    """
    from rollframe.sources.text import read_lines

    people = id_value_lines(
        read_lines(spark, require_path(person_path, "person file")).withColumnRenamed("position", "line_id"), "name"
    ).withColumnRenamed("line_id", "person_line_id")
    places = id_value_lines(
        read_lines(spark, require_path(place_path, "place file")).withColumnRenamed("position", "line_id"), "location"
    ).withColumnRenamed("line_id", "place_line_id")
    joined = join_filled(people, places, ["id"], how, fill_first={"name": FILL},
                         fill_second={"location": FILL}, strategy=strategy)
    return joined.select(*_COLUMNS)
