"""Filtering web captures by address lists as they stood when each was fetched.

List entries are dated: an address is put on a list one day and taken off
another.  They become intervals in which the address is listed, and an as-of
join finds for every capture the entries in force at its fetch time.  The join
runs on the address and a period of time together, so the captures of one busy
host spread over as many keys as there are periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 7 * 24 * 3600
FOREVER = "9999-12-31"

_HOST = r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)"


def _period(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time.cast("timestamp")) / PERIOD_SECONDS)


def addresses(url: Column) -> Column:
    """Every address under which a list can name ``url``.

    These are its host, the domains above it down to two labels, and the host
    followed by each leading part of the path, such as ``a.b.org/x/y``.
    """
    host = F.rtrim(F.regexp_extract(F.lower(url), _HOST, 1), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."),
    )
    steps = F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda step: step != "")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda last: last > 0),
        lambda last: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, last), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals in which an address is listed.

    ``entries`` has ``list_name``, ``address``, ``listed`` (false takes the
    address off) and ``effective_at``.  An entry holds until the next one for
    the same list and address; of entries with the same time, one that lists
    wins.  Entries with a null in any of these columns have no effect.  Hosts
    are compared in lower case and without a final slash.
    """
    address = F.rtrim(F.col("address"), F.lit("/"))
    host = F.substring_index(address, "/", 1)
    dated = (
        entries.select("list_name", F.concat(F.lower(host), F.substring(address, F.length(host) + 1, F.length(address))).alias("address"),
                       "listed", F.col("effective_at").cast("timestamp").alias("since"))
        .dropna()
        .groupBy("list_name", "address", "since")
        .agg(F.max("listed").alias("listed"))
    )
    following = F.lead("since").over(Window.partitionBy("list_name", "address").orderBy("since"))
    return (
        dated.withColumn("until", F.coalesce(following, F.lit(FOREVER).cast("timestamp")))
        .where("listed")
        .drop("listed")
    )


def check_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Add ``lists``, the names of the lists that held each capture's address.

    The array is sorted, and empty for a capture that no list held when it was
    fetched.  A null time and a null or relative URL are on no list.  All rows
    and columns stay; an existing column ``lists`` is replaced.
    """
    captures = captures.drop("lists")
    slim = captures.select(captures[url_column].alias("url"), captures[time_column].alias("at")).dropna()
    times = slim.agg(_period(F.min("at")).alias("first"), _period(F.max("at")).alias("last"))
    spread = (
        listed_intervals(entries)
        .crossJoin(F.broadcast(times))
        .withColumn("from", F.greatest(_period(F.col("since")), "first"))
        .withColumn("to", F.least(_period(F.col("until")), "last"))
        .where(F.col("from") <= F.col("to"))
        .select("list_name", "address", "since", "until", F.explode(F.sequence("from", "to")).alias("period"))
    )
    named = slim.select("url", "at", _period(F.col("at")).alias("period"), F.explode(addresses(F.col("url"))).alias("address"))
    found = (
        named.join(spread, ["address", "period"])
        .where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")))
        .groupBy("url", "at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    same = (captures[url_column] == found["url"]) & (captures[time_column] == found["at"])
    return captures.join(found, same, "left").select(
        *[captures[c] for c in captures.columns], F.coalesce(found["lists"], F.array().cast("array<string>")).alias("lists")
    )


def allowed_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Keep the captures that no list held when they were fetched."""
    return check_captures(captures, entries, url_column, time_column).where(F.size("lists") == 0).drop("lists")
