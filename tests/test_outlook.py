"""Forecasts, shifts and typos on small rows made up for each test."""

import datetime
import random

from pyspark.sql import functions as F

from rollframe.plans.dispatch import driver_shifts, trip_demand_forecast
from rollframe.plans.vocabulary import likely_typos, next_word_suggestions, trending_words_by_week
from rollframe.sources.tables import FEED_SCHEMAS
from rollframe.streaming.jobs import driver_in_two_cabs_alerts

START = datetime.datetime(2024, 3, 4, 12)


def write_trips(spark, folder, trips):
    """``trips`` are (hours after the start, cab, driver, pickup)."""
    rows = [
        (i, START + datetime.timedelta(hours=hours), f"{cab},plate,sedan,{driver},yes,{pickup},Sector 1,2")
        for i, (hours, cab, driver, pickup) in enumerate(trips)
    ]
    # Every trip is delivered twice.
    spark.createDataFrame(rows + rows, FEED_SCHEMAS["trip_feed"]).write.parquet(f"{folder}/trip_feed.parquet")
    return folder


def test_forecast_of_an_even_demand_is_that_demand(spark, scratch):
    trips = [(24 * day, "c1", "Ann", "Sector 9") for day in range(40) for _ in range(3)]
    trips.append((24 * 35, "c2", "Bob", "Sector 2"))
    rows = trip_demand_forecast(spark, write_trips(spark, scratch, trips)).collect()
    steady = sorted((r.day, r.trips, r.forecast) for r in rows if r.pickup == "Sector 9")
    first = START.date() + datetime.timedelta(days=28)
    assert steady == [(first + datetime.timedelta(days=i), 3 if i < 12 else None, 3.0) for i in range(13)]
    # A new place is forecast from the day after its first trip.
    new = sorted((r.day, r.trips) for r in rows if r.pickup == "Sector 2")
    assert new == [(first + datetime.timedelta(days=i), 0 if i < 12 else None) for i in range(8, 13)]
    assert all(r.forecast >= 0 for r in rows)


def test_forecasts_depend_on_earlier_days_only(spark, scratch):
    rng = random.Random(3)
    trips = [(rng.randrange(24 * 45), "c1", "Ann", f"Sector {rng.randrange(3)}") for _ in range(400)]
    full = trip_demand_forecast(spark, write_trips(spark, f"{scratch}/full", trips)).collect()
    cut = 24 * 38 - 12
    past = trip_demand_forecast(spark, write_trips(spark, f"{scratch}/past", [t for t in trips if t[0] < cut])).collect()
    later = {(r.day, r.pickup): r.forecast for r in full}
    assert past and all(later[r.day, r.pickup] == r.forecast for r in past)


def test_shifts_run_over_midnight_and_end_after_more_than_eight_hours(spark, scratch):
    trips = [(0, "c1", "Ann", "p"), (8, "c2", "Ann", "p"), (13, "c1", "Ann", "p"), (21.001, "c1", "Ann", "p"), (1, "c1", "", "p")]
    shifts = sorted(driver_shifts(spark, write_trips(spark, scratch, trips)).collect())
    assert [(s.shift_start, s.shift_end - s.shift_start, s.trips, s.passengers, s.cabs) for s in shifts] == [
        (START, datetime.timedelta(hours=13), 3, 6, 2),
        (START + datetime.timedelta(hours=21.001), datetime.timedelta(0), 1, 2, 1),
    ]


def slips(word, rng):
    """One word for each kind of slip."""
    i = rng.randrange(len(word) - 1)
    return [word[:i] + word[i + 1 :], word[:i] + "q" + word[i:], word[:i] + "q" + word[i + 1 :],
            word[:i] + word[i + 1] + word[i] + word[i + 2 :]]


def test_typos_of_words_of_every_length_are_found(spark):
    rng = random.Random(5)
    common = ["".join(rng.choice("abcdefghijklmnop") for _ in range(n)) for n in [5, 8, *range(29, 38), 400]]
    meant = {slip: word for word in common for _ in range(12) for slip in slips(word, rng) if slip not in common}
    # Two slips, a word that is too short, one with a digit and one that is too frequent.
    others = [common[1][1:-1] + "qq", "abc", common[1] + "1"]
    counts = [(w, 900) for w in common] + [(w, 9) for w in meant] + [(w, 1) for w in others] + [(common[1] + "z", 10)]
    found = likely_typos(spark.createDataFrame(counts, "word string, count bigint"))
    assert {r.word: r.likely_word for r in found.collect()} == meant


def test_a_typo_of_several_words_means_the_most_frequent(spark):
    counts = spark.createDataFrame([("hause", 2), ("house", 500), ("pause", 700), ("cause", 700)], "word string, count bigint")
    found = likely_typos(counts.where(F.col("count") > 0)).collect()
    assert [tuple(r) for r in found] == [("hause", 2, "cause", 700)]
