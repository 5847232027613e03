from pyspark.sql import functions as F

from rollframe.functions.parse import count_or_zero, decimal_double, is_missing_token, split_fields, strict_int
from rollframe.functions.render import shortest_double_text
from rollframe.functions.words import tokenize, words


def one_column(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strict_int_accepts_sign_and_ascii_digits_only(spark):
    cases = {
        "5": 5, "+4": 4, "-0": 0, "-3": -3, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, " 7": None, "7 ": None, "\t7": None, "1.5": None, "": None, "0x1F": None,
        "1,000": None, "12\r": None, "١٢": None, "n/a": None, None: None,
    }
    got = one_column(spark, list(cases)).select("t", strict_int("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == cases


def test_decimal_reading_trims_control_characters(spark):
    cases = {
        "12": 12.0, " 12": 12.0, "12\r": 12.0, "12.5": 12.5, "-1e3": -1000.0, "3000000000": 3e9,
        "n/a": None, "": None, " large,29": None, "1.": None, ".5": None, None: None,
    }
    got = one_column(spark, list(cases)).select("t", decimal_double("t").alias("d")).collect()
    assert {r.t: r.d for r in got} == cases


def test_split_keeps_extra_commas_in_last_field(spark):
    df = one_column(spark, ["a,b,c,d,e,f", "a,b", "", "a,b,c,d,"])
    got = [r.p for r in df.select(split_fields("t", 5).alias("p")).collect()]
    assert got == [["a", "b", "c", "d", "e,f"], ["a", "b"], [""], ["a", "b", "c", "d", ""]]


def test_passenger_counts_default_missing_forms(spark):
    cases = {"null": (0, True), "'null'": (0, True), "": (0, True), "3": (3, False),
             "NULL": (None, False), " 3": (None, False), "-1": (-1, False), "2,late": (None, False)}
    df = one_column(spark, list(cases))
    got = df.select("t", count_or_zero("t").alias("n"), is_missing_token("t").alias("m")).collect()
    assert {r.t: (r.n, r.m) for r in got} == cases


def test_words_are_ascii_runs_of_lowercased_text(spark):
    # Lines made up for the test, covering accents, apostrophes and Cyrillic.
    df = spark.createDataFrame(
        [(1, "Red red, blue"), (2, "...RED!"), (3, ""), (4, "Café_1 don't"), (5, None), (6, "Привет мир ok")],
        "line_id long, line string",
    )
    got = [(r.line_id, r.position, r.word) for r in tokenize(df, "line", ["line_id"]).collect()]
    assert sorted(got) == sorted([
        (1, 0, "red"), (1, 1, "red"), (1, 2, "blue"), (2, 0, "red"),
        (4, 0, "caf"), (4, 1, "_1"), (4, 2, "don"), (4, 3, "t"), (6, 0, "ok"),
    ])
    upper = spark.createDataFrame([("CAFÉ_1 DON'T",)], "t string").select(words("t").alias("w")).first().w
    assert upper == ["caf", "_1", "don", "t"]


def test_shortest_double_text_follows_jvm_layout():
    assert shortest_double_text(27.875) == "27.875"
    assert shortest_double_text(28.0) == "28.0"
    assert shortest_double_text(1e7) == "1.0E7"
    assert shortest_double_text(5.0000000125e9) == "5.0000000125E9"
    assert shortest_double_text(0.001) == "0.001"
    assert shortest_double_text(0.0001) == "1.0E-4"
    assert shortest_double_text(9999999.5) == "9999999.5"
    assert shortest_double_text(1e23) == "1.0E23"
    assert shortest_double_text(-0.0) == "-0.0"
    for v in [1 / 3, 2 / 3, 123.456, 1e-300, 7.1e15, 4.35]:
        assert float(shortest_double_text(v)) == v


def test_printed_average_column_matches_formatter(spark):
    from rollframe.functions.render import double_text

    values = [27.875, 28.0, 1e7, 1e23, 0.0001, None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.s for r in df.select(double_text("d").alias("s")).collect()]
    assert got == ["27.875", "28.0", "1.0E7", "1.0E23", "1.0E-4", None]
    assert df.where(F.col("d").isNull()).count() == 1
