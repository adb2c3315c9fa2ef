"""Parsing of uploaded text fields: trimming, numbers and dates, with odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from gaugeworks.functions.text import clean_field, is_bad_number, parse_ymd_date, to_number


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_clean_field(spark):
    got = [r[0] for r in _one_col(spark, ["  85.1 ", "", "   ", "NA", " NA ", "na", None, "\t7\t"])
           .select(clean_field("s")).collect()]
    assert got == ["85.1", None, None, None, None, "na", None, "7"]


def test_to_number(spark):
    values = ["85", "-1.5", "+2.", ".5", "1e2", "1E-1", "85%", "1,5", "0x1A", "n/a", "NaN", "see notes", "x", None]
    got = [r[0] for r in _one_col(spark, values).select(to_number("s")).collect()]
    assert got == [85.0, -1.5, 2.0, 0.5, 100.0, 0.1, None, None, None, None, None, None, None, None]


def test_bad_number_flags_only_present_text(spark):
    got = [r[0] for r in _one_col(spark, ["85", "x", None, "1e2", "NaN"]).select(is_bad_number("s")).collect()]
    assert got == [False, True, False, False, True]


def test_parse_ymd_date(spark):
    values = ["2024-03-07", "2024-3-7", "2024-03-07 10:15", "07/03/2024", "bad", "TBD", "2024-13-40",
              "2023-02-29", "2024-02-29", None, "12024-01-01"]
    got = [r[0] for r in _one_col(spark, values).select(parse_ymd_date("s")).collect()]
    d = dt.date
    assert got == [d(2024, 3, 7), d(2024, 3, 7), d(2024, 3, 7), None, None, None, None, None,
                   d(2024, 2, 29), None, None]


def test_month_floor_is_a_date(spark):
    from gaugeworks.functions.compliance import month_floor
    df = spark.createDataFrame([(dt.date(2024, 5, 17),), (None,)], "d date").select(month_floor("d").alias("m"))
    assert dict(df.dtypes)["m"] == "date"
    assert [r.m for r in df.collect()] == [dt.date(2024, 5, 1), None]


def test_guarded_rate_and_composite(spark):
    from gaugeworks.functions.compliance import composite_score, guarded_rate
    df = spark.createDataFrame([(9.0, 10.0, 80.0, 90.0, 70.0), (3.0, 0.0, None, 60.0, 60.0),
                                (12.0, 10.0, 60.0, 70.0, 50.0), (None, 5.0, 1.0, 1.0, 1.0), (1.0, -2.0, 1.0, 2.0, 3.0)],
                               "a double, b double, x double, y double, z double")
    got = df.select(guarded_rate("a", "b").alias("r"), composite_score("x", "y", "z").alias("c")).collect()
    assert [r.r for r in got] == [90.0, None, 120.0, None, None]
    assert [r.c for r in got][:3] == [80.0, None, 60.0]
    assert F is not None
