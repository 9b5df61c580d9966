"""Text parsing of the feeds' fields, including malformed values."""

import datetime

from pyspark.sql import functions as F

from paddock.functions import columns as C


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


def test_decimal_text(spark):
    f = C.decimal_text_to_double
    assert one(spark, f, "-33.8") == -33.8
    assert one(spark, f, "1e3") == 1000.0
    for bad in ("\\N", "", "NaN", "12a", " "):
        assert one(spark, f, bad) is None


def test_whole_text(spark):
    f = C.whole_text_to_int
    assert one(spark, f, "-7") == -7
    for bad in ("12.0", "\\N", "", "99999999999"):
        assert one(spark, f, bad) is None


def test_iso_dates_only(spark):
    f = C.iso_date_text_to_date
    assert one(spark, f, "1990-02-28") == datetime.date(1990, 2, 28)
    for bad in ("28/02/1990", "1990-02-30", "\\N", None):
        assert one(spark, f, bad) is None


def test_race_start_is_utc(spark):
    df = spark.createDataFrame([(datetime.date(2021, 3, 28), "15:00:00"),
                                (datetime.date(2021, 3, 28), "\\N"),
                                (datetime.date(2021, 3, 28), "25:00:00")], "d DATE, t STRING")
    got = [r.ts for r in df.select(C.date_time_to_timestamp(F.col("d"), F.col("t"))
                                   .alias("ts")).collect()]
    assert got == [datetime.datetime(2021, 3, 28, 15, 0), None, None]


def test_lap_time_text(spark):
    f = C.lap_time_text_to_ms
    assert one(spark, f, "1:37.228") == 97228
    assert one(spark, f, "12:00.001") == 720001
    for bad in ("", "\\N", "1:60.000", "97.228", "1:37.22"):
        assert one(spark, f, bad) is None


def test_concat_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(" Ann", None), ("Bo", "Li ")], "a STRING, b STRING")
    got = [r.n for r in df.select(C.concat_strings(F.col("a"), F.lit(" "), F.col("b"))
                                  .alias("n")).collect()]
    assert got == [None, "Bo Li "]
