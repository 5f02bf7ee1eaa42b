import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitwall.functions import expressions as X


def test_race_timestamp_tolerates_bad_times(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "\\N"), (dt.date(2020, 7, 5), ""),
         (dt.date(2020, 7, 5), None), (dt.date(2020, 7, 5), "25:00:00")],
        "d DATE, t STRING",
    )
    got = [r[0] for r in df.select(X.race_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2020, 7, 5, 13, 10), None, None, None, None]


def test_full_name_keeps_padding_and_nulls(spark):
    df = spark.createDataFrame([("  Ana", "Lee"), ("Bo", None)], "f STRING, s STRING")
    assert [r[0] for r in df.select(X.full_name("f", "s")).collect()] == ["  Ana Lee", None]


def test_name_token_missing_piece_is_null(spark):
    df = spark.createDataFrame([("Ana Maria Lee",), ("Solo",), (" Lead",), (None,)], "n STRING")
    got = df.select(X.name_token("n", 0), X.name_token("n", 1)).collect()
    assert [tuple(r) for r in got] == [("Ana", "Maria"), ("Solo", None), ("", "Lead"), (None, None)]


def test_rounded_mean_is_exact_half_up(spark):
    df = spark.createDataFrame([(4007, 2000), (20035, 10000), (7, 3), (10, 0)], "t BIGINT, n BIGINT")
    got = [r[0] for r in df.select(X.rounded_mean("t", "n")).collect()]
    assert got == [Decimal("2.004"), Decimal("2.004"), Decimal("2.333"), None]


def test_era_score(spark):
    df = spark.createDataFrame([(1,), (10,)], "p INT")
    assert [r[0] for r in df.select(X.era_score("p")).collect()] == [10, 1]
    assert [r[0] for r in df.select(X.era_score(F.col("p"), 21)).collect()] == [20, 11]
