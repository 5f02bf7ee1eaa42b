import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank


def _data(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.05 else rng.randint(0, 40) / 2
        rows.append((i, group, value, rng.randint(0, 3)))
    return spark.createDataFrame(rows, "id INT, g STRING, v DOUBLE, w INT")


def test_bucketed_global_rank_equals_window(spark):
    df = _data(spark)
    expected = df.withColumn("r", F.rank().over(Window.orderBy(F.desc_nulls_last("v"), F.desc("w"))))
    got = rank(df, [("v", True), ("w", True)], "r", buckets=8)
    assert _bag(got) == _bag(expected)


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.select("id", "g", "v", "w", "r").collect())


def test_bucketed_group_rank_equals_window(spark):
    df = _data(spark)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_last("v"))
    expected = df.withColumn("r", F.rank().over(w))
    got = rank(df, [("v", False)], "r", partition=["g"], buckets=5)
    assert _bag(got) == _bag(expected)
