"""Operators on small made-up rows, and the distributed operators against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pressmetrics.operators.ranking import attach_position, top_k_per_group


def test_positions_equal_a_single_window_for_many_rows(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(5000))).alias("score"),
        F.format_string("k%05d", "id").alias("key"))
    place = F.struct(F.col("score").isNull(), -F.col("score"), "key")
    window = Window.orderBy(F.col("score").desc_nulls_last(), "key")
    expected = {r["key"]: r["n"] for r in rows.withColumn("n", F.row_number().over(window)).collect()}
    chosen = rows.filter("key like '%777'")
    got = {r["key"]: r["n"] for r in attach_position(chosen, rows, place, "n").collect()}
    assert len(got) == 40 and all(expected[k] == n for k, n in got.items())


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(9)
    rows = [("hot" if i % 3 else f"g{i % 11}", f"e{i}", rng.randint(0, 50)) for i in range(3000)]
    rows += [("hot", "e-null", None)]
    df = spark.createDataFrame(rows, "grp string, ed string, v long")
    order = [F.col("v").desc_nulls_last(), F.col("ed").asc()]
    got = top_k_per_group(df, ["grp"], order, 4, salt_col="ed", buckets=8)
    w = Window.partitionBy("grp").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 4")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
