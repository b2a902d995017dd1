"""Merges are idempotent and order-free; validation matches SQL; streams survive restarts."""

import datetime as dt
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F
from pressmetrics.sources.versioned import latest_version_number, read_latest, write_version
from pressmetrics.streaming.sinks import add_sums, append_new_rows, read_result, stored_alike


def _latest_by_window(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.distinct().withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _land(folder, table_path, start, stop, chunks):
    data = pq.read_table(table_path).sort_by("reported_at")
    step = math.ceil(data.num_rows / chunks)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _files(folder):
    return {f"{at}/{name}" for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_one_very_late_row_reads_two_load_days(spark, scratch):
    # Made-up rows, one for each day of three years, and a batch of the last day and one old row.
    days = spark.range(1100).select(F.timestamp_seconds(F.col("id") * 86_400 + 1_550_000_000).alias("reported_at"), F.lit(2021).alias("year"))
    append_new_rows(days, f"{scratch}/t", ["year"])
    batch = days.orderBy(F.desc("reported_at")).limit(1).union(days.orderBy("reported_at").limit(1))
    alike = stored_alike(batch, f"{scratch}/t", ["year"])
    assert alike.count() == 2
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    scan = next(line for line in alike._jdf.queryExecution().toString().splitlines()[::-1] if "PushedFilters" in line)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = scan.split("PushedFilters")[1]
    assert pushed.count("GreaterThanOrEqual(reported_at") == 2 and "Or(" in pushed


def test_unfinished_version_is_not_read(spark, scratch):
    path = f"{scratch}/table"
    write_version(spark.range(5), path, 1)
    # A write that was broken off, made up for the test: data without the mark of success.
    write_version(spark.range(2), path, 2)
    os.remove(f"{path}/version=2/_SUCCESS")
    assert latest_version_number(spark, path) == 1
    assert read_latest(spark, path, ["id"]).count() == 5
    assert latest_version_number(spark, f"{scratch}/none") is None


def test_rows_that_arrive_late_or_twice_are_stored_once(spark, scratch):
    # Made-up rows: the second batch is ten days older than the first and repeats one of its rows.
    def rows(*days):
        return spark.createDataFrame([(d, 2021) for d in days], "day int, year int").withColumn(
            "reported_at", F.timestamp_seconds(F.col("day") * 86_400))
    path = f"{scratch}/feed"
    for batch in (rows(20, 21, 21), rows(10, 21), rows(10, 21), rows(30)):
        append_new_rows(batch, path, ["year"])
    assert sorted(r["day"] for r in spark.read.parquet(path).collect()) == [10, 20, 21, 30]


def test_only_stored_rows_get_the_columns_that_follow_from_others(spark, scratch):
    # Made-up labels; each batch repeats one that is stored already or comes twice.
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def year(label):
        seen.add(1)
        return int(label[:4])

    def rows(*labels):
        return spark.createDataFrame([(label,) for label in labels], "label string").withColumn("reported_at", F.timestamp_seconds(F.lit(0)))

    append_new_rows(rows("2021-Q1", "2021-Q1", "2022-Q1"), f"{scratch}/t", ["year"], lambda batch: batch.withColumn("year", year("label")))
    assert seen.value == 2
    append_new_rows(rows("2021-Q1", "2021-Q2"), f"{scratch}/t", ["year"], lambda batch: batch.withColumn("year", year("label")))
    stored = spark.read.parquet(f"{scratch}/t").select("label", "year").collect()
    assert sorted(map(tuple, stored)) == [("2021-Q1", 2021), ("2021-Q2", 2021), ("2022-Q1", 2022)]


def test_sums_of_a_replayed_batch_count_once(spark, scratch):
    # Made-up sums; the second batch is written twice, as after a stop before its end was noted.
    def sums(*rows):
        return spark.createDataFrame(rows, "day int, rows long, amount long")
    for epoch, batch in ((0, sums((1, 2, None), (None, 1, 5))), (1, sums((1, 3, 4), (2, 1, 1))), (1, sums((1, 3, 4), (2, 1, 1)))):
        add_sums(batch, epoch, f"{scratch}/t", ["day"])
    assert sorted(map(tuple, read_result(spark, f"{scratch}/t").collect()), key=str) == [(1, 5, 4), (2, 1, 1), (None, 1, 5)]


def _before_first_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
