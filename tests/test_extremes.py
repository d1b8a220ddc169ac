"""Valid lines with extreme numbers, flat totals and feeds stored as folders."""

from __future__ import annotations

import math
import time

from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_token
from tallyframe.operators import births, readings, sketches
from tallyframe.streaming import jobs

NAMES = "id int, name string, year int, gender string, state string, births int"


def test_flat_totals_keep_the_names_above_them(spark):
    many = spark.range(3000).select(F.concat(F.lit("n"), "id").alias("name"), F.lit(100).alias("births"))
    few = spark.range(50).select(F.concat(F.lit("top"), F.col("id") % 5).alias("name"), F.lit(20).alias("births"))
    got = sketches.approx_top_names(many.union(few).withColumn("gender", F.lit("F")), k=5).collect()
    assert [(row["name"], row["births_estimate"]) for row in got] == [(f"top{n}", 200.0) for n in range(5)]


def test_percent_is_rounded_from_the_exact_fraction(spark):
    rows = spark.createDataFrame([(1000, 6666667), (1, 800), (-1, 800), (1, 0)], "part long, whole long")
    got = rows.select(births.exact_percent(F.col("part"), F.col("whole")).alias("p")).collect()
    assert [row["p"] for row in got] == [0.01, 0.13, -0.13, None]


def test_sequence_numbers_of_any_64_bit_value(spark):
    low, high = -2**63, 2**63 - 1
    rows = spark.createDataFrame([(1, 5, n, 2.0) for n in (low, low + 1, high)],
                                 "station_id long, time_since_epoch long, sequence_number long, solar_panel_current double")
    assert readings.station_daily_peak(rows).first()["peak_sequence_number"] == low
    assert [tuple(row) for row in readings.missing_sequence_numbers(rows).collect()] == [
        (1, low + 2, high - 1, None)]


def test_long_runs_of_digits_cost_linear_time(spark):
    tokens = ["1" * 1_000_000 + end for end in ("x", ".x", "e1x")] + ["." + "1" * 1_000_000 + "x", "5.", ".5", "1e5f"]
    rows = spark.createDataFrame([(token,) for token in tokens], "token string")
    began = time.perf_counter()
    got = rows.select(parse_token(F.col("token"), "double").alias("value")).collect()
    assert [row["value"] for row in got] == [None] * 4 + [5.0, 0.5, 1e5]
    assert time.perf_counter() - began < 10


def test_streams_read_a_feed_stored_as_a_folder(spark, sf_dir, scratch):
    feed = spark.read.parquet(f"{sf_dir}/monitor_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch}/monitor_feed.parquet")
    stored, split = jobs.stream_readings(spark, sf_dir), jobs.stream_readings(spark, scratch)
    assert split.count() == stored.count() > 0


def test_state_similarity_by_hand(spark):
    rows = [(1, "A", 2000, "F", "X", 3), (2, "B", 2000, "F", "X", 4), (3, "A", 2001, "F", "Y", 5),
            (4, "A", 2001, "M", "Z", 5), (5, "A", 2001, "M", "W", 0)]
    got = {(r[0], r[1]): r[2:] for r in births.state_name_similarity(
        spark.createDataFrame(rows, NAMES)).collect()}
    assert set(got) == {("X", "Y"), ("X", "Z"), ("Y", "Z")}
    assert math.isclose(got["X", "Y"][0], 0.6) and got["X", "Y"][1] == 1 and got["X", "Z"] == (0.0, 0)
