"""Questions that put readings of several sources or stations side by side.

Rows are ordered by time and cut into ranges of similar size, so that a station
that sends a third of all readings is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.sequential import preceding_values, running_sum
from tallyframe.session import checkpoint_root

LOGGED = ["log_time", "log_sequence_number", "log_solar_panel_current"]


def with_last_log_reading(messages: DataFrame, logged: DataFrame) -> DataFrame:
    """Each message with the last reading that its station had logged by then.

    Of the station's log readings up to the message's own time, the one with the
    largest time counts, then the one with the largest sequence number; its
    columns are null where there is none. Both tables are merged in order of
    station and time. Within a range, the last log reading is the latest one
    before each message; a message before its range's first one takes the last of
    the ranges before, of which one row for each station and range is kept.
    """
    reading = F.struct(F.col("time_since_epoch").alias(LOGGED[0]), F.col("sequence_number").alias(LOGGED[1]),
                       F.col("solar_panel_current").alias(LOGGED[2]))
    order = ["time_since_epoch", "is_message", "sequence_number"]
    merged = logged.select(
        "station_id", *(c for c in order if c != "is_message"), F.lit(0).alias("is_message"),
        F.lit(None).cast("bigint").alias("feed_offset"), F.lit(None).cast("double").alias("value"),
        reading.alias("logged")).unionByName(messages.select(
            "station_id", "time_since_epoch", "sequence_number", F.lit(1).alias("is_message"), "feed_offset",
            F.col("solar_panel_current").alias("value"), F.lit(None).cast(
                "struct<log_time:bigint,log_sequence_number:bigint,log_solar_panel_current:double>")
            .alias("logged")))
    checkpoint_root(merged.sparkSession)
    parts = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, because ranges are cut by a sample that another run could draw otherwise.
    ranges = merged.repartitionByRange(parts, "station_id", *order).withColumn(
        "part", F.spark_partition_id()).checkpoint(eager=True)
    so_far = Window.partitionBy("part", "station_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("station_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("station_id", "part").agg(F.max("logged").alias("newest"))
              .select("station_id", "part", F.last("newest", ignorenulls=True).over(earlier).alias("before")))
    found = F.coalesce("last", "before")
    return (ranges.withColumn("last", F.last("logged", ignorenulls=True).over(so_far))
            .where("is_message = 1").join(before, ["station_id", "part"])
            .select("feed_offset", "station_id", "time_since_epoch", F.col("value").alias("solar_panel_current"),
                    *[found[c].alias(c) for c in LOGGED]))


def stations_silent_together(readings: DataFrame, gap: int = 600) -> DataFrame:
    """Periods in which the same number of stations, at least one, is silent.

    A station is silent from one reading (included) to the next (excluded) if more
    than ``gap`` seconds lie between them. Each silence counts up where it starts
    and down where it ends; where these differ at a second, a period ends there.
    """
    times = readings.select("station_id", "time_since_epoch").distinct()
    previous, time = F.col("time_since_epoch_prev_1"), F.col("time_since_epoch")
    # A difference beyond 64 bits is longer than any gap.
    long = previous.isNotNull() & F.coalesce(F.try_subtract(time, previous) > gap, F.lit(True))
    silences = preceding_values(times, "station_id", ["time_since_epoch"], "time_since_epoch", 1).where(long)
    changes = (silences.select(F.explode(F.array(
        F.struct(previous.alias("at"), F.lit(1).alias("change")),
        F.struct(time.alias("at"), F.lit(-1).alias("change")))).alias("_"))
        .groupBy("_.at").agg(F.sum("_.change").alias("change")).where("change <> 0"))
    counted = running_sum(changes, ["at"], "change").withColumn("all", F.lit(0))
    periods = preceding_values(counted, "all", ["at"], "at", 1)
    silent = F.col("change_running_sum") - F.col("change")
    return periods.where(silent > 0).select(
        F.col("at_prev_1").alias("silent_from"), F.col("at").alias("silent_until"),
        silent.alias("silent_stations"))
