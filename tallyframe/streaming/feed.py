"""Structured Streaming over the live sensor feed.

The feed is a stream of messages (``feed_offset``, ``arrived_at``,
``sender``, ``line``). Each job below builds a streaming DataFrame and
starts a query with a checkpoint, so a stopped and restarted job resumes
where it left off: file sinks record committed batches in their own log and
never write a batch twice.

Event time is ``time_since_epoch``; the watermark trails the largest event
time seen by ``delay`` (60 s by default). A reading older than the watermark
when it arrives is left out of stateful results, as Spark's watermark does.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.operators.feed import COPY_KEY
from tallyframe.operators.ingest import parse_readings
from tallyframe.operators.readings import event_timestamp, has_timestamp, windowed_max
from tallyframe.schemas import FEED_SCHEMA, READING_COLUMNS

EVENT_TIME = "event_time"


def read_feed_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Stream the feed messages landing as files under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream comma-separated reading lines from text files, such as exported readings.

    The messages have a ``line`` only, which is all that windows of event time need.
    """
    return (spark.readStream.option("lineSep", "\n").text(path)
            .withColumnRenamed("value", "line"))


def feed_stream_readings(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid readings of a (streaming) feed with ``keep`` columns, by default ``feed_offset``."""
    return parse_readings(messages, ",", keep=["feed_offset"] if keep is None else keep)


def with_event_time(readings: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Add the event time and its watermark; times that no timestamp can hold stay out."""
    return (readings.where(has_timestamp()).withColumn(EVENT_TIME, event_timestamp())
            .withWatermark(EVENT_TIME, delay))


def _start(df: DataFrame, output_path: str, checkpoint: str, trigger: dict,
           mode: str = "append", fmt: str = "parquet",
           partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(mode)
              .option("path", output_path).option("checkpointLocation", checkpoint)
              .trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def start_stream_readings(messages: DataFrame, output_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every valid message, typed, to a Parquet readings table (no dedupe)."""
    readings = feed_stream_readings(messages, keep=["feed_offset", "arrived_at"]).select(
        "feed_offset", "arrived_at", *READING_COLUMNS)
    return _start(readings, output_path, checkpoint, trigger or DEFAULT_TRIGGER)


def sliding_max_stream(readings: DataFrame, window: str = "60 seconds",
                       slide: str = "10 seconds", delay: str = "60 seconds",
                       time: str = "event") -> DataFrame:
    """Per station, the maximum solar current of each closed sliding window.

    ``time="event"`` windows by the reading's own timestamp; ``time="arrival"``
    by the message's ``arrived_at`` (the readings must carry it). The state holds
    a running maximum for each station and slide and, of closed slides, for each
    station and window. A window is emitted once, after the watermark passes its
    end. A reading whose slide is closed already is left out.
    """
    if time == "arrival":
        timed = (readings.withColumn(EVENT_TIME, F.col("arrived_at"))
                 .withWatermark(EVENT_TIME, delay))
    elif time == "event":
        timed = with_event_time(readings, delay)
    else:
        raise ValueError(f"time must be 'event' or 'arrival', not {time!r}")
    return windowed_max(timed, EVENT_TIME, window, slide)


def _feed_windows(messages: DataFrame, time: str) -> DataFrame:
    keep = ["arrived_at"] if time == "arrival" else []
    return sliding_max_stream(feed_stream_readings(messages, keep), time=time)


def start_window_stream(messages: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None, time: str = "event") -> StreamingQuery:
    """Append each closed window once to a Parquet table."""
    return _start(_feed_windows(messages, time), output_path, checkpoint, trigger or DEFAULT_TRIGGER)


def start_window_text_sink(messages: DataFrame, output_path: str, checkpoint: str,
                           prefix: str = "sensor-monitor-network.txt", trigger: dict | None = None,
                           time: str = "event") -> StreamingQuery:
    """Write each closed window as text: a folder with a line ``(station,max)`` for each station.

    Folders are named ``<prefix>-<window end in ms>.txt``. All stations of a window
    close in the same batch, and one task writes them to one file. That file is
    first written under a hidden name, so readers find it whole or not at all,
    and a batch that is repeated after a failure puts the same lines in its place.
    """
    lines = _feed_windows(messages, time).select(
        F.concat(F.lit(f"{output_path.rstrip('/')}/{prefix}-"), F.expr("unix_micros(window_end) div 1000"),
                 F.lit(".txt")).alias("folder"),
        F.format_string("(%d,%s)", "station_id", F.col("max_solar_panel_current").cast("string"))
        .alias("line"))

    def write(batch: DataFrame, _: int) -> None:
        batch.repartition("folder").sortWithinPartitions("folder", "line").foreachPartition(_write_folders)

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def _write_folders(rows: Iterator[Row]) -> None:
    """Write the lines of each folder, which come one after another, to a file in it."""
    for folder, lines in groupby(rows, attrgetter("folder")):
        system, path = fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))
        system.create_dir(path, recursive=True)
        hidden = f"{path}/_{uuid.uuid4().hex}"
        with system.open_output_stream(hidden) as file:
            file.writelines(f"{row.line}\n".encode() for row in lines)
        system.move(hidden, f"{path}/part-00000")


def minute_stats_stream(readings: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Per station and tumbling minute: count and min, max, mean of solar current."""
    timed = with_event_time(readings, delay)
    return (timed.groupBy(F.window(EVENT_TIME, "60 seconds").alias("w"), "station_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("solar_panel_current").alias("min_solar_panel_current"),
                 F.max("solar_panel_current").alias("max_solar_panel_current"),
                 F.avg("solar_panel_current").alias("mean_solar_panel_current"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "station_id", "readings", "min_solar_panel_current",
                    "max_solar_panel_current", "mean_solar_panel_current"))


def start_minute_stats_stream(messages: DataFrame, output_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    return _start(minute_stats_stream(feed_stream_readings(messages)), output_path,
                  checkpoint, trigger or DEFAULT_TRIGGER)


# ---- de-duplication of resent messages -------------------------------------------------

def _first_message(group: Column, first: Column) -> list[Column]:
    return [first["feed_offset"].alias("feed_offset"),
            *[(group[c] if c in COPY_KEY else first[c]).alias(c) for c in READING_COLUMNS]]


def dedupe_stream(readings: DataFrame, delay: str = "60001 milliseconds") -> DataFrame:
    """Keep the first message (smallest feed_offset) of each reading.

    The state store holds one row per reading until the watermark passes its
    time; then the reading is appended, once, and later copies are late. By
    default a reading exactly 60 seconds behind the newest one is still in time.
    """
    fields = [c for c in READING_COLUMNS if c not in COPY_KEY]
    return (with_event_time(readings, delay).groupBy(EVENT_TIME, *COPY_KEY)
            .agg(F.min(F.struct("feed_offset", *fields)).alias("_first"))
            .select(*_first_message(F.struct(*COPY_KEY), F.col("_first"))))


def pending_first_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Readings that a stopped de-duplication still holds because copies could yet arrive.

    They are final when the input is known to be complete.
    """
    state = spark.read.format("statestore").load(checkpoint)
    first = state.schema["value"].dataType.names[0]
    return state.select(*_first_message(F.col("key"), F.col("value")[first]))


def start_dedupe_stream(messages: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    return _start(dedupe_stream(feed_stream_readings(messages)), output_path, checkpoint,
                  trigger or DEFAULT_TRIGGER)


# ---- latest reading per station --------------------------------------------------------

LATEST_COLUMNS = ["station_id", "time_since_epoch", "sequence_number", "solar_panel_current",
                  "primary_buffer_voltage", "feed_offset", "arrived_at"]


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Running arg-max per station: largest time, then sequence, then smallest offset."""
    best = F.max(F.struct(F.col("time_since_epoch"), F.col("sequence_number"),
                          (-F.col("feed_offset")).alias("neg_offset"),
                          F.col("solar_panel_current"), F.col("primary_buffer_voltage"),
                          F.col("arrived_at")))
    return readings.groupBy("station_id").agg(best.alias("best"))


def flatten_latest(df: DataFrame) -> DataFrame:
    return df.select("station_id", F.col("best.time_since_epoch").alias("time_since_epoch"),
                     F.col("best.sequence_number").alias("sequence_number"),
                     F.col("best.solar_panel_current").alias("solar_panel_current"),
                     F.col("best.primary_buffer_voltage").alias("primary_buffer_voltage"),
                     (-F.col("best.neg_offset")).alias("feed_offset"),
                     F.col("best.arrived_at").alias("arrived_at"))


def start_latest_stream(messages: DataFrame, output_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain each station's latest reading; state lives in the state store.

    Update mode emits the stations whose best reading changed in a batch;
    ``foreachBatch`` appends them. Re-running a batch after a failure
    appends the same rows again, which :func:`read_latest` absorbs because
    it keeps the best row per station.
    """
    agg = latest_per_station(feed_stream_readings(messages, keep=["feed_offset", "arrived_at"]))

    def append(batch: DataFrame, batch_id: int) -> None:
        flatten_latest(batch).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").parquet(output_path)

    return (agg.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def read_latest(spark: SparkSession, output_path: str) -> DataFrame:
    """The current latest reading of every station from the appended updates."""
    rows = spark.read.parquet(output_path)
    best = F.max(F.struct("time_since_epoch", "sequence_number",
                          (-F.col("feed_offset")).alias("neg_offset"),
                          "solar_panel_current", "primary_buffer_voltage", "arrived_at"))
    return flatten_latest(rows.groupBy("station_id").agg(best.alias("best")))


# ---- silence alerts --------------------------------------------------------------------

ALERT_OUTPUT = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("silent_from", T.LongType()),
    T.StructField("silent_until", T.LongType()), T.StructField("silent_seconds", T.LongType())])
ALERT_STATE = T.StructType([T.StructField("last_time", T.LongType())])
MINUTES = "station_id long, first_time long, last_time long"


def start_station_minutes(messages: DataFrame, output_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append the first and last reading time of each station in every closed minute.

    By default a reading exactly 60 seconds behind the newest one is still in time.
    """
    timed = with_event_time(feed_stream_readings(messages), "60001 milliseconds")
    minutes = (timed.groupBy(F.window(EVENT_TIME, "60 seconds"), "station_id")
               .agg(F.min("time_since_epoch").alias("first_time"),
                    F.max("time_since_epoch").alias("last_time"))
               .select("station_id", "first_time", "last_time"))
    return _start(minutes, output_path, checkpoint, trigger or DEFAULT_TRIGGER)


def _silences(silence: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        minutes = pd.concat(batches).sort_values("first_time")
        first, last = minutes["first_time"].to_numpy(), minutes["last_time"].to_numpy()
        before = np.concatenate([state.get if state.exists else first[:1], last[:-1]])
        state.update((int(last[-1]),))
        alerts = pd.DataFrame({"station_id": key[0], "silent_from": before, "silent_until": first,
                               "silent_seconds": first - before})
        yield alerts[alerts["silent_seconds"] > silence]
    return step


def start_silence_alerts(spark: SparkSession, minutes_path: str, output_path: str,
                         checkpoint: str, silence: int = 300,
                         trigger: dict | None = None) -> StreamingQuery:
    """Alert when consecutive times of a station are more than ``silence`` seconds apart.

    Reads the table that :func:`start_station_minutes` appends to. Minutes are
    appended in the order of time, so the state is each station's last time, and a
    busy station has one row a minute. ``silence`` is at least 60, as shorter
    ones could lie within a minute.
    """
    if silence < 60:
        raise ValueError(f"silence must be at least 60 seconds, not {silence}")
    alerts = spark.readStream.schema(MINUTES).parquet(minutes_path).groupBy(
        "station_id").applyInPandasWithState(
        _silences(silence), ALERT_OUTPUT, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(alerts, output_path, checkpoint, trigger or DEFAULT_TRIGGER)


def pending_silence_alerts(spark: SparkSession, minutes_path: str, checkpoint: str,
                           silence: int = 300) -> DataFrame:
    """Alerts that end in minutes which a stopped :func:`start_station_minutes` has not closed.

    They are final when the input is known to be complete.
    """
    state = spark.read.format("statestore").load(checkpoint)
    first, last = state.schema["value"].dataType.names
    opened = state.select("key.station_id", F.col("value")[first].alias("first_time"),
                          F.col("value")[last].alias("last_time"))
    closed = (spark.read.schema(MINUTES).parquet(minutes_path).groupBy("station_id")
              .agg(F.max("last_time").alias("first_time"), F.max("last_time").alias("last_time")))
    before = F.lag("last_time").over(Window.partitionBy("station_id").orderBy("first_time"))
    return (opened.unionByName(closed).withColumn("silent_from", before)
            .select("station_id", "silent_from", F.col("first_time").alias("silent_until"),
                    (F.col("first_time") - F.col("silent_from")).alias("silent_seconds"))
            .where(F.col("silent_seconds") > silence))
