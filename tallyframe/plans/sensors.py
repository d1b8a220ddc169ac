"""Sensor-log and feed jobs over a folder of stored tables.

The log directory is stored as a listing table ``monitor_files`` and a
lines table ``monitor_lines``; ``directory`` selects the log folder inside
them (``logs/`` by default). The live feed is stored as ``monitor_feed``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import feed as FD
from tallyframe.operators import learning as L
from tallyframe.operators import readings as R
from tallyframe.operators.ingest import parse_readings
from tallyframe.operators.levels import battery_voltage_levels as voltage_levels
from tallyframe.operators.together import (stations_silent_together as silent_together,
                                           with_last_log_reading)
from tallyframe.session import scratch_path
from tallyframe.sources.runs import new_run_folder, record_run
from tallyframe.sources.logs import (DEFAULT_LOG_DIRECTORY, LOG_FILE_GLOB, LOG_FILE_PATTERN,
                                     lines_of_files, matching_files, matching_path,
                                     read_log_lines,
                                     scan_sensor_logs as scan_lines)
from tallyframe.sources.tables import read_table, spread_for_parsing, written

FILES, LINES, FEED, LANDED = "monitor_files", "monitor_lines", "monitor_feed", "landed_files"


def _lines(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    return spread_for_parsing(scan_lines(read_table(spark, data_dir, LINES), directory))


def log_readings(spark: SparkSession, data_dir: str, directory: str = DEFAULT_LOG_DIRECTORY,
                 with_source: bool = False, mode: str = "lenient") -> DataFrame:
    """Valid readings of the matching log files (optionally with path and line_number)."""
    keep = ["path", "line_number"] if with_source else []
    return parse_readings(_lines(spark, data_dir, directory), " ", keep=keep, mode=mode)


def scan_sensor_logs(spark: SparkSession, data_dir: str,
                     directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return _lines(spark, data_dir, directory)


def ingest_sensor_logs(spark: SparkSession, data_dir: str,
                       directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return log_readings(spark, data_dir, directory)


def ingest_strict_sensor_logs(spark: SparkSession, data_dir: str,
                              directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Fail with ``Invalid argument: <line>`` if a matching file holds a malformed line."""
    return log_readings(spark, data_dir, directory, mode="strict")


def rejected_sensor_lines(spark: SparkSession, data_dir: str,
                          directory: str = DEFAULT_LOG_DIRECTORY,
                          target: str | None = None) -> DataFrame:
    """Quarantine the lines the ingest drops in the new folder ``target``, and read them back."""
    return written(log_readings(spark, data_dir, directory, with_source=True, mode="rejected"),
                   target, "rejected-sensor-lines")


def sort_readings_by_time(spark: SparkSession, data_dir: str,
                          directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Every valid reading with its 1-based position in time order."""
    return R.with_positions(log_readings(spark, data_dir, directory))


def consolidate_sensor_logs(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Write the valid readings as one time-ordered CSV and audit the output.

    The CSV is a folder of part files whose concatenation in part order is
    sorted (a range-partitioned sort, never gathered on one machine). Each
    run replaces the earlier ones for readers of ``output_path``, who follow the
    record of runs (see :mod:`tallyframe.sources.runs`); nothing is deleted.
    The audit row counts the matching files (empty ones included) and the
    lines and UTF-8 bytes of what was written, measured by reading the new
    run folder back after the write has committed.
    """
    out = export_readings_csv(log_readings(spark, data_dir, directory),
                              output_path or scratch_path(spark, "consolidated"))
    files = matching_files(read_table(spark, data_dir, FILES), directory)
    return export_summary(spark, files, out)


def consolidate_log_directory(spark: SparkSession, directory: str, output_path: str) -> DataFrame:
    """As :func:`consolidate_sensor_logs`, over the log files of a real directory."""
    out = export_readings_csv(parse_readings(read_log_lines(spark, directory), " "), output_path)
    # Spark's own listing of the directory, because scans skip empty files.
    listed = spark.read.text(directory, pathGlobFilter=LOG_FILE_GLOB).inputFiles()
    matching = sum(bool(re.fullmatch(LOG_FILE_PATTERN, path.rpartition("/")[2])) for path in listed)
    return export_summary(spark, spark.range(matching), out)


def write_readings_csv(readings: DataFrame, output_path: str) -> None:
    """Sorted readings as comma-separated lines into a new folder."""
    (R.sort_readings_by_time(readings).select(R.reading_csv_line().alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").text(output_path))


def export_readings_csv(readings: DataFrame, output_path: str) -> str:
    """Write readings sorted by time as CSV, as the current run under ``output_path``.

    Returns the run's folder. Part files are range-ordered; there is no
    single-file mode, which would funnel every reading through one task.
    """
    folder = new_run_folder(output_path)
    write_readings_csv(readings, folder)
    record_run(readings.sparkSession, output_path, folder)
    return folder


def export_summary(spark: SparkSession, files: DataFrame, output_path: str) -> DataFrame:
    """num_files, num_lines and size_bytes of a finished export."""
    written = spark.read.option("lineSep", "\n").text(output_path)
    measured = written.agg(F.count(F.lit(1)).alias("num_lines"),
                           F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0))
                           .cast("bigint").alias("size_bytes"))
    counted = files.agg(F.count(F.lit(1)).alias("num_files"))
    # Both sides are single-row aggregates; join them on a constant key.
    return (counted.withColumn("_k", F.lit(0))
            .join(F.broadcast(measured.withColumn("_k", F.lit(0))), "_k")
            .select("num_files", "num_lines", "size_bytes"))


def dedupe_readings(spark: SparkSession, data_dir: str,
                    directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))


def duplicate_readings(spark: SparkSession, data_dir: str,
                       directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.duplicate_readings(log_readings(spark, data_dir, directory))


def calendar_epoch_mismatch(spark: SparkSession, data_dir: str,
                            directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.calendar_epoch_mismatch(log_readings(spark, data_dir, directory, with_source=True))


def missing_sequence_numbers(spark: SparkSession, data_dir: str,
                             directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.missing_sequence_numbers(log_readings(spark, data_dir, directory))


def station_hourly_stats(spark: SparkSession, data_dir: str,
                         directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.station_hourly_stats(log_readings(spark, data_dir, directory))


def station_daily_peak(spark: SparkSession, data_dir: str,
                       directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.station_daily_peak(log_readings(spark, data_dir, directory))


def station_sessions(spark: SparkSession, data_dir: str, gap: int = 600,
                     directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.station_sessions(log_readings(spark, data_dir, directory), gap)


def solar_current_anomalies(spark: SparkSession, data_dir: str, n: int = 20,
                            threshold: float = 4.0,
                            directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    deduped = R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))
    return R.solar_current_anomalies(deduped, n, threshold)


def sliding_max_over_logs(spark: SparkSession, data_dir: str,
                          directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.sliding_window_max(log_readings(spark, data_dir, directory))


def approx_solar_current_quantiles(spark: SparkSession, data_dir: str,
                                   qs: tuple[float, ...] = (0.5, 0.95),
                                   directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    readings = log_readings(spark, data_dir, directory)
    finite = readings.where(~F.isnan("solar_panel_current")
                            & (F.abs("solar_panel_current") != F.lit(float("inf"))))
    return R.approx_quantiles(finite, "station_id", "solar_panel_current", list(qs), "value")


def log_file_profile(spark: SparkSession, data_dir: str,
                     directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """One row per listed file: matched or not, lines, valid readings, stations, time range.

    The lines of every file, read or not, are parsed once and counted per path.
    """
    files = read_table(spark, data_dir, FILES)
    lines = spread_for_parsing(read_table(spark, data_dir, LINES).select("path", "line"))
    parsed = parse_readings(lines, " ", keep=["path"], mode="flagged")
    station, time = (F.when(F.col("_valid"), F.col(c)) for c in ("station_id", "time_since_epoch"))
    counts = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_valid").alias("valid"),
        F.count_distinct(station).alias("stations"),
        F.min(time).alias("first_time"), F.max(time).alias("last_time"))
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "path", "left").select(
        "path", matching_path(F.col("path"), directory).alias("matched"), "size_bytes",
        *[F.coalesce(c, zero).alias(c) for c in ("lines", "valid", "stations")],
        "first_time", "last_time")


def resample_station_series(spark: SparkSession, data_dir: str,
                            directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    deduped = R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))
    return R.resample_solar_current(deduped)


# ---- live feed, as a batch over the stored feed ---------------------------------------

def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, data_dir, FEED))


def ingest_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_readings(feed_messages(spark, data_dir))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_arrival_lag(FD.feed_readings(feed_messages(spark, data_dir), keep=["arrived_at"]))


def feed_readings_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_readings_by_sender(
        FD.feed_readings(feed_messages(spark, data_dir), keep=["arrived_at", "sender"]))


def late_feed_readings(spark: SparkSession, data_dir: str, delay: int = 60) -> DataFrame:
    return FD.late_feed_readings(
        FD.feed_readings(feed_messages(spark, data_dir), keep=["arrived_at"]), delay)


def feed_sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_sender_quality(feed_messages(spark, data_dir))


def backfill_feed_from_files(spark: SparkSession, data_dir: str,
                             directory: str = "landing/") -> DataFrame:
    """Readings of the feed and of the files that stations uploaded to ``directory``, each once."""
    landed = read_table(spark, data_dir, LANDED).where(matching_path(F.col("path"), directory))
    files = parse_readings(lines_of_files(landed, "content"), " ", keep=["path", "line_number"])
    return FD.backfill_from_files(FD.feed_readings(feed_messages(spark, data_dir)), files)


def approx_feed_lag_quantiles(spark: SparkSession, data_dir: str,
                              qs: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    readings = FD.feed_readings(feed_messages(spark, data_dir), keep=["arrived_at"])
    lagged = readings.select("station_id", FD.lag_seconds(
        F.col("arrived_at"), F.col("time_since_epoch")).alias("lag_seconds"))
    return R.approx_quantiles(lagged, "station_id", "lag_seconds", list(qs), "lag_seconds")


def sliding_max_solar_current(spark: SparkSession, data_dir: str,
                              window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    return R.sliding_window_max(FD.feed_readings(feed_messages(spark, data_dir)),
                                window=window, slide=slide)


def sliding_max_arrival_time(spark: SparkSession, data_dir: str,
                             window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    readings = FD.feed_readings(feed_messages(spark, data_dir), keep=["arrived_at"])
    return R.sliding_window_max(readings, F.col("arrived_at"), window, slide)


def station_profile_clusters(spark: SparkSession, data_dir: str, k: int = 3,
                             directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return L.station_profile_clusters(log_readings(spark, data_dir, directory), k)


def solar_current_forecast(spark: SparkSession, data_dir: str, horizon_hours: int = 6,
                           directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Forecast from the log readings and the feed readings together."""
    cols = ["station_id", "time_since_epoch", "solar_panel_current"]
    logs = log_readings(spark, data_dir, directory).select(*cols)
    feed = FD.feed_readings(feed_messages(spark, data_dir)).select(*cols)
    return L.solar_current_forecast(logs.unionByName(feed), horizon_hours)


def station_daily_charge(spark: SparkSession, data_dir: str, max_gap: int = 600,
                         directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    deduped = R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))
    return R.station_daily_charge(deduped, max_gap)


def station_battery_daily(spark: SparkSession, data_dir: str, low_voltage: float = 3.6,
                          directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    return R.station_battery_daily(log_readings(spark, data_dir, directory), low_voltage)


# ---- several sources or stations side by side ------------------------------------------

def feed_with_last_log_reading(spark: SparkSession, data_dir: str,
                               directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Each live message beside the last reading that its station had logged by then."""
    logged = R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))
    return with_last_log_reading(FD.feed_readings(feed_messages(spark, data_dir)), logged)


def stations_silent_together(spark: SparkSession, data_dir: str, gap: int = 600,
                             directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """When how many stations were silent at once, to tell a network's outage from dead stations."""
    return silent_together(log_readings(spark, data_dir, directory), gap)


def battery_voltage_levels(spark: SparkSession, data_dir: str, penalty: float = 0.05,
                           directory: str = DEFAULT_LOG_DIRECTORY) -> DataFrame:
    """Periods of steady battery voltage of each station."""
    deduped = R.dedupe_readings(log_readings(spark, data_dir, directory, with_source=True))
    return voltage_levels(deduped, penalty)
