"""Streaming jobs run to completion over a stored feed or log listing.

Each function takes ``(spark, data_dir)``, streams the stored table as it
would a landing folder (every file present is consumed with the
``availableNow`` trigger), writes its output and checkpoint to a new
folder under the shared checkpoint folder, and returns the output table.
The same ``start_*`` functions run continuously with the default 5-second
trigger on a live landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.sensors import consolidate_log_directory
from tallyframe.session import scratch_path
from tallyframe.sources.runs import latest_run_folder, new_run_folder
from tallyframe.sources.tables import read_table
from tallyframe.streaming import feed as FS
from tallyframe.streaming import logs as LS
from tallyframe.streaming import uploads as US

ONCE = {"availableNow": True}
WINDOWS = ("window_start timestamp, window_end timestamp, station_id long, "
           "max_solar_panel_current double")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path matches the table whether it is one file or a folder.
    return FS.read_feed_stream(spark, f"{data_dir.rstrip('/')}/monitor_feed.parque[t]")


def _run(start, spark: SparkSession, data_dir: str, purpose: str, **kwargs) -> str:
    base = scratch_path(spark, purpose)
    out, ck = f"{base}/output", f"{base}/checkpoint"
    query = start(_feed(spark, data_dir), out, ck, trigger=ONCE, **kwargs)
    query.awaitTermination()
    return base


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_run(FS.start_stream_readings, spark, data_dir, "stream-readings") + "/output")


def solar_current_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_run(FS.start_window_stream, spark, data_dir, "window-stream") + "/output")


def window_max_text_sink(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         prefix: str = "sensor-monitor-network.txt") -> DataFrame:
    """Write the closed windows as text, and return each written line with its folder's name."""
    base = scratch_path(spark, "window-text")
    out = (output_path or f"{base}/output").rstrip("/")
    FS.start_window_text_sink(_feed(spark, data_dir), out, f"{base}/checkpoint", prefix,
                              ONCE).awaitTermination()
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").schema("line string")
            .text(out).select(F.url_decode(folder).alias("folder"), "line"))


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """First messages appended by the stream, plus those still held once the feed is consumed."""
    base = _run(FS.start_dedupe_stream, spark, data_dir, "dedupe-stream")
    pending = FS.pending_first_messages(spark, f"{base}/checkpoint")
    return spark.read.schema(pending.schema).parquet(f"{base}/output").unionByName(pending)


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.read_latest(spark, _run(FS.start_latest_stream, spark, data_dir, "latest-stream") + "/output")


def station_minute_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_run(FS.start_minute_stats_stream, spark, data_dir, "minute-stats") + "/output")


def station_silence_alerts_stream(spark: SparkSession, data_dir: str,
                                  silence: int = 300) -> DataFrame:
    """Alerts appended by the stream, plus those still pending once the stored feed is consumed."""
    base = _run(FS.start_station_minutes, spark, data_dir, "silence-alerts")
    minutes, alerts = f"{base}/output", f"{base}/alerts"
    FS.start_silence_alerts(spark, minutes, alerts, f"{base}/alerts-checkpoint", silence,
                            ONCE).awaitTermination()
    return spark.read.schema(FS.ALERT_OUTPUT).parquet(alerts).unionByName(
        FS.pending_silence_alerts(spark, minutes, f"{base}/checkpoint", silence))


def overdue_uploads_stream(spark: SparkSession, data_dir: str, wait: str = "24 hours") -> DataFrame:
    """Feed readings whose file had not landed ``wait`` after their first message."""
    base = scratch_path(spark, "overdue-uploads")
    files = US.read_landed_files_stream(spark, f"{data_dir.rstrip('/')}/landed_files.parque[t]")
    US.start_overdue_uploads(_feed(spark, data_dir), files, f"{base}/output", f"{base}/checkpoint", wait,
                             trigger=ONCE).awaitTermination()
    return spark.read.schema(US.OVERDUE).parquet(f"{base}/output")


def monitor_log_directory(spark: SparkSession, directory: str, output_path: str) -> DataFrame:
    """Consolidate a real directory of log files, then stream that text into the window monitor.

    ``output_path`` receives the text in ``readings``, and each run's windows and
    checkpoint in a new folder under ``windows``.
    """
    consolidate_log_directory(spark, directory, f"{output_path}/readings")
    text = latest_run_folder(spark, f"{output_path}/readings")
    base = new_run_folder(f"{output_path}/windows")
    FS.start_window_stream(FS.read_line_stream(spark, text), f"{base}/output",
                           f"{base}/checkpoint", trigger=ONCE).awaitTermination()
    return spark.read.schema(WINDOWS).parquet(f"{base}/output")


def consolidate_new_log_files(spark: SparkSession, data_dir: str,
                              target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Bring a readings table up to date with the stored log listing.

    Runs until no unprocessed matching file is left (``max_files`` per run)
    and returns the committed readings.
    """
    target = target or scratch_path(spark, "consolidated-logs")
    files = read_table(spark, data_dir, "monitor_files")
    lines = read_table(spark, data_dir, "monitor_lines")
    while LS.ingest_new_log_files(files, lines, target, max_files=max_files) > 0:
        if max_files is None:
            break
    return LS.read_consolidated(spark, target)
