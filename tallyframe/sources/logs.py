"""Sensor log directories: which files are read, and their lines.

A log directory holds files named ``sensor-monitor-<digits>.txt``. Only
files directly inside the directory whose whole name matches are read;
subdirectories, upper-case or underscore variants and other extensions are
not. Matching lines are a union of all files: repeated lines stay.

Two shapes of the same data are supported:

* a listing table (``path``, ``file_name``, ``size_bytes``, ``modified_at``)
  and a lines table (``path``, ``line_number``, ``line``), as a catalog of
  already-landed logs keeps them;
* a real directory of text files, read with Spark's text source. Many tasks share
  a large file; its line numbers are put together from counts per part.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

# Whole-name pattern of a sensor log file: the prefix, ASCII digits
# (leading zeros allowed) and the .txt extension, case-sensitive.
LOG_FILE_PATTERN = r"sensor-monitor-([0-9]+)\.txt"
LOG_FILE_GLOB = "sensor-monitor-*.txt"
DEFAULT_LOG_DIRECTORY = "logs/"


def _directory_prefix(directory: str) -> str:
    return directory if directory.endswith("/") else directory + "/"


def matching_path(path: Column, directory: str = DEFAULT_LOG_DIRECTORY,
                  pattern: str = LOG_FILE_PATTERN) -> Column:
    """True when ``path`` is a file directly in ``directory`` with a matching name."""
    anchored = "^" + re.escape(_directory_prefix(directory)).replace("\\/", "/") + pattern + r"\z"
    return F.coalesce(path.rlike(anchored), F.lit(False))


def matching_files(files: DataFrame, directory: str = DEFAULT_LOG_DIRECTORY,
                   pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Entries of a listing table that the log reader reads (empty files too)."""
    return files.where(matching_path(F.col("path"), directory, pattern))


def scan_sensor_logs(lines: DataFrame, directory: str = DEFAULT_LOG_DIRECTORY,
                     pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Lines of every matching file as one table: path, line_number, line.

    The predicate is on ``path`` only, so with a Parquet lines table it is
    evaluated during the scan and only the three needed columns are read.
    """
    return (lines.where(matching_path(F.col("path"), directory, pattern))
            .select("path", "line_number", "line"))


def lines_of_files(files: DataFrame, text_col: str, line_end: str = "\r\n|\r|\n") -> DataFrame:
    """Rows ``(path, line_number, line)`` out of files' whole texts.

    By default lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``; a final line end does not
    start another line, and an empty file has no lines.
    """
    text = F.regexp_replace(text_col, rf"({line_end})\z", "")
    return (files.where(F.col(text_col) != "")
            .select("path", F.posexplode(F.split(text, line_end, -1)).alias("_position", "line"))
            .select("path", (F.col("_position") + 1).alias("line_number"), "line"))


def read_log_directory(spark: SparkSession, directory: str,
                       pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Read the matching files of a real directory as (path, line_number, line)."""
    raw = spark.read.option("pathGlobFilter", LOG_FILE_GLOB).text(
        _directory_prefix(directory) + LOG_FILE_GLOB)
    return number_lines(file_parts(raw, pattern))


def file_parts(raw: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Lines of matching files from Spark's text source: (path, part, line).

    ``part`` is the byte at which the part of the file begins that a task reads.
    """
    return (raw.where(F.col("_metadata.file_name").rlike("^" + pattern + r"\z"))
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Turn the parts of :func:`file_parts` into 1-based line numbers of each file.

    A task reads a part's lines in order, so running numbers give each line's
    place in its part, and the counts of a file's earlier parts give the rest.
    The lines are written to the checkpoint folder first, because another scan
    could cut the files elsewhere.
    """
    checkpoint_root(lines.sparkSession)
    placed = lines.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("path", "part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        "path", "part", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1)
        .alias("_shift"))
    return placed.join(parts, ["path", "part"]).select(
        "path", (F.col("_id") + F.col("_shift")).cast("int").alias("line_number"), "line")


def read_log_lines(spark: SparkSession, directory: str, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """The lines of :func:`read_log_directory` as (path, line), without numbers.

    Without them a large file need not be read whole, so many tasks share it.
    """
    return (spark.read.option("pathGlobFilter", LOG_FILE_GLOB)
            .text(_directory_prefix(directory) + LOG_FILE_GLOB)
            .where(F.col("_metadata.file_name").rlike("^" + pattern + r"\z"))
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))
