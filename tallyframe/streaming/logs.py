"""Keeping a readings table current as new sensor log files land.

Two forms of the same job:

* :func:`ingest_new_log_files` works over a file listing table and a lines
  table. Each run reads matching files not processed before (oldest
  ``modified_at`` first), appends their valid readings under a new run id,
  and then records the run's files in a commit log. Readers see only runs
  present in the commit log, so a run that died between the two writes is
  invisible and its files are picked up again by the next run.
* :func:`start_log_directory_stream` watches a real directory with
  Structured Streaming's file source, which remembers processed files in
  its checkpoint, and records each batch that it has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.ingest import parse_readings
from tallyframe.schemas import READING_COLUMNS, READING_FIELDS
from tallyframe.session import checkpoint_root
from tallyframe.sources.logs import (DEFAULT_LOG_DIRECTORY, LOG_FILE_GLOB, file_parts,
                                     matching_files, number_lines)
from tallyframe.sources.runs import new_run_folder, record_run, recorded_runs

READINGS_DIR = "readings"
COMMITS_DIR = "committed_files"
READINGS = "path string, line_number int, " + ", ".join(f"{c} {t}" for c, t in READING_FIELDS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def committed_files(spark: SparkSession, target: str) -> DataFrame | None:
    path = f"{target}/{COMMITS_DIR}"
    return spark.read.parquet(path) if _exists(spark, path) else None


def ingest_new_log_files(files: DataFrame, lines: DataFrame, target: str,
                         directory: str = DEFAULT_LOG_DIRECTORY,
                         max_files: int | None = None) -> int:
    """Process matching files not committed before; return how many were taken.

    ``max_files`` bounds one run (the oldest files first), so a backlog can
    be worked off in several runs.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    candidates = matching_files(files, directory).select("path", "modified_at")
    done = committed_files(spark, target)
    if done is not None:
        candidates = candidates.join(done.select("path"), "path", "left_anti")
    if max_files is not None:
        candidates = candidates.orderBy("modified_at", "path").limit(max_files)
    run_id = uuid.uuid4().hex
    batch = candidates.withColumn("run_id", F.lit(run_id)).checkpoint(eager=True)
    taken = batch.count()
    if taken == 0:
        return 0
    new_lines = lines.join(batch.select("path"), "path", "left_semi")
    readings = parse_readings(new_lines, " ", keep=["path", "line_number"])
    (readings.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(f"{target}/{READINGS_DIR}"))
    batch.write.mode("append").parquet(f"{target}/{COMMITS_DIR}")
    return taken


def read_consolidated(spark: SparkSession, target: str) -> DataFrame:
    """Readings of all committed runs: path, line_number and the 19 fields."""
    done = committed_files(spark, target)
    readings_path = f"{target}/{READINGS_DIR}"
    if done is None or not _exists(spark, readings_path):
        return spark.createDataFrame([], READINGS)
    runs = done.select("run_id").distinct()
    return (spark.read.parquet(readings_path).join(runs, "run_id", "left_semi")
            .select("path", "line_number", *READING_COLUMNS))


def log_directory_stream(spark: SparkSession, directory: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of new matching files in a real directory, as (path, part, line).

    Many tasks share a large file; :func:`tallyframe.sources.logs.number_lines` turns the
    parts of a batch into line numbers.
    """
    reader = spark.readStream.option("pathGlobFilter", LOG_FILE_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return file_parts(reader.text(directory.rstrip("/") + "/"))


def start_log_directory_stream(spark: SparkSession, directory: str, output_path: str,
                               checkpoint: str, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the readings of new files, which :func:`read_log_directory_output` returns.

    Each batch writes a folder of its own and is then recorded by its number. A
    batch that is repeated after a failure finds its record and writes nothing,
    or has none and writes again; the unrecorded folder is never read.
    """
    def append(batch: DataFrame, number: int) -> None:
        if number not in recorded_runs(spark, output_path):
            folder = new_run_folder(output_path)
            parse_readings(number_lines(batch), " ", keep=["path", "line_number"]).write.parquet(folder)
            record_run(spark, output_path, folder, number)

    return (log_directory_stream(spark, directory, max_files_per_trigger).writeStream
            .foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_log_directory_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Path, line number and fields of all readings that the directory stream has appended."""
    folders = recorded_runs(spark, output_path).values()
    if not folders:
        return spark.createDataFrame([], READINGS)
    return spark.read.schema(READINGS).parquet(*folders)
