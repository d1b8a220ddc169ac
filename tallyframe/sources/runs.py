"""Runs of a job under one output path, and the record of those that count.

A job that replaces its earlier output never deletes any. Each run writes a
folder of its own, ``<output>/run-<UTC time>-<id>``, and then adds an empty file
to ``<output>/_runs``, whose name numbers the run and names its folder. The run
with the largest number is the current output, and :func:`read_latest_text`
reads exactly that. A run that failed was never recorded, so no reader sees it.
Earlier folders can be removed at any time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run-"
RECORDS = "_runs"


def new_run_folder(output_path: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_path.rstrip('/')}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def _records(spark: SparkSession, output_path: str):
    """The file system and the path of the records' folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(output_path, RECORDS)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def recorded_runs(spark: SparkSession, output_path: str) -> dict[int, str]:
    """The folder of each recorded run by its number, in ascending order."""
    fs, path = _records(spark, output_path)
    names = sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []
    return {int(number): f"{output_path.rstrip('/')}/{folder}"
            for number, _, folder in (name.partition("-") for name in names)}


def record_run(spark: SparkSession, output_path: str, folder: str, number: int | None = None) -> None:
    """Make the finished run in ``folder`` count, by default as the current one."""
    if number is None:
        number = max(recorded_runs(spark, output_path), default=0) + 1
    fs, path = _records(spark, output_path)
    name = f"{number:019d}-{folder.rstrip('/').rpartition('/')[2]}"
    fs.createNewFile(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name))


def latest_run_folder(spark: SparkSession, output_path: str) -> str | None:
    """The folder of the current run, if there is any."""
    return next(reversed(recorded_runs(spark, output_path).values()), None)


def read_latest_text(spark: SparkSession, output_path: str) -> DataFrame:
    """The lines of the current run's text as ``line``; none before the first run."""
    folder = latest_run_folder(spark, output_path)
    if folder is None:
        return spark.createDataFrame([], "line string")
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
