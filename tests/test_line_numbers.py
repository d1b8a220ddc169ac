"""Line numbers of files that many tasks share, in one read and as a stream."""

from __future__ import annotations

import os
import random
import re

import pytest

from tallyframe.sources.logs import read_log_directory
from tallyframe.streaming import logs

FIELDS = "{n},2026,4,10,0,0,0,{n},{n}" + ",1.0" * 10


@pytest.fixture()
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _land(folder, name, lines, ends, last):
    os.makedirs(folder, exist_ok=True)
    text = "".join(line + end for line, end in zip(lines, ends))
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text if last else re.sub("[\r\n]+$", "", text))


def _rows(df, *columns):
    return sorted((os.path.basename(row["path"]), *(row[c] for c in columns)) for row in df.collect())


def test_every_line_has_its_number_wherever_files_are_cut(spark, scratch, small_parts):
    draw, expected = random.Random(4), []
    for number in range(6):
        lines = ["x" * draw.choice([0, 1, 5, 90, 200]) + str(n) for n in range(150)]
        lines[draw.randrange(140)] = ""
        lines[7] = "a\u2028b\x85c\x0bd"
        # One file has only line ends of two characters, so parts begin between them, too.
        ends = ["\r\n"] * 150 if number == 0 else [draw.choice(["\n", "\r\n"]) for _ in lines]
        _land(f"{scratch}/logs", f"sensor-monitor-{number}.txt", lines, ends, number % 2)
        expected += [(f"sensor-monitor-{number}.txt", n, line) for n, line in enumerate(lines, 1)]
    _land(f"{scratch}/logs", "sensor-monitor-9.txt", [], [], True)
    found = read_log_directory(spark, f"{scratch}/logs")
    assert _rows(found, "line_number", "line") == sorted(expected)


def test_stream_numbers_lines_and_survives_repeated_batches(spark, scratch, small_parts):
    folder, out = f"{scratch}/logs", f"{scratch}/out"
    expected = []
    for number in range(3):
        lines = [FIELDS.format(n=n).replace(",", " ") if n % 3 else "no reading" for n in range(40)]
        _land(folder, f"sensor-monitor-{number}.txt", lines, ["\r\n", "\n"] * 20, True)
        expected += [(f"sensor-monitor-{number}.txt", n + 1, n) for n in range(40) if n % 3]
        logs.start_log_directory_stream(spark, folder, out, f"{scratch}/progress").awaitTermination()
        got = logs.read_log_directory_output(spark, out)
        assert _rows(got, "line_number", "sequence_number") == sorted(expected)
    # A second checkpoint makes the stream repeat its first batch.
    logs.start_log_directory_stream(spark, folder, out, f"{scratch}/lost", max_files_per_trigger=9).awaitTermination()
    assert logs.read_log_directory_output(spark, out).count() == len(expected)
