"""Resampled series, feed and file readings together, sender counts: small cases worked out by hand."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F
from tallyframe.operators.ingest import parse_readings
from tallyframe.operators.readings import (resample_solar_current, solar_current_anomalies,
                                           station_sessions)
from tallyframe.plans import sensors
from tallyframe.plans.report import names_report_file
from tallyframe.plans.sensors import consolidate_log_directory
from tallyframe.sources.logs import lines_of_files, read_log_directory
from tallyframe.streaming.jobs import monitor_log_directory


def _line(station: int, time: int, sequence: int, current: float, separator: str = ",") -> str:
    """A made-up reading line."""
    fields = [station, 2026, 4, 10, 0, 0, 0, time, sequence, *[1.0] * 7, current, 1.0, 1.0]
    return separator.join(map(str, fields))


def test_short_gaps_are_filled_on_a_straight_line(spark):
    nan, smallest = float("nan"), -2**63
    readings = spark.createDataFrame(
        [(1, 0, 2.0), (1, 599, 4.0), (1, 1800, 9.0), (1, 2400, nan), (1, 6000, 1.0),
         (2, -1, 5.0), (2, 3600, 11.0), (3, smallest, 1.0), (3, 2**63 - 1, 2.0)],
        "station_id long, time_since_epoch long, solar_panel_current double")
    got = sorted(map(tuple, resample_solar_current(readings).where("station_id < 3").collect()))
    # The gaps before 6000 and before 3600 have six missing slots, too many to fill.
    assert [row for row in got if row[0] == 1] == [
        (1, 0, 3.0, 2), (1, 600, 5.0, 0), (1, 1200, 7.0, 0), (1, 1800, 9.0, 1), (1, 6000, 1.0, 1)]
    assert [row for row in got if row[0] == 2] == [(2, -600, 5.0, 1), (2, 3600, 11.0, 1)]
    assert resample_solar_current(readings).where("station_id = 3").count() == 1


def test_five_missing_slots_are_filled_and_six_are_not(spark):
    readings = spark.createDataFrame([(1, 0, 0.0), (1, 3600, 6.0), (1, 7800, 1.0)],
                                     "station_id long, time_since_epoch long, solar_panel_current double")
    got = sorted(map(tuple, resample_solar_current(readings).collect()))
    assert got == [(1, 600 * n, float(n), int(n in (0, 6))) for n in range(7)] + [(1, 7800, 1.0, 1)]


def test_files_split_at_line_ends_only(spark):
    texts = spark.createDataFrame([("a", "1\n\r\n2\r3\x0b\u2028\n\n"), ("b", "\n"), ("c", "")],
                                  "path string, content string")
    got = sorted(map(tuple, lines_of_files(texts, "content").collect()))
    assert got == [("a", 1, "1"), ("a", 2, ""), ("a", 3, "2"), ("a", 4, "3\x0b\u2028"), ("a", 5, ""),
                   ("b", 1, "")]


def test_report_over_a_text_file(spark, scratch):
    with open(os.path.join(scratch, "names.txt"), "w", encoding="utf-8") as file:
        file.write("Id,Name,Year,Gender,State,Count\n1,Lucy,1948,F,AB,1\n2,Ann,1948,F,AB,7\n3,Bo,1949,M,CD,5\n")
    for _ in range(2):  # a second run replaces the first one's report
        got = names_report_file(spark, f"{scratch}/names.txt", f"{scratch}/report").orderBy("line_number")
    lines = [row["line"] for row in got.collect()]
    assert lines[:4] == ["1) Most unpopular male name: Bo", "", "2) 10 most popular female names: Ann, Lucy", ""]
    assert "1948: 12.50" in lines and lines[-2:] == ["8) Number of unique states: 2", ""]


def test_many_tasks_share_a_large_log_file(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/logs")
    ends = ["\n", "\r\n", "\r"]
    with open(f"{scratch}/logs/sensor-monitor-1.txt", "w", encoding="utf-8", newline="") as file:
        file.write("".join(_line(1, n, n, 2.0, " ") + ends[n % 3] for n in range(2000)))
    read, tasks = sensors.parse_readings, []

    def counted(lines, *args):
        tasks.append(lines.rdd.getNumPartitions())
        assert sorted(row.line for row in lines.collect()) == sorted(
            row.line for row in read_log_directory(spark, f"{scratch}/logs").collect())
        return read(lines, *args)

    monkeypatch.setattr(sensors, "parse_readings", counted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert consolidate_log_directory(spark, f"{scratch}/logs", f"{scratch}/csv").first().num_lines == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks[0] > 3


def test_directory_to_windows(spark, scratch):
    os.makedirs(f"{scratch}/logs/done")
    for name, text in {"sensor-monitor-1.txt": _line(1, 600, 1, 2.0, " ") + "\njunk\n" + _line(1, 5, 2, 3.0, " "),
                       "sensor-monitor-2.txt": "", "sensor-monitor-x.txt": _line(9, 1, 1, 1.0, " "),
                       "done/sensor-monitor-3.txt": _line(9, 1, 1, 1.0, " ")}.items():
        with open(f"{scratch}/logs/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    summary = consolidate_log_directory(spark, f"{scratch}/logs", f"{scratch}/csv").first()
    assert (summary.num_files, summary.num_lines) == (2, 2)
    windows = monitor_log_directory(spark, f"{scratch}/logs", f"{scratch}/monitor")
    got = windows.select(F.unix_seconds("window_start"), "station_id", "max_solar_panel_current")
    # The reading at 600 keeps its windows open.
    assert sorted(map(tuple, got.collect())) == [(start, 1, 3.0) for start in range(-50, 10, 10)]


def test_sessions_equal_brute_force(spark):
    # Made-up times around midnights, before 1970 too, some of them several times.
    draw = random.Random(3)
    sent = [(draw.choice([7, 7, 8]), draw.randint(-3, 3) * 86_400 + draw.randint(-4_000, 4_000)) for _ in range(900)]
    sent += [(9, t) for t in range(0, 200_000, 600)]  # one session over three days
    for gap in (100, 600, 90_000):
        wanted = []
        for station, time in sorted(sent):
            if wanted and wanted[-1][0] == station and time - wanted[-1][2] <= gap:
                wanted[-1][2:] = time, wanted[-1][3] + 1
            else:
                wanted.append([station, time, time, 1])
        got = station_sessions(spark.createDataFrame(sent, "station_id long, time_since_epoch long"), gap)
        assert sorted(map(list, got.collect())) == wanted


def test_anomalies_compare_a_reading_with_the_three_before(spark):
    nan, inf = math.nan, math.inf
    currents = {1: [0.1, 0.2, 0.4, nan, 9.0, inf, 0.3, 0.2, 0.1, -5.0],
                2: [0.1, 0.1, 0.1, 7.0],  # no deviation, so no score
                3: [-0.0, 0.0, 1e200, 5.0, 1.0],  # squares beyond a double
                4: [1.0, 2.0, 50.0]}  # too few before
    rows = [(s, i, i, v) for s, values in currents.items() for i, v in enumerate(values)]
    readings = spark.createDataFrame(
        rows, "station_id long, sequence_number long, time_since_epoch long, solar_panel_current double")
    expected = []
    for station, values in currents.items():
        finite = [(i, v) for i, v in enumerate(values) if math.isfinite(v)]
        for at in range(3, len(finite)):
            before = [v for _, v in reversed(finite[at - 3:at])]
            (i, value), mean, squares = finite[at], (before[0] + before[1] + before[2]) / 3, 0.0
            for v in before:
                squares += (v - mean) * (v - mean)
            deviation = math.sqrt(squares / 3)
            if max(before) > min(before) and abs((value - mean) / deviation) > 2:
                expected.append((station, i, i, value, mean, deviation, (value - mean) / deviation))
    got = sorted(map(tuple, solar_current_anomalies(readings, 3, 2.0).collect()))
    assert got == expected and {row[0] for row in got} == {1}
