"""Sensor logs: accept/reject rules, byte-exact export, audit and sliding windows.

The readings below are made up for the tests; malformed lines are
deliberately corrupted copies.
"""

from __future__ import annotations

import glob
import os

import pytest

from tallyframe.operators import readings as R
from tallyframe.operators.ingest import parse_readings
from tallyframe.plans import sensors
from tallyframe.sources.logs import read_log_directory, scan_sensor_logs
from tallyframe.sources.runs import latest_run_folder, read_latest_text

FILE_1 = [
    "1 2007 1 1 0 0 25 1167609625 2 30 30 1.5 15 868.3 4.9 3.8 12.5 3.1 1",
    "1 2007 1 1 0 0 5 1167609605 1 30 30 1.5 15 868.3 4.9 3.8 20 3.1 1",
    "1 2007 1 1 0 1 10 1167609670 3 30 30 1.5 15 868.3 4.9 3.8 0.0001 3.1 1 extra",
    "1 2007 1 1 0 0 40 1167609640 4 30 30 1.5 15 868.3 4.9 3.8 99 3.1",
    "1  2007 1 1 0 0 45 1167609645 5 30 30 1.5 15 868.3 4.9 3.8 99 3.1 1",
]
FILE_2 = [
    "2 2007 1 1 0 0 5 1167609605 1 30 30 1.5 15 868.3 4.9 3.8 7.5 Infinity 1",
    "2 2007 1 1 0 0 10 1167609610 2 30 30 1.5 15 868.3 4.9 3.8 NaN 3.1 1",
    "2.0 2007 1 1 0 0 15 1167609615 3 30 30 1.5 15 868.3 4.9 3.8 99 3.1 1",
    "2 2007 1 1 0 0 20 1167609620 4 30 30 1.5 15 868.3 4.9 3.8 nan 3.1 1",
]
DECOY = FILE_2[0]
EXPORT = [
    "1,2007,1,1,0,0,5,1167609605,1,30.0,30.0,1.5,15.0,868.3,4.9,3.8,20.0,3.1,1.0",
    "2,2007,1,1,0,0,5,1167609605,1,30.0,30.0,1.5,15.0,868.3,4.9,3.8,7.5,Infinity,1.0",
    "2,2007,1,1,0,0,10,1167609610,2,30.0,30.0,1.5,15.0,868.3,4.9,3.8,NaN,3.1,1.0",
    "1,2007,1,1,0,0,25,1167609625,2,30.0,30.0,1.5,15.0,868.3,4.9,3.8,12.5,3.1,1.0",
    "1,2007,1,1,0,1,10,1167609670,3,30.0,30.0,1.5,15.0,868.3,4.9,3.8,1.0E-4,3.1,1.0",
]
FILES = {
    "logs/sensor-monitor-1.txt": FILE_1,
    "logs/sensor-monitor-2.txt": FILE_2,
    "logs/sensor-monitor-3.txt": [],
    "logs/sensor-monitor-1x.txt": [DECOY],
    "logs/sensor-monitor-all.csv": [DECOY],
    "logs/sub/sensor-monitor-9.txt": [DECOY],
    "logs/Sensor-Monitor-4.txt": [DECOY],
}


@pytest.fixture()
def log_tables(spark, scratch):
    listing = [(p, p.rsplit("/", 1)[1], sum(len(x.encode()) + 1 for x in ls), None)
               for p, ls in FILES.items()]
    lines = [(p, i + 1, line) for p, ls in FILES.items() for i, line in enumerate(ls)]
    spark.createDataFrame(listing, "path string, file_name string, size_bytes bigint, "
                                   "modified_at timestamp").write.parquet(f"{scratch}/monitor_files.parquet")
    spark.createDataFrame(lines, "path string, line_number int, line string") \
        .write.parquet(f"{scratch}/monitor_lines.parquet")
    return scratch


def test_scan_reads_only_matching_files(spark, log_tables):
    rows = sensors.scan_sensor_logs(spark, log_tables).collect()
    assert {r.path for r in rows} == {"logs/sensor-monitor-1.txt", "logs/sensor-monitor-2.txt"}
    assert len(rows) == 9


def test_ingest_keeps_five_and_rejects_four(spark, log_tables):
    kept = sensors.ingest_sensor_logs(spark, log_tables).collect()
    rejected = sensors.rejected_sensor_lines(spark, log_tables).collect()
    assert len(kept) == 5 and len(rejected) == 4
    assert {(r.path, r.line_number) for r in rejected} == {
        ("logs/sensor-monitor-1.txt", 4), ("logs/sensor-monitor-1.txt", 5),
        ("logs/sensor-monitor-2.txt", 3), ("logs/sensor-monitor-2.txt", 4)}


def test_strict_ingest_names_an_offending_line(spark, log_tables):
    with pytest.raises(Exception, match="Invalid argument: "):
        sensors.ingest_strict_sensor_logs(spark, log_tables).collect()


def test_strict_ingest_passes_clean_input(spark):
    lines = spark.createDataFrame([(FILE_1[0],), (FILE_1[1],)], "line string")
    assert parse_readings(lines, " ", mode="strict").count() == 2


@pytest.mark.parametrize("token,ok", [
    ("5.", True), (".5", True), ("2.5E1", True), ("1.5d", True), ("+3", True), ("-Infinity", True),
    ("nan", False), ("inf", False), ("", False), ('"5"', False), ("0x1p3", False), ("1.5\t", False),
])
def test_double_field_rules(spark, token, ok):
    fields = FILE_1[1].split(" ")
    fields[16] = token
    lines = spark.createDataFrame([(" ".join(fields),)], "line string")
    assert parse_readings(lines, " ").count() == (1 if ok else 0)


@pytest.mark.parametrize("token,ok", [
    ("+7", True), ("007", True), ("2147483647", True), ("2147483648", False), ("7.0", False),
    ("٣", False), (" 7", False),
])
def test_int_field_rules(spark, token, ok):
    fields = FILE_1[1].split(" ")
    fields[1] = token
    lines = spark.createDataFrame([(" ".join(fields),)], "line string")
    assert parse_readings(lines, " ").count() == (1 if ok else 0)


def test_parse_splits_each_line_once(spark):
    lines = spark.createDataFrame([(FILE_1[0],)], "line string")
    plan = parse_readings(lines, " ")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_consolidation_export_is_byte_exact(spark, log_tables, scratch):
    summary = sensors.consolidate_sensor_logs(spark, log_tables, f"{scratch}/export").collect()[0]
    out = latest_run_folder(spark, f"{scratch}/export").replace("file:", "")
    parts = sorted(glob.glob(f"{out}/part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert text == "".join(line + "\n" for line in EXPORT)
    assert (summary.num_files, summary.num_lines, summary.size_bytes) == (3, 5, 388)
    # Running again, without any file, replaces the earlier output for its readers.
    assert read_latest_text(spark, f"{scratch}/export").count() == 5
    again = sensors.consolidate_sensor_logs(spark, log_tables, f"{scratch}/export", "none/").collect()[0]
    assert again.num_lines == 0
    assert read_latest_text(spark, f"{scratch}/export").count() == 0


def test_export_then_ingest_is_identity(spark, log_tables, scratch):
    readings = sensors.ingest_sensor_logs(spark, log_tables)
    out = f"{scratch}/roundtrip"
    sensors.write_readings_csv(readings, out)
    back = parse_readings(spark.read.text(out).withColumnRenamed("value", "line"), ",")
    assert sorted(map(str, back.collect())) == sorted(map(str, readings.collect()))


def test_positions_follow_time_order(spark, log_tables):
    rows = sensors.sort_readings_by_time(spark, log_tables).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [(r.time_since_epoch, r.station_id) for r in rows] == [
        (1167609605, 1), (1167609605, 2), (1167609610, 2), (1167609625, 1), (1167609670, 1)]


def test_sliding_maximum_gives_twenty_windows(spark, log_tables):
    rows = R.sliding_window_max(sensors.ingest_sensor_logs(spark, log_tables)).collect()
    base = 1167609600
    got = {(r.station_id, int(r.window_end.timestamp()) - base): r.max_solar_panel_current for r in rows}
    expected = {}
    for end in (10, 20, 30, 40, 50, 60):
        expected[(1, end)] = 20.0
    for end in (70, 80):
        expected[(1, end)] = 12.5
    for end in (90, 100, 110, 120, 130):
        expected[(1, end)] = 0.0001
    expected[(2, 10)] = 7.5
    assert len(rows) == 20
    for key, value in expected.items():
        assert got[key] == value
    for end in (20, 30, 40, 50, 60, 70):
        assert got[(2, end)] != got[(2, end)]  # NaN wins the maximum


def test_real_directory_reader(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(folder, "sub"))
    for path, lines in FILES.items():
        full = os.path.join(scratch, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    rows = read_log_directory(spark, folder).collect()
    assert len(rows) == 9
    assert {os.path.basename(r.path) for r in rows} == {"sensor-monitor-1.txt", "sensor-monitor-2.txt"}
    assert max(r.line_number for r in rows) == 5


def test_scan_predicate_reaches_the_parquet_scan(spark, log_tables):
    lines = spark.read.parquet(f"{log_tables}/monitor_lines.parquet")
    plan = scan_sensor_logs(lines)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan


def test_incremental_ingest_reads_each_file_once(spark, log_tables, scratch):
    from tallyframe.streaming import logs as LS
    files = spark.read.parquet(f"{log_tables}/monitor_files.parquet")
    lines = spark.read.parquet(f"{log_tables}/monitor_lines.parquet")
    target = f"{scratch}/incremental"
    taken = []
    while True:
        n = LS.ingest_new_log_files(files, lines, target, max_files=1)
        if n == 0:
            break
        taken.append(n)
    assert taken == [1, 1, 1]  # two files with lines and one empty file
    got = LS.read_consolidated(spark, target)
    assert got.count() == 5
    assert got.select("path", "line_number").distinct().count() == 5
    # A later run finds nothing new and adds nothing.
    assert LS.ingest_new_log_files(files, lines, target) == 0
    assert LS.read_consolidated(spark, target).count() == 5


def test_real_directory_line_ends(spark, scratch):
    folder = os.path.join(scratch, "ends")
    os.makedirs(folder)
    contents = {
        "sensor-monitor-1.txt": "a\r\nb",        # CRLF, no final newline
        "sensor-monitor-2.txt": "c\n\nd\n",       # an empty line in the middle
        "sensor-monitor-3.txt": "",               # empty file: no lines
    }
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = sorted((os.path.basename(r.path), r.line_number, r.line)
                  for r in read_log_directory(spark, folder).collect())
    assert rows == [("sensor-monitor-1.txt", 1, "a"), ("sensor-monitor-1.txt", 2, "b"),
                    ("sensor-monitor-2.txt", 1, "c"), ("sensor-monitor-2.txt", 2, ""),
                    ("sensor-monitor-2.txt", 3, "d")]


def test_log_directory_stream_reads_each_new_file_once(spark, scratch):
    from tallyframe.streaming import logs as LS
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)

    def land(name, lines):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))

    out, ck = f"{scratch}/stream-out", f"{scratch}/stream-ck"
    land("sensor-monitor-1.txt", FILE_1)
    land("sensor-monitor-1x.txt", [DECOY])
    LS.start_log_directory_stream(spark, folder, out, ck).awaitTermination()
    land("sensor-monitor-2.txt", FILE_2)
    LS.start_log_directory_stream(spark, folder, out, ck).awaitTermination()
    rows = LS.read_log_directory_output(spark, out).collect()
    assert sorted((os.path.basename(r.path), r.line_number) for r in rows) == [
        ("sensor-monitor-1.txt", 1), ("sensor-monitor-1.txt", 2), ("sensor-monitor-1.txt", 3),
        ("sensor-monitor-2.txt", 1), ("sensor-monitor-2.txt", 2)]


def test_sliding_windows_use_more_tasks_for_more_readings(spark, monkeypatch):
    monkeypatch.setattr(R, "READINGS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("id * 10 time_since_epoch", "id % 3 station_id",
                                        "double(id) solar_panel_current")
    windows = R.sliding_window_max(rows)
    assert windows.rdd.getNumPartitions() == 51
    assert windows.count() == windows.select("window_start", "station_id").distinct().count() == 15_009


@pytest.mark.parametrize("window, slide", [(60, 10), (25, 10), (10, 10)])
def test_sliding_windows_need_one_shuffle(spark, window, slide):
    # Copies, times before 1970 and windows at the border of two stretches of time.
    times = [*range(-1300, 1300, 7), *range(-1300, 1300, 7), 10**10]
    rows = [(t, i % 2, float(i * 37 % 101)) for i, t in enumerate(times)] + [(2**62, 1, 5.0)]
    wanted = {}
    for time, station, current in rows[:-1]:  # no timestamp can hold the last one's time
        for start in range(time - time % slide, time - window, -slide):
            wanted[start, station] = max(current, wanted.get((start, station), 0.0))
    readings = spark.createDataFrame(rows, "time_since_epoch long, station_id long, solar_panel_current double")
    found = R.sliding_window_max(readings, None, f"{window} seconds", f"{slide} seconds")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = found.selectExpr("unix_seconds(window_start) s", "station_id", "max_solar_panel_current m",
                           "unix_seconds(window_end) e").collect()
    assert len(got) == len(wanted) and {(r.s, r.station_id): r.m for r in got} == wanted
    assert all(r.e == r.s + window for r in got)
