"""Streaming jobs: stop/restart on the same checkpoint neither loses nor repeats output."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyframe.operators.ingest import parse_readings
from tallyframe.schemas import FEED_SCHEMA
from tallyframe.streaming import feed as FS
from tallyframe.streaming import jobs, uploads

ONCE = {"availableNow": True}


@pytest.fixture()
def landing(spark, data_root, scratch):
    """The stored feed split by offset into three files, landed one run at a time."""
    feed = spark.read.parquet(os.path.join(data_root, "sf0.01", "monitor_feed.parquet"))
    bounds = feed.approxQuantile("feed_offset", [1 / 3, 2 / 3], 0.0)
    parts = [feed.where(F.col("feed_offset") <= bounds[0]),
             feed.where((F.col("feed_offset") > bounds[0]) & (F.col("feed_offset") <= bounds[1])),
             feed.where(F.col("feed_offset") > bounds[1])]
    staged = []
    for i, part in enumerate(parts):
        path = f"{scratch}/staged-{i}"
        part.coalesce(1).write.parquet(path)
        staged.append(path)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)

    def land(i: int) -> None:
        src = staged[i]
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(inbox, f"feed-{i}-{name}"))

    return feed, inbox, land


def _run_in_two_runs(spark, start, inbox, land, base, **kwargs):
    out, ck = f"{base}/out", f"{base}/ck"
    land(0)
    land(1)
    start(FS.read_feed_stream(spark, inbox, max_files_per_trigger=1), out, ck,
          trigger=ONCE, **kwargs).awaitTermination()
    land(2)
    start(FS.read_feed_stream(spark, inbox, max_files_per_trigger=1), out, ck,
          trigger=ONCE, **kwargs).awaitTermination()
    return out


def test_dedupe_stream_takes_the_smallest_and_largest_times(spark, scratch):
    fields = ",2026,4,10,0,0,0,{time},1" + ",1.0" * 10  # made-up readings
    rows = [(n, None, "x", "1" + fields.format(time=time))
            for n, time in enumerate([-2**63, 100, 100, 2**63 - 1, 105])]
    for n, part in enumerate((rows, [(9, None, "x", "1" + fields.format(time=106))])):
        spark.createDataFrame(part, FS.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        FS.start_dedupe_stream(FS.read_feed_stream(spark, f"{scratch}/in"), f"{scratch}/out",
                               f"{scratch}/ck", trigger=ONCE).awaitTermination()
    pending = FS.pending_first_messages(spark, f"{scratch}/ck")
    got = spark.read.schema(pending.schema).parquet(f"{scratch}/out").unionByName(pending)
    assert sorted(row.feed_offset for row in got.collect()) == [1, 4, 9]


def test_silence_alerts_of_a_feed_whose_minutes_are_all_open(spark, scratch):
    line = "1,2026,4,10,0,0,0,{time},1" + ",1.0" * 10  # a made-up reading
    os.makedirs(f"{scratch}/tables")
    spark.createDataFrame([(1, None, "x", line.format(time=100))], FS.FEED_SCHEMA).write.parquet(
        f"{scratch}/tables/monitor_feed.parquet")
    assert jobs.station_silence_alerts_stream(spark, f"{scratch}/tables").count() == 0


def _written(out):
    """The lines of each folder of a text sink."""
    return {name: sorted(line for part in os.listdir(f"{out}/{name}") if part[0] not in "._"
                         for line in open(f"{out}/{name}/{part}", encoding="utf-8").read().splitlines())
            for name in os.listdir(out)}


def test_text_sink_holds_each_closed_window_once(spark, landing, scratch):
    feed, inbox, land = landing
    out, table, progress = f"{scratch}/text", f"{scratch}/table", f"{scratch}/progress"

    def run_text():
        FS.start_window_text_sink(FS.read_feed_stream(spark, inbox), out, progress, prefix="max",
                                  trigger=ONCE).awaitTermination()

    for n in range(3):
        land(n)
        run_text()
        FS.start_window_stream(FS.read_feed_stream(spark, inbox), table, f"{scratch}/table-progress",
                               trigger=ONCE).awaitTermination()
    expected = {}
    for row in spark.read.parquet(table).selectExpr(
            "unix_millis(window_end) end", "station_id", "string(max_solar_panel_current) max").collect():
        expected.setdefault(f"max-{row.end}.txt", []).append(f"({row.station_id},{row.max})")
    assert _written(out) == {name: sorted(lines) for name, lines in expected.items()}
    # The last batch again, as after a crash just before its progress was saved.
    done = max((name for name in os.listdir(f"{progress}/commits") if name.isdigit()), key=int)
    for name in (done, f".{done}.crc"):
        os.remove(f"{progress}/commits/{name}")
    run_text()
    assert _written(out) == {name: sorted(lines) for name, lines in expected.items()}


def test_text_sink_by_arrival_and_with_zeros(spark, scratch):
    line = "{station},2026,4,10,0,0,0,{time},1" + ",1.0" * 7 + ",{value},1.0,1.0"  # made-up readings
    arrived = pd.Timestamp("2026-04-10", tz="UTC")
    rows = [(n, (arrived + pd.Timedelta(seconds=time)).to_pydatetime(), "x", line.format(station=station, time=time, value=value))
            for n, (station, time, value) in enumerate([
                (1, 5, "-0.0"), (1, 6, "0.0"), (1, 7, "-0.0"), (2, 5, "-0.0"), (3, 5, "NaN"), (3, 6, "1e-4"),
                (1, 5000, "1.0")])]
    spark.createDataFrame(rows, FS.FEED_SCHEMA).write.parquet(f"{scratch}/in")
    for time, start in (("event", 0), ("arrival", int(arrived.timestamp()))):
        FS.start_window_text_sink(FS.read_feed_stream(spark, f"{scratch}/in"), f"{scratch}/{time}",
                                  f"{scratch}/{time}-ck", trigger=ONCE, time=time).awaitTermination()
        assert _written(f"{scratch}/{time}") == {
            f"sensor-monitor-network.txt-{(start + end) * 1000}.txt": ["(1,0.0)", "(2,-0.0)", "(3,NaN)"]
            for end in range(10, 70, 10)}


def test_bounded_silence_alerts_equal_exact_pairs(spark, sf_dir):
    from tallyframe.plans import reference_sql

    from .compare import assert_same, duck
    expected = duck(sf_dir).execute(reference_sql.STATION_SILENCE_ALERTS_SQL).df()
    assert_same(jobs.station_silence_alerts_stream(spark, sf_dir), expected)


def test_overdue_uploads_judge_many_readings_without_python(spark, scratch):
    # Made up for the test: station 1 has no file, 2 has one in time, 3 a day too late, 4 a resent message.
    def reading(station, separator):
        return separator.join(map(str, [station, 2026, 4, 10, 0, 0, 0, 1775779200, 7, *[1.0] * 10]))

    sent = [(1, 0), (2, 0), (3, 0), (4, 0), (4, 5), (9, 80)]  # station and hour
    landed = [(2, 24), (3, 25), (9, 80)]
    start = datetime(2026, 4, 10)
    feed = [(n, start + timedelta(hours=hour), "gw", reading(station, ","))
            for n, (station, hour) in enumerate(sent)]
    files = [(f"landing/sensor-monitor-{n}.txt", start + timedelta(hours=hour), reading(station, " "))
             for n, (station, hour) in enumerate(landed)]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(f"{scratch}/monitor_feed.parquet")
    spark.createDataFrame(files, uploads.LANDED_FILES).write.parquet(f"{scratch}/landed_files.parquet")
    query = uploads.start_overdue_uploads(
        FS.read_feed_stream(spark, f"{scratch}/monitor_feed.parquet"),
        uploads.read_landed_files_stream(spark, f"{scratch}/landed_files.parquet"),
        f"{scratch}/out", f"{scratch}/progress", trigger=ONCE)
    query.awaitTermination()
    got = spark.read.schema(uploads.OVERDUE).parquet(f"{scratch}/out").collect()
    assert sorted((row["station_id"], row["arrived_at"]) for row in got) == [
        (station, start) for station in (1, 3, 4)]
    # Calling Python for each reading is too slow for a large feed.
    plan = query._jsq.explainInternal(False)
    assert "StreamingSymmetricHashJoin" in plan and "InPandas" not in plan
