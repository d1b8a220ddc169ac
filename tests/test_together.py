"""As-of joins, shared silences, voltage levels and shared fashions against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from tallyframe.operators.levels import battery_voltage_levels, cheapest_periods
from tallyframe.operators.together import stations_silent_together, with_last_log_reading

READINGS = "station_id long, sequence_number long, time_since_epoch long, solar_panel_current double"
NAMES = "id int, name string, year int, gender string, state string, births int"


def test_last_log_reading_with_a_busy_station(spark):
    draw = random.Random(1)
    logged = [(7 if n % 3 else draw.randrange(5), n, draw.randrange(300), float(n)) for n in range(500)]
    logged += [(9, 1, -2**63, 1.0), (9, 2, 2**63 - 1, float("inf"))]
    sent = [(7 if n % 2 else draw.randrange(7), n, draw.randrange(-20, 320), float(n), n) for n in range(400)]
    sent += [(9, 5, 2**63 - 1, 2.0, 400), (9, 5, 0, 2.0, 401), (9, 5, 0, 2.0, 402)]
    found = with_last_log_reading(spark.createDataFrame(sent, READINGS + ", feed_offset long"),
                                  spark.createDataFrame(logged, READINGS)).collect()
    expected = []
    for station, _, time, value, offset in sent:
        last = max(((t, s, v) for other, s, t, v in logged if other == station and t <= time),
                   default=(None, None, None))
        expected.append((offset, station, time, value, *last))
    assert sorted(map(tuple, found)) == expected
    nothing = with_last_log_reading(spark.createDataFrame(sent, READINGS + ", feed_offset long"),
                                    spark.createDataFrame([], READINGS))
    assert nothing.where("log_time is null").count() == len(sent)


def test_silences_of_several_stations(spark):
    draw = random.Random(2)
    rows = [(station, n, draw.randrange(0, 400, 10), 1.0) for station in range(6) for n in range(12)]
    rows += [(0, 99, 400, 1.0), (1, 99, 400, 1.0), (2, 1, 460, 1.0), (0, 100, 460, 1.0)]
    silent = Counter()
    for station in range(6):
        times = sorted({t for other, _, t, _ in rows if other == station})
        silent.update(s for a, b in zip(times, times[1:]) if b - a > 30 for s in range(a, b))
    expected = []
    for count, seconds in itertools.groupby(range(0, 500), lambda s: silent[s]):
        seconds = list(seconds)
        if count:
            expected.append((seconds[0], seconds[-1] + 1, count))
    got = stations_silent_together(spark.createDataFrame(rows, READINGS), gap=30)
    assert sorted(map(tuple, got.collect())) == expected
    ends = spark.createDataFrame([(1, 1, -2**63, 1.0), (1, 2, 2**63 - 1, 1.0)], READINGS)
    assert [tuple(row) for row in stations_silent_together(ends).collect()] == [(-2**63, 2**63 - 1, 1)]


@pytest.mark.parametrize("seed", range(25))
def test_periods_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    values = 3 + np.round(rng.standard_normal(rng.integers(1, 10)), 1) * 0.3

    def price(starts):
        parts = np.split(values, starts[1:])
        return sum(((part - part.mean())**2).sum() + 0.05 for part in parts)

    every = [[0, *cut] for size in range(len(values))
             for cut in itertools.combinations(range(1, len(values)), size)]
    assert price(cheapest_periods(values, 0.05)) == pytest.approx(min(map(price, every)), rel=1e-9)


def test_levels_find_shifts_and_none_in_flat_series(spark):
    rows = [(1, day * 86_400 + n, 4.1 if day < 3 else 3.6) for day in range(-3, 9) for n in (0, 500)]
    rows += [(2, day * 86_400, 3.9) for day in range(50)] + [(3, 0, float("nan")), (2, 10, float("inf"))]
    got = battery_voltage_levels(spark.createDataFrame(
        rows, "station_id long, time_since_epoch long, primary_buffer_voltage double")).collect()
    assert sorted((*row[:4], round(row[4], 6)) for row in got) == [
        (1, -3, 2, 6, 4.1), (1, 3, 8, 6, 3.6), (2, 0, 49, 50, 3.9)]
