"""Periods of steady voltage in the history of each station's battery."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = "station_id long, first_day long, last_day long, days long, level double"


def cheapest_periods(values: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest division start.

    A period costs the squared differences from its mean, plus ``penalty``. The
    cheapest division of the first n values ends in a period that starts right
    after the cheapest division of fewer ones. A start is given up once another
    one is cheaper even without its penalty, because it then stays so.
    """
    values = values - values.mean()
    total, squares = (np.append(0, np.cumsum(x)) for x in (values, values**2))
    cost, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    cost[0] = -penalty
    open_ = np.zeros(1, int)
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[open_] - (total[end] - total[open_])**2 / (end - open_)
        found = cost[open_] + np.maximum(spread, 0)
        best = int(np.argmin(found))
        cost[end], start[end] = found[best] + penalty, open_[best]
        open_ = np.append(open_[~(found > cost[end])], end)
    starts, end = [], len(values)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def battery_voltage_levels(deduped: DataFrame, penalty: float = 0.05) -> DataFrame:
    """Each station's days in periods of steady primary voltage, with each period's mean.

    A day's value is the mean of its finite voltages; days without any are left
    out. One task handles the days, not the readings, of a station.
    """
    time, voltage = F.col("time_since_epoch"), F.col("primary_buffer_voltage")
    day = F.expr("time_since_epoch div 86400") - F.when(
        (time < 0) & (F.pmod(time, F.lit(86400)) != 0), 1).otherwise(0)
    days = (deduped.where(~F.isnan(voltage) & (F.abs(voltage) != float("inf")))
            .groupBy("station_id", day.alias("day")).agg(F.avg(voltage).alias("voltage")))

    def divide(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("day", ignore_index=True)
        starts = cheapest_periods(station["voltage"].to_numpy(), penalty)
        periods = station.groupby(np.searchsorted(starts, station.index, "right"))
        return periods.agg(station_id=("station_id", "first"), first_day=("day", "first"),
                           last_day=("day", "last"), days=("day", "size"), level=("voltage", "mean"))

    return days.groupBy("station_id").applyInPandas(divide, LEVELS)
