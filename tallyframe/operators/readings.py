"""Analytics over typed sensor readings.

Readings come from :func:`tallyframe.operators.ingest.parse_readings`.
Event time is ``time_since_epoch`` in UTC seconds; the six calendar fields
are only compared with it, never used as time. Hour and day boundaries are
computed with integer arithmetic on the epoch seconds, so no result depends
on the session time zone.

Doubles follow Spark's ordering: NaN is larger than every number, Infinity
included, and -0.0 equals 0.0 in comparisons and grouping.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.sequential import preceding_values
from tallyframe.schemas import READING_COLUMNS
from tallyframe.session import checkpoint_root

TIME_ORDER = ["time_since_epoch", "station_id", "sequence_number"]


#: Timestamps count microseconds in 64 bits; a day is left for windows.
LAST_SECOND = 2**63 // 10**6 - 86_400
READINGS_PER_TASK = 150_000  # on average, where sliding windows are formed
WINDOWS_PER_STRETCH = 20  # one reading in so many is sent to two tasks


def sort_readings_by_time(readings: DataFrame) -> DataFrame:
    """A distributed sort by time, then station and sequence number.

    Planned as a range exchange plus a sort within each partition, so the
    output is split over many tasks and no record is gathered in one place.
    """
    return readings.orderBy(*TIME_ORDER)


def with_positions(sorted_readings: DataFrame, order: list[str] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``position``: each row's 1-based place in the given order.

    The rows are range-partitioned and sorted, and the result is
    checkpointed so that the row order behind the positions is fixed. Each
    slice numbers its rows locally; a slice's offset is the number of rows
    in earlier slices, computed from one count per partition (a table that
    grows with the partition count, not with the data) and broadcast.
    """
    order = order or TIME_ORDER
    spark = sorted_readings.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (sorted_readings.repartitionByRange(parts, *order).sortWithinPartitions(*order)
             .select("*", F.spark_partition_id().alias("_slice"),
                     (F.monotonically_increasing_id()
                      - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_row")))
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_slice", F.coalesce(
        F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_slice")
            .select((F.col("_offset") + F.col("_row") + 1).alias("position"),
                    *[c for c in sorted_readings.columns]))


def reading_csv_line(prefix: str = "") -> Column:
    """The 19 fields joined by commas, doubles as Java prints them.

    Casting a double to string yields the shortest round-trip digits with at
    least one decimal, in E notation below 1e-3 and from 1e7 on (``30.0``,
    ``1.0E-4``, ``1.2E7``, ``NaN``, ``Infinity``).
    """
    return F.concat_ws(",", *[F.col(prefix + c).cast("string") for c in READING_COLUMNS])


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per (station_id, sequence_number).

    Among copies the earliest time wins, then the smallest path and line
    number. ``min`` over a struct picks that row in a hash aggregate with a
    map-side partial step, so many copies of one reading are combined in
    their own tasks before the shuffle.
    """
    others = [c for c in READING_COLUMNS if c not in ("station_id", "sequence_number")]
    best = F.min(F.struct(F.col("time_since_epoch").alias("_t"), F.col("path").alias("_p"),
                          F.col("line_number").alias("_l"),
                          *[F.col(c) for c in others])).alias("_best")
    picked = readings.groupBy("station_id", "sequence_number").agg(best)
    return picked.select(*[F.col(c) if c in ("station_id", "sequence_number")
                           else F.col("_best." + c).alias(c) for c in READING_COLUMNS])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """(station, sequence) pairs on several valid lines, with distinct versions.

    Two aggregates: first by all 19 values (grouping treats NaN as equal to
    NaN and -0.0 as 0.0), then by the pair.
    """
    versions = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("station_id", "sequence_number").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"),
        F.min("time_since_epoch").alias("first_time"),
        F.max("time_since_epoch").alias("last_time"))
        .where(F.col("copies") >= 2))


def calendar_epoch_mismatch(readings: DataFrame) -> DataFrame:
    """Readings whose calendar fields disagree with their epoch seconds in UTC.

    The calendar fields are turned into epoch seconds with an explicit UTC
    zone; out-of-range fields (month 13, second 60, February 30) make no
    valid time, so the offset is null and the row is reported, as is an offset
    beyond 64 bits.
    """
    in_range = ((F.col("month").between(1, 12)) & (F.col("day").between(1, 31))
                & (F.col("hour").between(0, 23)) & (F.col("minute").between(0, 59))
                & (F.col("second").between(0, 59)))
    as_time = F.expr("try_make_timestamp(year, month, day, hour, minute, second, 'UTC')")
    cal_seconds = F.when(in_range, F.unix_seconds(as_time))
    offset = F.try_subtract(cal_seconds, F.col("time_since_epoch"))
    return (readings.select("path", "line_number", "station_id", "time_since_epoch",
                            "sequence_number", offset.alias("offset_seconds"))
            .where(F.col("offset_seconds").isNull() | (F.col("offset_seconds") != 0)))


def has_timestamp() -> Column:
    """Whether a timestamp can hold the reading's time and the windows around it."""
    return F.col("time_since_epoch").between(-LAST_SECOND, LAST_SECOND)


def event_timestamp() -> Column:
    """The reading's time as a timestamp, or null if none can hold it."""
    return F.when(has_timestamp(), F.timestamp_seconds("time_since_epoch"))


def station_hourly_stats(readings: DataFrame) -> DataFrame:
    """Count, min/max/mean of solar current and mean primary voltage per station-hour."""
    t = F.col("time_since_epoch")
    return readings.where(has_timestamp()).groupBy("station_id", (t - F.pmod(t, F.lit(3600))).alias("_h")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("solar_panel_current").alias("min_solar_panel_current"),
        F.max("solar_panel_current").alias("max_solar_panel_current"),
        F.avg("solar_panel_current").alias("mean_solar_panel_current"),
        F.avg("primary_buffer_voltage").alias("mean_primary_buffer_voltage"),
    ).select("station_id", F.timestamp_seconds("_h").alias("hour_start"), "readings",
             "min_solar_panel_current", "max_solar_panel_current",
             "mean_solar_panel_current", "mean_primary_buffer_voltage")


def station_daily_peak(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: the largest non-NaN current and when it first occurred."""
    t = F.col("time_since_epoch")
    day = (t - F.pmod(t, F.lit(86400))) / F.lit(86400)
    # ``~x`` orders numbers downwards like ``-x``, and has a value for the smallest one too.
    peak = F.max(F.struct(F.col("solar_panel_current").alias("v"), F.bitwise_not(t).alias("not_t"),
                          F.bitwise_not("sequence_number").alias("not_s")))
    return (readings.where(has_timestamp() & ~F.isnan("solar_panel_current"))
            .groupBy("station_id", day.alias("_d")).agg(peak.alias("_p"))
            .select("station_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
                    F.col("_p.v").alias("peak_value"), F.bitwise_not("_p.not_t").alias("peak_time"),
                    F.bitwise_not("_p.not_s").alias("peak_sequence_number")))


def station_sessions(readings: DataFrame, gap: int = 600) -> DataFrame:
    """Reporting sessions: runs of readings with no silence longer than ``gap`` seconds.

    Copies at the same time are first counted together. A day of a station then
    has 86,400 times at most, however many readings it sends, and is cut into
    sessions on its own. Only these are put in order for a whole station, to
    join those that go on from one day to the next: with ten minutes' silence
    between them, there are at most 144 a day.
    """
    times = (readings.groupBy("station_id", "time_since_epoch").agg(F.count(F.lit(1)).alias("readings"))
             .withColumn("day", F.expr("time_since_epoch div 86400"))
             .select("station_id", "day", F.col("time_since_epoch").alias("session_start"),
                     F.col("time_since_epoch").alias("session_end"), "readings"))
    days = _joined_sessions(times, gap, "station_id", "day")
    return _joined_sessions(days, gap, "station_id").select(
        "station_id", "session_start", "session_end", "readings")


def _joined_sessions(parts: DataFrame, gap: int, *keys: str) -> DataFrame:
    """Join sessions of equal ``keys`` that lie at most ``gap`` seconds apart."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    silence = F.try_subtract("session_start", F.lag("session_end").over(order))  # null: none before, or too wide
    numbered = parts.withColumn("_new", F.when(silence <= gap, 0).otherwise(1)).withColumn(
        "_session", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"))


def missing_sequence_numbers(readings: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct sequence numbers of each station.

    ``missing`` is null where a gap is too wide for 64 bits.
    """
    seqs = readings.select("station_id", "sequence_number").distinct()
    prev = preceding_values(seqs, "station_id", ["sequence_number"], "sequence_number", 1)
    a = F.col("sequence_number_prev_1")
    b = F.col("sequence_number")
    start = F.try_add(a, F.lit(1))
    return (prev.where(a.isNotNull() & (b > start))
            .select("station_id", start.alias("gap_start"), F.try_subtract(b, F.lit(1)).alias("gap_end"),
                    F.try_subtract(b, start).alias("missing")))


def solar_current_anomalies(deduped: DataFrame, n: int = 20, threshold: float = 4.0) -> DataFrame:
    """Readings far (|z| > threshold) from the mean of the station's previous n values.

    Only finite currents take part. The n previous values come from the
    skew-safe ordered scan; mean and population standard deviation are
    then plain column arithmetic.

    The mean comes out of a one-row ``explode``. The optimizer copies a filter's
    expressions below the columns they use, so the mean would otherwise be computed
    again for each of the n values that the deviation compares with it.
    """
    finite = deduped.where(~F.isnan("solar_panel_current")
                           & (F.abs(F.col("solar_panel_current")) != F.lit(float("inf"))))
    base = finite.select("station_id", "sequence_number", "time_since_epoch",
                         F.col("solar_panel_current").alias("value"))
    prev = preceding_values(base, "station_id", ["time_since_epoch", "sequence_number"], "value", n)
    kept = ["station_id", "sequence_number", "time_since_epoch", "value"]
    previous = [F.col(f"value_prev_{k}") for k in range(1, n + 1)]
    values, mean, size = F.array(*previous), F.col("window_mean"), F.lit(float(n))
    # Equal values have no deviation, whatever rounding leaves of it.
    varied = prev.where((F.col("_available") == n) & (F.array_max(values) > F.array_min(values)))
    with_mean = varied.select(*kept, *previous, F.explode(F.array(
        sum(previous, F.lit(0.0)) / size)).alias("window_mean"))
    squares = sum(((x - mean) * (x - mean) for x in previous), F.lit(0.0))
    scored = with_mean.select(*kept, "window_mean", F.sqrt(squares / size).alias("window_std"))
    z = F.try_divide(F.col("value") - mean, F.col("window_std"))  # null without a deviation
    return scored.withColumn("z", z).where(F.abs(F.col("z")) > threshold)


def project_station_current(readings: DataFrame) -> DataFrame:
    """Narrow readings to the stream's key and measure."""
    return readings.select("station_id", "solar_panel_current")


def sliding_window_max(readings: DataFrame, time_col: Column | None = None,
                       window: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Per station, the maximum solar current in each sliding event-time window.

    Windows are [start, start + window) with starts aligned to multiples of
    the slide since the epoch. NaN is above every number, 0.0 above -0.0.
    The three needed columns are written to the checkpoint folder first, so that
    the number of partitions can follow the number of readings.
    """
    ts = time_col if time_col is not None else event_timestamp()
    checkpoint_root(readings.sparkSession)
    timed = readings.select(ts.alias("_ts"), "station_id", "solar_panel_current").checkpoint(eager=True)
    return windowed_max(timed, "_ts", window, slide, timed.count() // READINGS_PER_TASK + 1)


def windowed_max(timed: DataFrame, time_col: str, window: str, slide: str,
                 partitions: int | None = None) -> DataFrame:
    """The maxima of :func:`sliding_window_max`, for tables and streams alike.

    A reading lies in window/slide windows. So that only few rows are copied to
    all of them, readings are first reduced to one maximum for each station and
    slide; where slides do not fill a window exactly, readings are copied.

    With ``partitions``, readings are dealt to so many tasks by station and stretch
    of time, which bounds what a task holds. This is the only shuffle: a stretch has
    all windows that start in it, and the few readings whose windows start in two
    stretches are sent to both. Streams go without.
    """
    width, step = (pd.Timedelta(length) // pd.Timedelta(microseconds=1) for length in (window, slide))

    def stretch(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(width * WINDOWS_PER_STRETCH))

    keys = ["station_id"]
    if partitions:
        keys, time = ["station_id", "_stretch"], F.unix_micros(time_col)
        timed = timed.withColumn("_stretch", F.explode(F.sequence(
            stretch(time - width), stretch(time)))).repartition(partitions, *keys)
    current = F.col("solar_panel_current")
    rows = timed.select(time_col, *keys, current.alias("_max"),
                        F.when(current == 0, current.cast("string") == "0.0").alias("_above"))
    largest = [F.max("_max").alias("_max"), F.max("_above").alias("_above")]
    if width % step == 0:
        rows = rows.groupBy(F.window(time_col, slide).alias("_slide"), *keys).agg(*largest)
        time_col = "_slide"
    if partitions:
        # Spark shuffles again after its own sliding windows, but not after an explode.
        time = F.unix_micros("_slide.start" if time_col == "_slide" else time_col)
        first, last = (t - F.pmod(t, F.lit(step)) for t in (time - width, time))
        start = F.col("_start")
        rows = (rows.withColumn("_start", F.explode(F.sequence(first + step, last, F.lit(step))))
                .where(stretch(start) == F.col("_stretch")))
        largest_in = rows.groupBy(start, *keys).agg(*largest).withColumn("w", F.struct(
            F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + width).alias("end")))
    else:
        largest_in = rows.groupBy(F.window(time_col, window, slide).alias("w"), *keys).agg(*largest)
    # Not written as literals, because the optimizer takes 0.0 and -0.0 for the same value.
    zero = F.when(F.col("_above"), F.abs("_max")).otherwise(-F.abs("_max"))
    return largest_in.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "station_id",
        F.when(F.col("_max") == 0, zero).otherwise(F.col("_max")).alias("max_solar_panel_current"))


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, qs: list[float],
                     out_col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with rank error about 1/accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per group; the
    partial summaries are combined after the shuffle, so a hot group costs
    no more memory than a small one.
    """
    per = df.groupBy(group_col).agg(
        F.percentile_approx(value_col, qs, accuracy).alias("_qv"))
    return per.select(group_col, F.posexplode("_qv").alias("_i", out_col)).select(
        group_col, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        out_col)



def station_daily_charge(deduped: DataFrame, max_gap: int = 600) -> DataFrame:
    """Charge collected by each station's solar panel per UTC day, in mA·h.

    The current is integrated with the trapezoid rule between consecutive
    finite readings of a station that fall on the same UTC day and are at
    most ``max_gap`` seconds apart; longer silences count as no data rather
    than as a straight line. ``covered_seconds`` is the time spanned by the
    integrated intervals. The previous reading comes from the skew-safe
    ordered scan, so a busy station is split over many tasks. Times that no
    timestamp can hold have no day and are left out.
    """
    finite = deduped.where(has_timestamp() & ~F.isnan("solar_panel_current")
                           & (F.abs(F.col("solar_panel_current")) != F.lit(float("inf"))))
    t = F.col("time_since_epoch")
    day = (t - F.pmod(t, F.lit(86400))) / F.lit(86400)
    joined = preceding_values(
        finite.select("station_id", "time_since_epoch", "sequence_number",
                      F.col("time_since_epoch").alias("t"), F.col("solar_panel_current").alias("v")),
        "station_id", ["time_since_epoch", "sequence_number"], ["t", "v"], 1)
    dt = F.col("t") - F.col("t_prev_1")
    prev_day = (F.col("t_prev_1") - F.pmod(F.col("t_prev_1"), F.lit(86400))) / F.lit(86400)
    usable = F.col("t_prev_1").isNotNull() & (dt <= max_gap) & (prev_day == day)
    area = F.when(usable, (F.col("v") + F.col("v_prev_1")) / 2.0 * dt / 3600.0)
    return joined.groupBy("station_id", day.cast("int").alias("_d")).agg(
        F.coalesce(F.sum(area), F.lit(0.0)).alias("charge_mah"),
        F.coalesce(F.sum(F.when(usable, dt)), F.lit(0)).cast("bigint").alias("covered_seconds"),
        F.count(F.lit(1)).alias("readings"),
    ).select("station_id", F.date_from_unix_date("_d").alias("day"), "charge_mah",
             "covered_seconds", "readings")


def station_battery_daily(readings: DataFrame, low_voltage: float = 3.6) -> DataFrame:
    """Per station and UTC day: buffer-battery voltages and low-voltage readings.

    Minimum and mean of the primary and secondary buffer voltages (NaN values
    are left out) and how many readings had the primary buffer below
    ``low_voltage`` volts: a battery that drains overnight shows up as a low
    minimum and a growing low count. Times that no timestamp can hold have no day
    and are left out.
    """
    t = F.col("time_since_epoch")
    day = ((t - F.pmod(t, F.lit(86400))) / F.lit(86400)).cast("int")
    p = F.when(~F.isnan("primary_buffer_voltage"), F.col("primary_buffer_voltage"))
    s2 = F.when(~F.isnan("secondary_buffer_voltage"), F.col("secondary_buffer_voltage"))
    return readings.where(has_timestamp()).groupBy("station_id", day.alias("_d")).agg(
        F.min(p).alias("min_primary_voltage"), F.avg(p).alias("mean_primary_voltage"),
        F.min(s2).alias("min_secondary_voltage"), F.avg(s2).alias("mean_secondary_voltage"),
        F.count(F.when(p < low_voltage, 1)).alias("low_primary_readings"),
        F.count(F.lit(1)).alias("readings"),
    ).select("station_id", F.date_from_unix_date("_d").alias("day"), "min_primary_voltage",
             "mean_primary_voltage", "min_secondary_voltage", "mean_secondary_voltage",
             "low_primary_readings", "readings")


def resample_solar_current(readings: DataFrame, slot: int = 600, most_filled: int = 5) -> DataFrame:
    """Per station, the mean solar current of each ``slot`` seconds, with short gaps filled.

    Up to ``most_filled`` slots in a row without finite readings get values on
    the straight line between their neighbours, and 0 ``readings``. The window
    runs over slots, not readings, so a busy station costs no more than others.
    """
    time, value = F.col("time_since_epoch"), F.col("solar_panel_current")
    means = (readings.where(~F.isnan(value) & (F.abs(value) != float("inf")))
             .groupBy("station_id", F.try_subtract(time, F.pmod(time, F.lit(slot))).alias("slot_start"))
             .agg(F.avg(value).alias("_mean"), F.count(F.lit(1)).alias("_readings"))
             .where(F.col("slot_start").isNotNull()))  # starts before the smallest 64-bit time
    by_time = Window.partitionBy("station_id").orderBy("slot_start")
    steps = F.try_subtract(F.lead("slot_start").over(by_time), F.col("slot_start")) / slot
    filled = F.when(steps <= most_filled + 1, steps.cast("int") - 1).otherwise(0)
    return (means.withColumn("_next", F.lead("_mean").over(by_time))
            .withColumn("_filled", filled)
            .withColumn("_step", F.explode(F.sequence(F.lit(0), "_filled")))
            .select("station_id", (F.col("slot_start") + F.col("_step") * slot).alias("slot_start"),
                    F.when(F.col("_step") == 0, F.col("_mean")).otherwise(
                        F.col("_mean") + (F.col("_next") - F.col("_mean"))
                        * F.col("_step") / (F.col("_filled") + 1)).alias("solar_panel_current"),
                    F.when(F.col("_step") == 0, F.col("_readings")).otherwise(0).alias("readings")))
