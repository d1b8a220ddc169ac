"""Reference SQL (DuckDB dialect) for the jobs in ``names.py`` and ``sensors.py``.

Each constant states, independently of Spark, what one job returns over
views named after the stored tables (``name_lines``, ``monitor_files``,
``monitor_lines``, ``monitor_feed``). The tests run both and compare.
The parse rules are restated here with DuckDB's own functions.
"""

from __future__ import annotations

from tallyframe.schemas import READING_FIELDS

_INT = "[+-]?[0-9]+"
_DOUBLE = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _typed(token: str, type_name: str) -> str:
    if type_name == "double":
        return (f"CASE WHEN regexp_full_match({token}, '{_DOUBLE}') THEN "
                f"TRY_CAST(replace(regexp_replace({token}, '[fFdD]$', ''), '+', '') AS DOUBLE) END")
    if type_name == "string":
        return token
    return (f"CASE WHEN regexp_full_match({token}, '{_INT}') THEN "
            f"TRY_CAST({token} AS {_DUCK_TYPES[type_name]}) END")


def _reading_select(source: str, sep: str, keep: str) -> str:
    fields = ",\n       ".join(f"{_typed(f'f[{i + 1}]', t)} AS {n}"
                               for i, (n, t) in enumerate(READING_FIELDS))
    return f"SELECT {keep}, line, {fields}\nFROM (SELECT *, string_split(line, '{sep}') AS f FROM {source})"


_READING_VALID = " AND ".join(f"{n} IS NOT NULL" for n, _ in READING_FIELDS)
_MATCHING = r"regexp_full_match(path, 'logs/sensor-monitor-[0-9]+\.txt')"

# Typed log lines of matching files with validity; CTE body.
LOG_PARSE_CTE = f"""
scanned AS (SELECT path, line_number, line FROM monitor_lines WHERE {_MATCHING}),
log_parsed AS ({_reading_select('scanned', ' ', 'path, line_number')}),
log_readings AS (SELECT * FROM log_parsed WHERE {_READING_VALID})
"""

FEED_PARSE_CTE = f"""
feed_parsed AS ({_reading_select('monitor_feed', ',', 'feed_offset, arrived_at, sender')}),
feed_readings AS (SELECT * FROM feed_parsed WHERE {_READING_VALID})
"""

NAME_PARSE_CTE = f"""
name_parts AS (SELECT line_no, line, string_split(line, ',') AS f FROM name_lines),
name_typed AS (
  SELECT line_no, line, {_typed('f[1]', 'int')} AS id, f[2] AS name, {_typed('f[3]', 'int')} AS year,
         f[4] AS gender, f[5] AS state, {_typed('f[6]', 'int')} AS births
  FROM name_parts),
records AS (
  SELECT * FROM name_typed
  WHERE id IS NOT NULL AND year IS NOT NULL AND births IS NOT NULL AND gender IN ('M', 'F')
    AND name IS NOT NULL AND state IS NOT NULL)
"""


def _names(body: str) -> str:
    return "WITH " + NAME_PARSE_CTE.strip() + ",\n" + body.strip()


def _logs(body: str) -> str:
    return "WITH " + LOG_PARSE_CTE.strip() + ",\n" + body.strip()


def _feed(body: str) -> str:
    return "WITH " + FEED_PARSE_CTE.strip() + ",\n" + body.strip()


_READING_COLS = ", ".join(n for n, _ in READING_FIELDS)

INGEST_NAME_RECORDS_SQL = _names(
    "q AS (SELECT line_no, id, name, year, gender, state, births FROM records) SELECT * FROM q")
REJECTED_NAME_LINES_SQL = _names(
    "q AS (SELECT line_no, line FROM name_typed WHERE line_no NOT IN (SELECT line_no FROM records)) "
    "SELECT * FROM q")
BIRTHS_BY_NAME_SQL = _names(
    "q AS (SELECT name, CAST(sum(births) AS BIGINT) AS births FROM records GROUP BY name) SELECT * FROM q")
BIRTHS_BY_STATE_SQL = _names(
    "q AS (SELECT state, CAST(sum(births) AS BIGINT) AS births FROM records GROUP BY state) SELECT * FROM q")
BIRTHS_BY_YEAR_SQL = _names(
    "q AS (SELECT year, CAST(sum(births) AS BIGINT) AS births FROM records GROUP BY year) "
    "SELECT * FROM q ORDER BY year")
LEAST_POPULAR_NAME_SQL = _names(
    "q AS (SELECT name, CAST(sum(births) AS BIGINT) AS births FROM records WHERE gender = 'M' "
    "GROUP BY name) SELECT * FROM q ORDER BY births, name LIMIT 1")
TOP_NAMES_SQL = _names(
    "t AS (SELECT name, CAST(sum(births) AS BIGINT) AS births FROM records WHERE gender = 'F' "
    "GROUP BY name) SELECT CAST(row_number() OVER (ORDER BY births DESC, name) AS INTEGER) AS rank, "
    "name, births FROM t ORDER BY births DESC, name LIMIT 10")
TOP_STATE_SQL = _names(
    "t AS (SELECT state, CAST(sum(births) AS BIGINT) AS births FROM records GROUP BY state) "
    "SELECT * FROM t ORDER BY births DESC, state LIMIT 1")
TOP_STATE_IN_YEAR_SQL = _names(
    "t AS (SELECT state, CAST(sum(births) AS BIGINT) AS births FROM records WHERE year = 1948 "
    "GROUP BY state) SELECT * FROM t ORDER BY births DESC, state LIMIT 1")
NAME_SHARE_BY_YEAR_SQL = _names("""
t AS (SELECT year, CAST(sum(CASE WHEN name = 'Lucy' THEN births END) AS BIGINT) AS name_births,
             count(CASE WHEN name = 'Lucy' THEN 1 END) AS n,
             CAST(sum(births) AS BIGINT) AS total_births FROM records GROUP BY year)
SELECT year, name_births, total_births,
       CASE WHEN total_births <> 0 THEN
         sign(name_births) * sign(total_births)
         * floor((20000 * abs(name_births)::HUGEINT + abs(total_births)) / (2 * abs(total_births)::HUGEINT))
         / 100.0 END::DOUBLE AS percent
FROM t WHERE n > 0 ORDER BY year""")
TOTAL_BIRTHS_SQL = _names(
    "q AS (SELECT CAST(coalesce(sum(births), 0) AS BIGINT) AS total_births FROM records) SELECT * FROM q")
DISTINCT_NAMES_SQL = _names(
    "q AS (SELECT CAST(count(DISTINCT name) AS BIGINT) AS num_names FROM records) SELECT * FROM q")
DISTINCT_STATES_SQL = _names(
    "q AS (SELECT CAST(count(DISTINCT state) AS BIGINT) AS num_states FROM records) SELECT * FROM q")
NAME_HISTORY_SQL = _names(
    "q AS (SELECT year, gender, CAST(sum(births) AS BIGINT) AS births, CAST(count(*) AS BIGINT) AS records "
    "FROM records WHERE name = 'Lucy' GROUP BY year, gender) SELECT * FROM q")
BIRTHS_BY_GENDER_YEAR_SQL = _names(
    "q AS (SELECT year, gender, CAST(sum(births) AS BIGINT) AS births, "
    "CAST(count(DISTINCT name) AS BIGINT) AS names FROM records GROUP BY year, gender) SELECT * FROM q")
_TOTALS_BY = ("t AS (SELECT {keys}, name, CAST(sum(births) AS BIGINT) AS births FROM records "
              "GROUP BY {keys}, name)")
TOP_NAMES_PER_YEAR_SQL = _names(_TOTALS_BY.format(keys="year, gender") + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, gender ORDER BY births DESC, name) AS INTEGER)
      AS rank FROM t)
SELECT year, gender, rank, name, births FROM r WHERE rank <= 10""")
TOP_NAMES_PER_STATE_SQL = _names(_TOTALS_BY.format(keys="state, gender") + """,
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state, gender ORDER BY births DESC, name) AS INTEGER)
      AS rank FROM t)
SELECT state, gender, rank, name, births FROM r WHERE rank <= 5""")
NAME_RANK_BY_YEAR_SQL = _names(_TOTALS_BY.format(keys="year, gender") + """
SELECT year, gender, name, births,
       CAST(rank() OVER (PARTITION BY year, gender ORDER BY births DESC) AS INTEGER) AS rank FROM t""")
NAME_YEAR_OVER_YEAR_CHANGE_SQL = _names(_TOTALS_BY.format(keys="year, gender") + """
SELECT a.name, a.gender, a.year, a.births, b.births AS prev_births, a.births - b.births AS births_change
FROM t a LEFT JOIN t b ON a.name = b.name AND a.gender = b.gender AND b.year = a.year - 1""")
NAME_PEAK_YEAR_SQL = _names(_TOTALS_BY.format(keys="year, gender") + """
SELECT name, gender, arg_max(year, (births, -year)) AS peak_year, max(births) AS peak_births,
       CAST(sum(births) AS BIGINT) AS total_births, min(year) AS first_year, max(year) AS last_year
FROM t GROUP BY name, gender""")
NEW_NAMES_BY_YEAR_SQL = _names("""
ny AS (SELECT name, year, sum(births) AS b FROM records GROUP BY name, year),
d AS (SELECT name, min(year) AS year FROM ny GROUP BY name)
SELECT ny.year, CAST(count(*) AS BIGINT) AS new_names, CAST(sum(ny.b) AS BIGINT) AS new_name_births
FROM ny JOIN d ON ny.name = d.name AND ny.year = d.year GROUP BY ny.year""")
UNISEX_NAMES_SQL = _names("""
t AS (SELECT name, CAST(coalesce(sum(CASE WHEN gender = 'F' THEN births END), 0) AS BIGINT) AS female_births,
             CAST(coalesce(sum(CASE WHEN gender = 'M' THEN births END), 0) AS BIGINT) AS male_births
      FROM records GROUP BY name)
SELECT name, female_births, male_births, female_births / (female_births + male_births) AS female_share
FROM t WHERE female_births > 0 AND male_births > 0""")
BIRTHS_ROLLUP_STATE_YEAR_SQL = _names(
    "q AS (SELECT state, year, CAST(sum(births) AS BIGINT) AS births FROM records "
    "GROUP BY ROLLUP (state, year)) SELECT * FROM q")
BIRTHS_GENDER_PIVOT_SQL = _names("""
t AS (SELECT state, year, CAST(coalesce(sum(CASE WHEN gender = 'F' THEN births END), 0) AS BIGINT) AS female_births,
             CAST(coalesce(sum(CASE WHEN gender = 'M' THEN births END), 0) AS BIGINT) AS male_births
      FROM records GROUP BY state, year)
SELECT state, year, female_births, male_births, female_births + male_births AS total_births FROM t""")
STATE_SHARE_BY_YEAR_SQL = _names("""
t AS (SELECT year, state, CAST(sum(births) AS BIGINT) AS births FROM records GROUP BY year, state),
y AS (SELECT year, CAST(sum(births) AS BIGINT) AS year_births FROM t GROUP BY year)
SELECT t.year, t.state, t.births, y.year_births,
       CASE WHEN y.year_births <> 0 THEN 100.0 * t.births / y.year_births END::DOUBLE AS share_percent
FROM t JOIN y USING (year)""")
DISTINCT_NAMES_BY_STATE_SQL = _names(
    "q AS (SELECT state, CAST(count(DISTINCT name) AS BIGINT) AS names, CAST(sum(births) AS BIGINT) AS births "
    "FROM records GROUP BY state) SELECT * FROM q")
DUPLICATE_NAME_LINES_SQL = (
    "SELECT line, CAST(count(*) AS BIGINT) AS copies, min(line_no) AS first_line_no FROM name_lines "
    "GROUP BY line HAVING count(*) >= 2")
CONFLICTING_RECORD_IDS_SQL = _names("""
v AS (SELECT id, name, year, gender, state, births, count(*) AS n FROM records
      GROUP BY id, name, year, gender, state, births)
SELECT id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS records FROM v
GROUP BY id HAVING count(*) >= 2""")
NAME_TOP10_STREAKS_SQL = _names(_TOTALS_BY.format(keys="year, gender") + """,
r AS (SELECT *, row_number() OVER (PARTITION BY year, gender ORDER BY births DESC, name) AS rank FROM t),
k AS (SELECT name, gender, year, rank,
             year - row_number() OVER (PARTITION BY name, gender ORDER BY year) AS island
      FROM r WHERE rank <= 10)
SELECT name, gender, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       CAST(max(year) - min(year) + 1 AS INTEGER) AS years, CAST(min(rank) AS INTEGER) AS best_rank
FROM k GROUP BY name, gender, island""")

# ---- sensor logs -------------------------------------------------------------------------

SCAN_SENSOR_LOGS_SQL = "SELECT path, line_number, line FROM monitor_lines WHERE " + _MATCHING
INGEST_SENSOR_LOGS_SQL = _logs(f"q AS (SELECT {_READING_COLS} FROM log_readings) SELECT * FROM q")
REJECTED_SENSOR_LINES_SQL = _logs(
    "q AS (SELECT path, line_number, line FROM log_parsed EXCEPT ALL "
    "SELECT path, line_number, line FROM log_readings) SELECT * FROM q")
DEDUPE_READINGS_SQL = _logs(f"""
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, sequence_number
                                   ORDER BY time_since_epoch, path, line_number) AS rn FROM log_readings)
SELECT {_READING_COLS} FROM r WHERE rn = 1""")
DUPLICATE_READINGS_SQL = _logs(f"""
v AS (SELECT {_READING_COLS}, count(*) AS n FROM log_readings GROUP BY ALL)
SELECT station_id, sequence_number, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(time_since_epoch) AS first_time, max(time_since_epoch) AS last_time
FROM v GROUP BY station_id, sequence_number HAVING sum(n) >= 2""")
MISSING_SEQUENCE_NUMBERS_SQL = _logs("""
s AS (SELECT DISTINCT station_id, sequence_number FROM log_readings),
p AS (SELECT station_id, sequence_number AS b,
             lag(sequence_number) OVER (PARTITION BY station_id ORDER BY sequence_number) AS a FROM s)
SELECT station_id, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM p WHERE b - a > 1""")
STATION_SESSIONS_SQL = _logs("""
t AS (SELECT station_id, time_since_epoch AS t, count(*) AS n FROM log_readings GROUP BY ALL),
p AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 600 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY station_id ORDER BY t)),
g AS (SELECT *, sum(s) OVER (PARTITION BY station_id ORDER BY t) AS sid FROM p)
SELECT station_id, min(t) AS session_start, max(t) AS session_end, CAST(sum(n) AS BIGINT) AS readings
FROM g GROUP BY station_id, sid""")
STATION_HOURLY_STATS_SQL = _logs("""
q AS (SELECT station_id, time_since_epoch - (time_since_epoch % 3600) AS h,
             CAST(count(*) AS BIGINT) AS readings,
             CASE WHEN bool_and(isnan(solar_panel_current)) THEN 'NaN'::DOUBLE
                  ELSE min(solar_panel_current) FILTER (WHERE NOT isnan(solar_panel_current)) END AS min_solar_panel_current,
             CASE WHEN bool_or(isnan(solar_panel_current)) THEN 'NaN'::DOUBLE
                  ELSE max(solar_panel_current) END AS max_solar_panel_current,
             avg(solar_panel_current) AS mean_solar_panel_current,
             avg(primary_buffer_voltage) AS mean_primary_buffer_voltage
      FROM log_readings GROUP BY 1, 2)
SELECT station_id, make_timestamp(h * 1000000) AS hour_start, readings, min_solar_panel_current,
       max_solar_panel_current, mean_solar_panel_current, mean_primary_buffer_voltage FROM q""")
SLIDING_MAX_OVER_LOGS_SQL = _logs("""
w AS (SELECT station_id, (time_since_epoch // 10 - k) * 10 AS ws, solar_panel_current AS v
      FROM log_readings CROSS JOIN range(6) AS s(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       station_id, CASE WHEN bool_or(isnan(v)) THEN 'NaN'::DOUBLE ELSE max(v) END AS max_solar_panel_current
FROM w GROUP BY station_id, ws""")
SLIDING_MAX_SOLAR_CURRENT_SQL = _feed("""
w AS (SELECT station_id, (time_since_epoch // 10 - k) * 10 AS ws, solar_panel_current AS v
      FROM feed_readings CROSS JOIN range(6) AS s(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       station_id, CASE WHEN bool_or(isnan(v)) THEN 'NaN'::DOUBLE ELSE max(v) END AS max_solar_panel_current
FROM w GROUP BY station_id, ws""")
INGEST_SENSOR_CSV_SQL = _feed(f"q AS (SELECT feed_offset, {_READING_COLS} FROM feed_readings) SELECT * FROM q")
LATE_FEED_READINGS_SQL = _feed("""
m AS (SELECT feed_offset, station_id, time_since_epoch, arrived_at,
             max(time_since_epoch) OVER (ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS mx FROM feed_readings)
SELECT feed_offset, station_id, time_since_epoch, arrived_at, mx - time_since_epoch AS lag_seconds
FROM m WHERE mx - time_since_epoch > 60""")
FEED_ARRIVAL_LAG_SQL = _feed("""
l AS (SELECT station_id, epoch_us(arrived_at) / 1000000.0 - time_since_epoch AS lag FROM feed_readings)
SELECT station_id, CAST(count(*) AS BIGINT) AS messages, avg(lag) AS mean_lag_seconds,
       max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds,
       CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late_messages
FROM l GROUP BY station_id""")
FEED_SENDER_QUALITY_SQL = _feed("""
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, sequence_number, time_since_epoch
                                   ORDER BY feed_offset) AS rn FROM feed_readings),
v AS (SELECT sender, CAST(count(*) AS BIGINT) AS valid, CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS resent
      FROM r GROUP BY sender),
m AS (SELECT sender, CAST(count(*) AS BIGINT) AS messages,
             CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS heartbeats FROM monitor_feed GROUP BY sender)
SELECT m.sender, m.messages, m.heartbeats, m.messages - m.heartbeats - coalesce(v.valid, 0) AS malformed,
       coalesce(v.valid, 0) AS valid, coalesce(v.resent, 0) AS resent
FROM m LEFT JOIN v ON m.sender IS NOT DISTINCT FROM v.sender""")

SOLAR_CURRENT_ANOMALIES_SQL = _logs(f"""
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, sequence_number
                                   ORDER BY time_since_epoch, path, line_number) AS rn FROM log_readings),
f AS (SELECT * FROM r WHERE rn = 1 AND isfinite(solar_panel_current)),
w AS (SELECT station_id, sequence_number, time_since_epoch, solar_panel_current AS value,
             count(*) OVER win AS c, avg(solar_panel_current) OVER win AS m,
             stddev_pop(solar_panel_current) OVER win AS s
      FROM f WINDOW win AS (PARTITION BY station_id ORDER BY time_since_epoch, sequence_number
                            ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT station_id, sequence_number, time_since_epoch, value, m AS window_mean, s AS window_std,
       (value - m) / s AS z
FROM w WHERE c = 20 AND s > 0 AND abs((value - m) / s) > 4""")

STATION_DAILY_PEAK_SQL = _logs("""
r AS (SELECT station_id, time_since_epoch // 86400 AS d, solar_panel_current AS v, time_since_epoch AS t,
             sequence_number AS s
      FROM log_readings WHERE NOT isnan(solar_panel_current)),
b AS (SELECT *, row_number() OVER (PARTITION BY station_id, d ORDER BY v DESC, t, s) AS rn FROM r)
SELECT station_id, CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, v AS peak_value,
       t AS peak_time, s AS peak_sequence_number
FROM b WHERE rn = 1""")
CALENDAR_EPOCH_MISMATCH_SQL = _logs("""
c AS (SELECT path, line_number, station_id, time_since_epoch, sequence_number,
             CASE WHEN month BETWEEN 1 AND 12 AND day >= 1 AND hour BETWEEN 0 AND 23
                       AND minute BETWEEN 0 AND 59 AND second BETWEEN 0 AND 59
                       AND year BETWEEN 1 AND 9999
                       AND day <= day(last_day(make_date(year, month, 1)))
                  THEN epoch_us(make_timestamp(year, month, day, hour, minute, second)) // 1000000 END AS cal
      FROM log_readings)
SELECT path, line_number, station_id, time_since_epoch, sequence_number,
       cal - time_since_epoch AS offset_seconds
FROM c WHERE cal IS NULL OR cal <> time_since_epoch""")
LOG_FILE_PROFILE_SQL = f"""
WITH all_parsed AS ({_reading_select('monitor_lines', ' ', 'path, line_number')}),
ok AS (SELECT * FROM all_parsed WHERE {_READING_VALID}),
n AS (SELECT path, count(*) AS lines FROM monitor_lines GROUP BY path),
v AS (SELECT path, count(*) AS valid, count(DISTINCT station_id) AS stations,
             min(time_since_epoch) AS first_time, max(time_since_epoch) AS last_time FROM ok GROUP BY path)
SELECT f.path, {_MATCHING.replace('path', 'f.path')} AS matched, f.size_bytes,
       CAST(coalesce(n.lines, 0) AS BIGINT) AS lines, CAST(coalesce(v.valid, 0) AS BIGINT) AS valid,
       CAST(coalesce(v.stations, 0) AS BIGINT) AS stations, v.first_time, v.last_time
FROM monitor_files f LEFT JOIN n ON f.path = n.path LEFT JOIN v ON f.path = v.path"""
SLIDING_MAX_ARRIVAL_TIME_SQL = _feed("""
w AS (SELECT station_id, (epoch_us(arrived_at) // 10000000 - k) * 10 AS ws, solar_panel_current AS v
      FROM feed_readings CROSS JOIN range(6) AS s(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       station_id, CASE WHEN bool_or(isnan(v)) THEN 'NaN'::DOUBLE ELSE max(v) END AS max_solar_panel_current
FROM w GROUP BY station_id, ws""")

STATION_DAILY_CHARGE_SQL = _logs("""
r AS (SELECT *, row_number() OVER (PARTITION BY station_id, sequence_number
                                   ORDER BY time_since_epoch, path, line_number) AS rn FROM log_readings),
f AS (SELECT station_id, sequence_number, time_since_epoch AS t, solar_panel_current AS v
      FROM r WHERE rn = 1 AND isfinite(solar_panel_current)),
p AS (SELECT *, lag(t) OVER w AS pt, lag(v) OVER w AS pv
      FROM f WINDOW w AS (PARTITION BY station_id ORDER BY t, sequence_number)),
u AS (SELECT *, pt IS NOT NULL AND t - pt <= 600 AND pt // 86400 = t // 86400 AS ok FROM p)
SELECT station_id, CAST(to_timestamp((t // 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(sum(CASE WHEN ok THEN (v + pv) / 2.0 * (t - pt) / 3600.0 END), 0.0) AS charge_mah,
       CAST(coalesce(sum(CASE WHEN ok THEN t - pt END), 0) AS BIGINT) AS covered_seconds,
       CAST(count(*) AS BIGINT) AS readings
FROM u GROUP BY station_id, t // 86400""")
STATION_BATTERY_DAILY_SQL = _logs("""
q AS (SELECT station_id, time_since_epoch // 86400 AS d,
             CASE WHEN NOT isnan(primary_buffer_voltage) THEN primary_buffer_voltage END AS p,
             CASE WHEN NOT isnan(secondary_buffer_voltage) THEN secondary_buffer_voltage END AS s
      FROM log_readings)
SELECT station_id, CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       min(p) AS min_primary_voltage, avg(p) AS mean_primary_voltage,
       min(s) AS min_secondary_voltage, avg(s) AS mean_secondary_voltage,
       CAST(count(*) FILTER (WHERE p < 3.6) AS BIGINT) AS low_primary_readings,
       CAST(count(*) AS BIGINT) AS readings
FROM q GROUP BY station_id, d""")

STATION_SILENCE_ALERTS_SQL = _feed("""
t AS (SELECT DISTINCT station_id, time_since_epoch AS t FROM feed_readings),
p AS (SELECT station_id, lag(t) OVER (PARTITION BY station_id ORDER BY t) AS a, t AS b FROM t)
SELECT station_id, a AS silent_from, b AS silent_until, b - a AS silent_seconds FROM p WHERE b - a > 300""")

FEED_WITH_LAST_LOG_READING_SQL = _logs(FEED_PARSE_CTE.strip() + """,
d AS (SELECT *, row_number() OVER (PARTITION BY station_id, sequence_number
                                   ORDER BY time_since_epoch, path, line_number) AS rn FROM log_readings),
l AS (SELECT station_id, time_since_epoch AS t, max(sequence_number) AS s,
             arg_max(solar_panel_current, sequence_number) AS v FROM d WHERE rn = 1 GROUP BY ALL)
SELECT f.feed_offset, f.station_id, f.time_since_epoch, f.solar_panel_current, l.t AS log_time,
       l.s AS log_sequence_number, l.v AS log_solar_panel_current
FROM feed_readings f ASOF LEFT JOIN l ON f.station_id = l.station_id AND f.time_since_epoch >= l.t""")
STATIONS_SILENT_TOGETHER_SQL = _logs("""
t AS (SELECT DISTINCT station_id, time_since_epoch AS b FROM log_readings),
p AS (SELECT b, lag(b) OVER (PARTITION BY station_id ORDER BY b) AS a FROM t),
c AS (SELECT sec, sum(change) AS change FROM (SELECT a AS sec, 1 AS change FROM p WHERE b - a > 600
                                             UNION ALL SELECT b, -1 FROM p WHERE b - a > 600)
      GROUP BY sec HAVING sum(change) <> 0),
s AS (SELECT sec AS silent_from, lead(sec) OVER (ORDER BY sec) AS silent_until,
             CAST(sum(change) OVER (ORDER BY sec) AS BIGINT) AS silent_stations FROM c)
SELECT * FROM s WHERE silent_stations > 0""")

# Job name -> reference SQL, for the jobs whose result the SQL fully states.
REFERENCE_SQL = {
    "feed_with_last_log_reading": FEED_WITH_LAST_LOG_READING_SQL,
    "stations_silent_together": STATIONS_SILENT_TOGETHER_SQL,
    "ingest_name_records": INGEST_NAME_RECORDS_SQL,
    "rejected_name_lines": REJECTED_NAME_LINES_SQL,
    "births_by_name": BIRTHS_BY_NAME_SQL,
    "births_by_state": BIRTHS_BY_STATE_SQL,
    "births_by_year": BIRTHS_BY_YEAR_SQL,
    "least_popular_name": LEAST_POPULAR_NAME_SQL,
    "top_names": TOP_NAMES_SQL,
    "top_state": TOP_STATE_SQL,
    "top_state_in_year": TOP_STATE_IN_YEAR_SQL,
    "name_share_by_year": NAME_SHARE_BY_YEAR_SQL,
    "total_births": TOTAL_BIRTHS_SQL,
    "distinct_names": DISTINCT_NAMES_SQL,
    "distinct_states": DISTINCT_STATES_SQL,
    "name_history": NAME_HISTORY_SQL,
    "births_by_gender_year": BIRTHS_BY_GENDER_YEAR_SQL,
    "top_names_per_year": TOP_NAMES_PER_YEAR_SQL,
    "top_names_per_state": TOP_NAMES_PER_STATE_SQL,
    "name_rank_by_year": NAME_RANK_BY_YEAR_SQL,
    "name_year_over_year_change": NAME_YEAR_OVER_YEAR_CHANGE_SQL,
    "name_peak_year": NAME_PEAK_YEAR_SQL,
    "new_names_by_year": NEW_NAMES_BY_YEAR_SQL,
    "unisex_names": UNISEX_NAMES_SQL,
    "births_rollup_state_year": BIRTHS_ROLLUP_STATE_YEAR_SQL,
    "births_gender_pivot": BIRTHS_GENDER_PIVOT_SQL,
    "state_share_by_year": STATE_SHARE_BY_YEAR_SQL,
    "distinct_names_by_state": DISTINCT_NAMES_BY_STATE_SQL,
    "duplicate_name_lines": DUPLICATE_NAME_LINES_SQL,
    "conflicting_record_ids": CONFLICTING_RECORD_IDS_SQL,
    "name_top10_streaks": NAME_TOP10_STREAKS_SQL,
    "scan_sensor_logs": SCAN_SENSOR_LOGS_SQL,
    "ingest_sensor_logs": INGEST_SENSOR_LOGS_SQL,
    "rejected_sensor_lines": REJECTED_SENSOR_LINES_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "duplicate_readings": DUPLICATE_READINGS_SQL,
    "missing_sequence_numbers": MISSING_SEQUENCE_NUMBERS_SQL,
    "station_sessions": STATION_SESSIONS_SQL,
    "station_hourly_stats": STATION_HOURLY_STATS_SQL,
    "sliding_max_over_logs": SLIDING_MAX_OVER_LOGS_SQL,
    "ingest_sensor_csv": INGEST_SENSOR_CSV_SQL,
    "sliding_max_solar_current": SLIDING_MAX_SOLAR_CURRENT_SQL,
    "late_feed_readings": LATE_FEED_READINGS_SQL,
    "solar_current_anomalies": SOLAR_CURRENT_ANOMALIES_SQL,
    "station_daily_peak": STATION_DAILY_PEAK_SQL,
    "calendar_epoch_mismatch": CALENDAR_EPOCH_MISMATCH_SQL,
    "log_file_profile": LOG_FILE_PROFILE_SQL,
    "sliding_max_arrival_time": SLIDING_MAX_ARRIVAL_TIME_SQL,
    "station_daily_charge": STATION_DAILY_CHARGE_SQL,
    "station_battery_daily": STATION_BATTERY_DAILY_SQL,
    "feed_arrival_lag": FEED_ARRIVAL_LAG_SQL,
    "feed_sender_quality": FEED_SENDER_QUALITY_SQL,
}
