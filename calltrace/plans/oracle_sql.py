"""What the jobs return, stated as DuckDB SQL over the stored tables.

Each constant is a query over views named after the tables (``log_events``,
``call_table``, ...).  Tests run them in DuckDB and compare the multiset of
rows with the Spark job's result; the SQL states the rule plainly, the Spark
job is the scalable way to compute it.
"""

from __future__ import annotations

# Raw lines typed and validated: the first broken rule becomes the reject reason.
EVENTS_CTE = r"""
typed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(log_day, '[0-9]{8}')
              THEN CAST(try_strptime(log_day, '%Y%m%d') AS DATE) END AS log_date,
         vehicle_id, "function" AS function_name, event,
         regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _t
  FROM log_events
), events AS (
  SELECT file_name, line_no, log_date, vehicle_id, function_name, event,
         CASE WHEN regexp_full_match(_t, '[0-9]+(\.[0-9]+)?')
              THEN CAST(CAST(TRY_CAST(_t AS DECIMAL(18,6)) AS DECIMAL(38,6)) * 1000000 AS BIGINT) END AS ts_us
  FROM typed
), checked AS (
  SELECT *,
         CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle'
              WHEN function_name IS NULL THEN 'missing_function'
              WHEN event IS NULL OR event NOT IN ('start', 'end') THEN 'unknown_event'
              WHEN ts_us IS NULL THEN 'bad_timestamp'
              WHEN length(vehicle_id) > 30 OR length(function_name) > 40 THEN 'too_long'
         END AS reject_reason
  FROM events
), valid AS (
  SELECT * FROM checked WHERE reject_reason IS NULL
)"""

# Levels and next same-level time of the valid events, per day, vehicle and function.
LEVELLED_CTE = (
    EVENTS_CTE
    + r""", balanced AS (
  SELECT *, sum(CASE WHEN event = 'start' THEN 1 ELSE -1 END) OVER (
           PARTITION BY log_date, vehicle_id, function_name
           ORDER BY ts_us NULLS FIRST, file_name, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM valid
), levelled AS (
  SELECT *, balance + CASE WHEN event = 'end' THEN 1 ELSE 0 END AS level FROM balanced
), paired AS (
  SELECT *,
         lead(ts_us) OVER (PARTITION BY log_date, vehicle_id, function_name, level
                           ORDER BY ts_us NULLS FIRST, file_name, line_no) AS next_ts_us,
         lag(ts_us) OVER (PARTITION BY log_date, vehicle_id, function_name, level
                          ORDER BY ts_us NULLS FIRST, file_name, line_no) AS _prev_ts,
         row_number() OVER (PARTITION BY log_date, vehicle_id, function_name, level
                            ORDER BY ts_us NULLS FIRST, file_name, line_no) AS _pos
  FROM levelled
)"""
)

READ_LOG_EVENTS = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT file_name, line_no, log_date, vehicle_id, function_name, event, ts_us, reject_reason
FROM checked"""
)

FUNCTION_CALLS = (
    "WITH "
    + LEVELLED_CTE
    + """
SELECT vehicle_id, function_name, make_timestamp(ts_us) AS start_time,
       CAST(CAST(next_ts_us - ts_us AS DECIMAL(19,0)) * 0.000001 AS DECIMAL(18,5)) AS function_duration,
       log_date
FROM paired WHERE event = 'start'"""
)

EVENT_LEVELS = (
    "WITH "
    + LEVELLED_CTE
    + """
SELECT file_name, line_no, log_date, vehicle_id, function_name, event, ts_us,
       balance, level, next_ts_us
FROM paired"""
)

ORPHAN_ENDS = (
    "WITH "
    + LEVELLED_CTE
    + """
SELECT vehicle_id, function_name, make_timestamp(ts_us) AS end_time, log_date, file_name, line_no
FROM paired WHERE event = 'end' AND _pos = 1"""
)

EVENT_SEQUENCE = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT file_name, line_no, log_date, vehicle_id, function_name, event, ts_us,
       CAST(row_number() OVER (PARTITION BY log_date, vehicle_id
                               ORDER BY ts_us, file_name, line_no) AS INTEGER) AS row_num
FROM valid"""
)

REJECT_SUMMARY = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT log_date, reject_reason, count(*) AS lines, count(DISTINCT file_name) AS files
FROM checked WHERE reject_reason IS NOT NULL GROUP BY ALL"""
)

RAW_DAY_INVENTORY = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT log_date, count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE reject_reason IS NULL) AS valid_lines,
       make_timestamp(min(ts_us) FILTER (WHERE reject_reason IS NULL)) AS first_time,
       make_timestamp(max(ts_us) FILTER (WHERE reject_reason IS NULL)) AS last_time
FROM checked GROUP BY log_date"""
)

LATE_LINES = (
    "WITH "
    + EVENTS_CTE
    + """
SELECT log_date, CAST(make_timestamp(ts_us) AS DATE) AS event_date,
       count(*) AS lines, count(DISTINCT file_name) AS files
FROM valid WHERE CAST(make_timestamp(ts_us) AS DATE) <> log_date GROUP BY ALL"""
)

DUPLICATE_LINES = """
SELECT log_day, vehicle_id, "function", event, "timestamp",
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM log_events GROUP BY ALL HAVING count(*) > 1"""

HOT_VEHICLES = """
SELECT vehicle_id, count(*) AS lines,
       count(*) / (SELECT count(*) FROM log_events)::DOUBLE AS share,
       count(DISTINCT log_day) AS days
FROM log_events WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
HAVING count(*) / (SELECT count(*) FROM log_events)::DOUBLE >= 0.05"""

FUNCTION_TIME_RANGE = """
SELECT * FROM call_table
WHERE function_name = 'localize'
  AND start_time >= TIMESTAMP '2024-03-10 00:00:00' AND start_time < TIMESTAMP '2024-03-17 00:00:00'"""

DURATION_STATS = """
SELECT function_name, count(*) AS calls, count(function_duration) AS completed,
       CAST(sum(function_duration) AS DECIMAL(28,5)) AS total_duration,
       CAST(sum(function_duration) AS DOUBLE) / nullif(count(function_duration), 0) AS mean_duration,
       min(function_duration) AS min_duration, max(function_duration) AS max_duration,
       quantile_disc(function_duration, 0.5) AS p50, quantile_disc(function_duration, 0.95) AS p95
FROM call_table GROUP BY function_name"""

DURATION_HISTOGRAM = """
SELECT function_name, CAST(floor(function_duration / 0.5) AS BIGINT) AS bin,
       CAST(floor(function_duration / 0.5) * 0.5 AS DECIMAL(18,5)) AS bin_lo,
       CAST(floor(function_duration / 0.5) * 0.5 + 0.5 AS DECIMAL(18,5)) AS bin_hi,
       count(*) AS calls
FROM call_table WHERE function_duration IS NOT NULL GROUP BY ALL"""

DURATION_OVER_TIME = """
SELECT function_name, date_trunc('hour', start_time) AS period_start, count(*) AS calls,
       count(function_duration) AS completed,
       CAST(sum(function_duration) AS DOUBLE) / nullif(count(function_duration), 0) AS mean_duration,
       max(function_duration) AS max_duration
FROM call_table WHERE start_time IS NOT NULL GROUP BY ALL"""

FUNCTION_DISTRIBUTION = """
SELECT function_name, count(*) AS calls,
       count(*) / (SELECT count(*) FROM call_table)::DOUBLE AS share
FROM call_table GROUP BY function_name"""

VEHICLE_FUNCTION_STATS = """
SELECT vehicle_id, function_name, count(*) AS calls, count(function_duration) AS completed,
       CAST(sum(function_duration) AS DECIMAL(28,5)) AS total_duration,
       CAST(sum(function_duration) AS DOUBLE) / nullif(count(function_duration), 0) AS mean_duration,
       max(function_duration) AS max_duration
FROM call_table GROUP BY ALL"""

SLOWEST_CALLS = """
SELECT * FROM (
  SELECT function_name,
         CAST(row_number() OVER (PARTITION BY function_name
              ORDER BY function_duration DESC, start_time, vehicle_id, log_date) AS INTEGER) AS rank,
         vehicle_id, start_time, function_duration, log_date
  FROM call_table WHERE function_duration IS NOT NULL
) WHERE rank <= 10"""

DAILY_DURATION_TREND = """
WITH d AS (
  SELECT function_name, log_date, count(*) AS completed,
         CAST(sum(function_duration) AS DOUBLE) / count(*) AS mean_duration,
         quantile_disc(function_duration, 0.95) AS p95
  FROM call_table WHERE function_duration IS NOT NULL GROUP BY ALL
)
SELECT *, lag(mean_duration) OVER (PARTITION BY function_name ORDER BY log_date) AS prev_mean,
       mean_duration / nullif(lag(mean_duration) OVER (PARTITION BY function_name ORDER BY log_date), 0) - 1
         AS change
FROM d"""

OPEN_CALL_RATE = """
SELECT log_date, function_name, count(*) AS calls,
       count(*) FILTER (WHERE function_duration IS NULL) AS open_calls,
       count(*) FILTER (WHERE function_duration IS NULL) / count(*)::DOUBLE AS open_share
FROM call_table GROUP BY ALL"""

DISTINCT_VEHICLES_PER_FUNCTION = """
SELECT log_date, function_name, count(DISTINCT vehicle_id) AS vehicles, count(*) AS calls
FROM call_table GROUP BY ALL"""

VEHICLE_DAY_SUMMARY = """
SELECT vehicle_id, log_date, count(*) AS calls, count(function_duration) AS completed,
       CAST(coalesce(sum(function_duration), 0) AS DECIMAL(28,5)) AS total_seconds,
       count(DISTINCT function_name) AS functions
FROM call_table GROUP BY ALL"""

FUNCTION_DAY_ROLLUP = """
SELECT function_name, log_date, CAST(grouping(function_name, log_date) AS INTEGER) AS level,
       count(*) AS calls, CAST(coalesce(sum(function_duration), 0) AS DECIMAL(28,5)) AS total_seconds
FROM call_table GROUP BY CUBE (function_name, log_date)"""

TOP_FUNCTIONS_BY_TIME = """
SELECT * FROM (
  SELECT log_date,
         CAST(row_number() OVER (PARTITION BY log_date
              ORDER BY sum(function_duration) DESC, function_name) AS INTEGER) AS rank,
         function_name, CAST(sum(function_duration) AS DECIMAL(28,5)) AS total_seconds,
         count(*) AS calls
  FROM call_table WHERE function_duration IS NOT NULL GROUP BY log_date, function_name
) WHERE rank <= 10"""

DURATION_OUTLIERS = """
WITH p AS (
  SELECT function_name, quantile_disc(function_duration, 0.99) AS p99
  FROM call_table WHERE function_duration IS NOT NULL
  GROUP BY function_name HAVING count(*) >= 100
)
SELECT c.vehicle_id, c.function_name, c.start_time, c.function_duration, c.log_date, p.p99
FROM call_table c JOIN p USING (function_name)
WHERE c.function_duration > p.p99"""

DUPLICATE_TABLE_ROWS = """
SELECT vehicle_id, function_name, start_time, function_duration, log_date, count(*) AS copies
FROM call_table GROUP BY ALL HAVING count(*) > 1"""

LOAD_QUALITY_CHECK = """
WITH p AS (SELECT log_date, count(*) AS n, CAST(sum(function_duration) AS DECIMAL(28,5)) AS s
           FROM processed_calls GROUP BY log_date),
     t AS (SELECT log_date, count(*) AS n, CAST(sum(function_duration) AS DECIMAL(28,5)) AS s
           FROM call_table GROUP BY log_date)
SELECT coalesce(p.log_date, t.log_date) AS log_date,
       coalesce(p.n, 0) AS processed_rows, coalesce(t.n, 0) AS table_rows,
       p.s AS processed_sum, t.s AS table_sum,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'not_processed'
            WHEN coalesce(t.n, 0) = 0 THEN 'missing'
            WHEN p.n = t.n AND p.s IS NOT DISTINCT FROM t.s THEN 'ok'
            WHEN t.n = 2 * p.n AND t.s IS NOT DISTINCT FROM 2 * p.s THEN 'doubled'
            ELSE 'mismatch' END AS verdict
FROM p FULL JOIN t ON p.log_date = t.log_date"""

IDLE_GAPS = """
WITH d AS (SELECT DISTINCT * FROM call_table),
n AS (
  SELECT *, lead(start_time) OVER (PARTITION BY vehicle_id, function_name, log_date
                                  ORDER BY start_time, function_duration NULLS LAST) AS next_start
  FROM d
)
SELECT vehicle_id, function_name, log_date, start_time, next_start,
       CAST(CAST(epoch_us(next_start) - epoch_us(start_time) AS DECIMAL(19,0)) * 0.000001
            - function_duration AS DECIMAL(18,5)) AS gap_seconds
FROM n WHERE next_start IS NOT NULL"""

def _levelled(source: str, group: str, order: str) -> str:
    """Balance, level and next same-level time over the CTE ``source``."""
    return rf""", balanced AS (
  SELECT *, sum(CASE WHEN event = 'start' THEN 1 ELSE -1 END) OVER (
           PARTITION BY {group} ORDER BY {order}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM {source}
), levelled AS (
  SELECT *, balance + CASE WHEN event = 'end' THEN 1 ELSE 0 END AS level FROM balanced
), paired AS (
  SELECT *,
         lead(ts_us) OVER (PARTITION BY {group}, level ORDER BY {order}) AS next_ts_us,
         row_number() OVER (PARTITION BY {group}, level ORDER BY {order}) AS _pos
  FROM levelled
)"""


_DAY_GROUP = "log_date, vehicle_id, function_name"
_DAY_ORDER = "ts_us NULLS FIRST, file_name, line_no"
DURATION_SQL = "CAST(CAST(next_ts_us - ts_us AS DECIMAL(19,0)) * 0.000001 AS DECIMAL(18,5))"

# Pairing over every line, rejects included, by the same level rule.
FUNCTION_CALLS_UNFILTERED = (
    "WITH "
    + EVENTS_CTE
    + _levelled("checked", _DAY_GROUP, _DAY_ORDER)
    + f"""
SELECT vehicle_id, function_name, make_timestamp(ts_us) AS start_time,
       {DURATION_SQL} AS function_duration, log_date
FROM paired WHERE event = 'start'"""
)

# Pairing per vehicle and function over all days; pairs over a day long are no call.
FUNCTION_CALLS_ACROSS_DAYS = (
    "WITH "
    + EVENTS_CTE
    + _levelled("valid", "vehicle_id, function_name", "ts_us NULLS FIRST, log_date, file_name, line_no")
    + f"""
SELECT vehicle_id, function_name, make_timestamp(ts_us) AS start_time,
       CASE WHEN next_ts_us - ts_us <= 86400000000 THEN {DURATION_SQL} END AS function_duration,
       log_date
FROM paired WHERE event = 'start'"""
)

# Stack depth after each start: the balance plus the ends dropped so far.
NESTING_DEPTH = (
    "WITH "
    + EVENTS_CTE
    + _levelled("valid", _DAY_GROUP, _DAY_ORDER)
    + f""", deep AS (
  SELECT *, balance + sum(CASE WHEN event = 'end' AND _pos = 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY {_DAY_GROUP} ORDER BY {_DAY_ORDER}
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth
  FROM paired
)
SELECT log_date, function_name, count(*) AS calls, count(*) FILTER (WHERE depth > 1) AS nested_calls,
       CAST(max(depth) AS INTEGER) AS max_depth
FROM deep WHERE event = 'start' GROUP BY ALL"""
)

FUNCTION_NAME_VARIANTS = r"""
WITH n AS (
  SELECT "function" AS function_name, count(*) AS lines,
         lower(regexp_replace("function", '^\s+|\s+$', '', 'g')) AS normal_name
  FROM log_events WHERE "function" IS NOT NULL GROUP BY 1
)
SELECT normal_name, function_name, lines FROM n
WHERE normal_name IN (SELECT normal_name FROM n GROUP BY 1 HAVING count(*) > 1)"""

VEHICLE_ID_COLLISIONS = r"""
WITH ids AS (
  SELECT DISTINCT vehicle_id, regexp_replace(lower(vehicle_id), '^0+([0-9])', '\1') AS norm
  FROM log_events WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, norm, count(*) OVER (PARTITION BY norm) AS variants FROM ids
QUALIFY count(*) OVER (PARTITION BY norm) > 1"""

RECONCILE_BY_FUNCTION = """
WITH p AS (SELECT log_date, function_name, count(*) AS n,
                  CAST(sum(function_duration) AS DECIMAL(28,5)) AS s
           FROM processed_calls GROUP BY ALL),
     t AS (SELECT log_date, function_name, count(*) AS n,
                  CAST(sum(function_duration) AS DECIMAL(28,5)) AS s
           FROM call_table WHERE log_date >= DATE '2024-03-01' AND log_date < DATE '2024-04-01'
           GROUP BY ALL)
SELECT coalesce(p.log_date, t.log_date) AS log_date,
       coalesce(p.function_name, t.function_name) AS function_name,
       coalesce(p.n, 0) AS p_calls, coalesce(t.n, 0) AS t_calls, p.s AS p_total, t.s AS t_total,
       CASE WHEN coalesce(p.n, 0) = coalesce(t.n, 0) AND p.s IS NOT DISTINCT FROM t.s THEN 'match'
            WHEN coalesce(t.n, 0) = 0 THEN 'missing'
            WHEN coalesce(p.n, 0) = 0 THEN 'extra'
            ELSE 'differs' END AS status
FROM p FULL JOIN t ON p.log_date = t.log_date AND p.function_name = t.function_name"""

PEAK_CONCURRENCY = """
WITH d AS (SELECT DISTINCT * FROM call_table WHERE function_duration IS NOT NULL),
e AS (
  SELECT vehicle_id, log_date, epoch_us(start_time) AS t, 1 AS step FROM d
  UNION ALL
  SELECT vehicle_id, log_date,
         epoch_us(start_time) + CAST(function_duration * 1000000 AS BIGINT), -1 FROM d
), r AS (
  SELECT *, sum(step) OVER (PARTITION BY vehicle_id, log_date ORDER BY t, step
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_now
  FROM e
), m AS (
  SELECT *, max(open_now) OVER (PARTITION BY vehicle_id, log_date) AS top FROM r
)
SELECT vehicle_id, log_date, CAST(greatest(max(top), 0) AS BIGINT) AS peak,
       CASE WHEN max(top) > 0 THEN make_timestamp(min(t) FILTER (WHERE open_now = top)) END AS at_time
FROM m GROUP BY ALL"""


_UNFILTERED = ", unfiltered AS (SELECT * FROM checked WHERE log_date IS NOT NULL)"
_EVENT_COLS = "file_name, line_no, log_date, vehicle_id, function_name, event, ts_us"

EPOCH_TO_TIMESTAMP = r"""
WITH t AS (SELECT file_name, line_no, "timestamp" AS raw,
                  regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS _t FROM log_events),
u AS (SELECT *, CASE WHEN regexp_full_match(_t, '[0-9]+(\.[0-9]+)?')
                     THEN CAST(CAST(TRY_CAST(_t AS DECIMAL(18,6)) AS DECIMAL(38,6)) * 1000000 AS BIGINT)
                END AS ts_us FROM t)
SELECT file_name, line_no, raw, ts_us, make_timestamp(ts_us) AS start_time FROM u"""

DAY_KEY = """
WITH d AS (
  SELECT DISTINCT log_day AS folder,
         CASE WHEN regexp_full_match(log_day, '[0-9]{8}')
              THEN CAST(try_strptime(log_day, '%Y%m%d') AS DATE) END AS log_date
  FROM log_events
)
SELECT folder, log_date, strftime(log_date, '%Y%m%d') AS back FROM d"""

EVENT_DELTA = (
    "WITH "
    + EVENTS_CTE
    + f"""
SELECT {_EVENT_COLS}, CAST(CASE WHEN event = 'start' THEN 1 ELSE -1 END AS INTEGER) AS delta
FROM checked"""
)

RUNNING_BALANCE = (
    "WITH "
    + EVENTS_CTE
    + _UNFILTERED
    + _levelled("unfiltered", _DAY_GROUP, _DAY_ORDER)
    + f"""
SELECT {_EVENT_COLS}, CAST(CASE WHEN event = 'start' THEN 1 ELSE -1 END AS INTEGER) AS delta, balance
FROM paired"""
)

NESTING_LEVEL = (
    "WITH "
    + EVENTS_CTE
    + _UNFILTERED
    + _levelled("unfiltered", _DAY_GROUP, _DAY_ORDER)
    + f"""
SELECT {_EVENT_COLS}, balance, level FROM paired"""
)

NEXT_EVENT_TIME = (
    "WITH "
    + EVENTS_CTE
    + _UNFILTERED
    + _levelled("unfiltered", _DAY_GROUP, _DAY_ORDER)
    + f"""
SELECT {_EVENT_COLS}, level, next_ts_us FROM paired"""
)

FILTER_START_EVENTS = (
    "WITH "
    + LEVELLED_CTE
    + f"""
SELECT {_EVENT_COLS}, balance, level, next_ts_us FROM paired WHERE event = 'start'"""
)

CALL_DURATION = (
    "WITH "
    + LEVELLED_CTE
    + f"""
SELECT file_name, line_no, ts_us, next_ts_us, {DURATION_SQL} AS function_duration
FROM paired WHERE event = 'start'"""
)

CONFORM_TO_TABLE = (
    "WITH "
    + EVENTS_CTE
    + _levelled("checked", _DAY_GROUP, _DAY_ORDER)
    + f"""
SELECT vehicle_id, function_name, make_timestamp(ts_us) AS start_time,
       {DURATION_SQL} AS function_duration, log_date,
       coalesce(length(vehicle_id), 0) <= 30 AND coalesce(length(function_name), 0) <= 40 AS fits
FROM paired WHERE event = 'start'"""
)

QUARANTINE_REJECTS = (
    "WITH "
    + EVENTS_CTE
    + f"""
SELECT {_EVENT_COLS}, reject_reason FROM checked WHERE reject_reason IS NOT NULL"""
)

# Rows of one instant share their previous time, so ties cannot split a session.
VEHICLE_SESSIONS = (
    "WITH "
    + EVENTS_CTE
    + """, g AS (
  SELECT *, max(ts_us) OVER (PARTITION BY vehicle_id ORDER BY ts_us
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM valid
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_us - prev > 1800000000 THEN 1 ELSE 0 END) OVER (
           PARTITION BY vehicle_id ORDER BY ts_us
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT vehicle_id, make_timestamp(min(ts_us)) AS session_start, make_timestamp(max(ts_us)) AS session_end,
       count(*) AS lines, count(DISTINCT function_name) AS functions,
       count(*) FILTER (WHERE event = 'start') AS starts
FROM s GROUP BY vehicle_id, sid"""
)

INCREMENTAL_DURATION_STATS = """
SELECT function_name, count(*) AS calls, count(function_duration) AS completed,
       CAST(sum(function_duration) AS DECIMAL(28,5)) AS total_duration,
       min(function_duration) AS min_duration, max(function_duration) AS max_duration,
       min(log_date) AS first_day, max(log_date) AS last_day, count(DISTINCT log_date) AS days
FROM call_table GROUP BY function_name"""

# Copies of one (file_name, line_no) are identical rows, so grouping by every column counts them.
DROP_REDELIVERED_ROWS = """
SELECT log_day, file_name, line_no, vehicle_id, "function", event, "timestamp", count(*) AS copies
FROM log_events GROUP BY ALL"""

EXPORT_CALLS_DELIMITED = r"""
SELECT vehicle_id, function_name, start_time, function_duration, log_date FROM processed_calls
WHERE contains(coalesce(vehicle_id, ''), '|') OR contains(coalesce(function_name, ''), '|')
   OR regexp_matches(coalesce(vehicle_id, '') || coalesce(function_name, ''), '[\r\n]')"""

CALL_COLUMNS_SQL = "vehicle_id, function_name, start_time, function_duration, log_date"

WHOLE_CALL_TABLE = f"SELECT {CALL_COLUMNS_SQL} FROM call_table"
WHOLE_PROCESSED_CALLS = f"SELECT {CALL_COLUMNS_SQL} FROM processed_calls"

# Delimited exports split into lines on LF and fields on the file's own delimiter.
_PARSED_EXPORTS = r"""f AS (
  SELECT path, delimiter, string_split(content, chr(10)) AS parts FROM call_exports
), l AS (
  SELECT path, delimiter, parts, unnest(range(1, len(parts) + 1)) AS line_no FROM f
), x AS (
  SELECT path, CAST(line_no AS INTEGER) AS line_no, string_split(parts[line_no], delimiter) AS fl
  FROM l WHERE regexp_matches(parts[line_no], '\S')
), y AS (
  SELECT *, fl[3] AS tt, fl[4] AS dt,
         CASE WHEN regexp_full_match(fl[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(fl[3] AS TIMESTAMP) END AS st,
         CASE WHEN fl[4] <> '' THEN TRY_CAST(fl[4] AS DECIMAL(18,5)) END AS du
  FROM x
), parsed AS (
  SELECT path, line_no, fl, st, du,
         CASE WHEN len(fl) <> 4 THEN 'field_count'
              WHEN st IS NULL THEN 'bad_time'
              WHEN NOT (dt = '' OR regexp_full_match(dt, '-?[0-9]+(\.[0-9]{1,5})?'))
                   OR (dt <> '' AND du IS NULL) THEN 'bad_duration'
         END AS reject_reason,
         CAST(try_strptime(regexp_extract(path, '(^|/)([0-9]{8})/', 2), '%Y%m%d') AS DATE) AS log_date
  FROM y
)"""

LOAD_DELIMITED = (
    "WITH "
    + _PARSED_EXPORTS
    + """
SELECT path, line_no,
       CASE WHEN reject_reason IS NULL THEN fl[1] END AS vehicle_id,
       CASE WHEN reject_reason IS NULL THEN fl[2] END AS function_name,
       CASE WHEN reject_reason IS NULL THEN st END AS start_time,
       CASE WHEN reject_reason IS NULL THEN du END AS function_duration,
       log_date, reject_reason
FROM parsed"""
)

RECONCILE_EXPORTS = (
    "WITH "
    + _PARSED_EXPORTS
    + f""", e AS (
  SELECT log_date, fl[1] AS vehicle_id, fl[2] AS function_name, st AS start_time,
         du AS function_duration, count(*) AS n
  FROM parsed WHERE reject_reason IS NULL GROUP BY ALL
), p AS (
  SELECT {CALL_COLUMNS_SQL}, count(*) AS n FROM processed_calls GROUP BY ALL
), j AS (
  SELECT coalesce(e.log_date, p.log_date) AS log_date, coalesce(e.n, 0) AS en, coalesce(p.n, 0) AS pn
  FROM e FULL JOIN p
    ON e.log_date IS NOT DISTINCT FROM p.log_date AND e.vehicle_id IS NOT DISTINCT FROM p.vehicle_id
   AND e.function_name IS NOT DISTINCT FROM p.function_name
   AND e.start_time IS NOT DISTINCT FROM p.start_time
   AND e.function_duration IS NOT DISTINCT FROM p.function_duration
)
SELECT log_date, CAST(sum(en) AS BIGINT) AS export_rows, CAST(sum(pn) AS BIGINT) AS processed_rows,
       CAST(sum(en) - sum(greatest(en - pn, 0)) AS BIGINT) AS matched,
       CAST(sum(greatest(en - pn, 0)) AS BIGINT) AS only_export,
       CAST(sum(greatest(pn - en, 0)) AS BIGINT) AS only_processed,
       sum(greatest(en - pn, 0)) = 0 AND sum(greatest(pn - en, 0)) = 0 AS in_sync
FROM j GROUP BY log_date"""
)

DURATION_SHIFT = """
WITH c AS (
  SELECT function_name, function_duration AS d, log_date < DATE '2024-03-01' AS old
  FROM call_table WHERE function_duration IS NOT NULL
), t AS (
  SELECT function_name, count(*) FILTER (old) AS old_calls, count(*) FILTER (NOT old) AS new_calls,
         quantile_disc(d, 0.5) FILTER (old) AS old_p50, quantile_disc(d, 0.5) FILTER (NOT old) AS new_p50
  FROM c GROUP BY function_name
), s AS (
  SELECT DISTINCT function_name, d, count(*) FILTER (old) OVER w AS o, count(*) FILTER (NOT old) OVER w AS n
  FROM c WINDOW w AS (PARTITION BY function_name ORDER BY d)
)
SELECT function_name, old_calls, new_calls, old_p50, new_p50, max(abs(o / nullif(old_calls, 0) - n / nullif(new_calls, 0))) AS shift
FROM s JOIN t USING (function_name) GROUP BY ALL"""

ORACLES = {
    "read_log_events": READ_LOG_EVENTS,
    "function_calls": FUNCTION_CALLS,
    "event_levels": EVENT_LEVELS,
    "orphan_ends": ORPHAN_ENDS,
    "event_sequence": EVENT_SEQUENCE,
    "reject_summary": REJECT_SUMMARY,
    "raw_day_inventory": RAW_DAY_INVENTORY,
    "late_lines": LATE_LINES,
    "duplicate_lines": DUPLICATE_LINES,
    "hot_vehicles": HOT_VEHICLES,
    "function_time_range": FUNCTION_TIME_RANGE,
    "duration_stats": DURATION_STATS,
    "duration_histogram": DURATION_HISTOGRAM,
    "duration_over_time": DURATION_OVER_TIME,
    "function_distribution": FUNCTION_DISTRIBUTION,
    "vehicle_function_stats": VEHICLE_FUNCTION_STATS,
    "daily_duration_trend": DAILY_DURATION_TREND,
    "open_call_rate": OPEN_CALL_RATE,
    "distinct_vehicles_per_function": DISTINCT_VEHICLES_PER_FUNCTION,
    "vehicle_day_summary": VEHICLE_DAY_SUMMARY,
    "function_day_rollup": FUNCTION_DAY_ROLLUP,
    "top_functions_by_time": TOP_FUNCTIONS_BY_TIME,
    "duration_outliers": DURATION_OUTLIERS,
    "duplicate_table_rows": DUPLICATE_TABLE_ROWS,
    "load_quality_check": LOAD_QUALITY_CHECK,
    "idle_gaps": IDLE_GAPS,
    "slowest_calls": SLOWEST_CALLS,
    "function_calls_unfiltered": FUNCTION_CALLS_UNFILTERED,
    "function_calls_across_days": FUNCTION_CALLS_ACROSS_DAYS,
    "nesting_depth": NESTING_DEPTH,
    "function_name_variants": FUNCTION_NAME_VARIANTS,
    "vehicle_id_collisions": VEHICLE_ID_COLLISIONS,
    "reconcile_by_function": RECONCILE_BY_FUNCTION,
    "peak_concurrency": PEAK_CONCURRENCY,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP,
    "day_key": DAY_KEY,
    "event_delta": EVENT_DELTA,
    "running_balance": RUNNING_BALANCE,
    "nesting_level": NESTING_LEVEL,
    "next_event_time": NEXT_EVENT_TIME,
    "filter_start_events": FILTER_START_EVENTS,
    "call_duration": CALL_DURATION,
    "project_calls": FUNCTION_CALLS,
    "conform_to_table": CONFORM_TO_TABLE,
    "vehicle_sessions": VEHICLE_SESSIONS,
    "duration_shift": DURATION_SHIFT,
}

# Results of jobs that write, stated by what they must read back.
JOB_ORACLES = {
    "reconcile_exports": RECONCILE_EXPORTS,
}
