"""Reference SQL (DuckDB dialect) stating what the activity queries return.

The tables are registered as views under their own names.  These texts are the
independent statement of each result that the tests compare the Spark jobs
with; they are not used by the jobs.
"""

# Parsed events: accepted text to a UTC instant (naive timestamp in UTC) and UTC date.
PARSED_EVENTS_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(received_ts,
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(received_ts, '(Z|[+-]\d{2}:\d{2})$')
                                            THEN received_ts ELSE received_ts || 'Z' END AS TIMESTAMPTZ))
    END AS event_time
  FROM play_events
),
dated AS (SELECT *, CAST(event_time AS DATE) AS date FROM parsed)
"""

# Session flags per listener (or pooled when the partition omits listener_id).
_SESSIONS = r"""
gaps AS (
  SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
           OVER (PARTITION BY {keys} song_name, date ORDER BY event_time, event_id, event_post_ts) AS gap_us
  FROM dated WHERE song_name IS NOT NULL AND event_time IS NOT NULL
),
flags AS (SELECT *, (gap_us IS NULL OR gap_us > 300000000) AS new_session FROM gaps)
"""
LISTENER_SESSIONS_SQL = _SESSIONS.format(keys="listener_id,")
POOLED_SESSIONS_SQL = _SESSIONS.format(keys="")

_FEATURES = r"""
counts AS (SELECT {keys} date, count(*) AS session_count FROM flags WHERE new_session GROUP BY ALL),
cal AS (SELECT try_strptime(cal_date, '%Y-%m-%d')::DATE AS date, day_of_week FROM day_calendar),
joined AS (
  SELECT c.*, k.day_of_week, CAST(month(c.date) AS INTEGER) AS month,
    CASE WHEN count(*) OVER w = 7 THEN avg(c.session_count) OVER w END AS rolling_avg,
    CASE WHEN k.day_of_week IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend
  FROM counts c LEFT JOIN cal k ON c.date = k.date
  WINDOW w AS ({partition} ORDER BY c.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT {keys} date, session_count, day_of_week, month, rolling_avg, is_weekend FROM joined
  WHERE day_of_week IS NOT NULL AND rolling_avg IS NOT NULL
)
"""
LISTENER_FEATURES_SQL = _FEATURES.format(keys="listener_id,", partition="PARTITION BY c.listener_id")
POOLED_FEATURES_SQL = _FEATURES.format(keys="", partition="")

WITH_FEATURES = "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL + "," + LISTENER_FEATURES_SQL
WITH_POOLED_FEATURES = "WITH " + PARSED_EVENTS_SQL + "," + POOLED_SESSIONS_SQL + "," + POOLED_FEATURES_SQL

NORMALIZE_TIMESTAMPS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + """
SELECT event_id, received_ts, event_time,
  CASE WHEN received_ts IS NULL THEN 'null' WHEN event_time IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM dated"""
)

EVENT_DATE_SQL = "WITH " + PARSED_EVENTS_SQL + "SELECT event_id, event_time, date FROM dated"

DROP_NULL_KEYS_SQL = (
    "WITH " + PARSED_EVENTS_SQL
    + "SELECT event_id, listener_id, song_name, event_time, date FROM dated "
    + "WHERE song_name IS NOT NULL AND date IS NOT NULL"
)

EVENT_GAPS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT event_id, listener_id, song_name, event_time, date, gap_us FROM flags"
)

SESSION_START_FLAGS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT event_id, listener_id, song_name, event_time, date, new_session FROM flags"
)

KEEP_SESSION_STARTS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT event_id, listener_id, song_name, artist_name, event_type, event_time, event_post_ts, date "
    + "FROM flags WHERE new_session"
)

DAILY_SESSION_COUNTS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT listener_id, date, count(*) AS session_count FROM flags WHERE new_session GROUP BY ALL"
)

DAILY_COUNTS_SINGLE_SERIES_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + POOLED_SESSIONS_SQL
    + "SELECT date, count(*) AS session_count FROM flags WHERE new_session GROUP BY ALL"
)

NORMALIZE_DATE_KEYS_SQL = "SELECT try_strptime(cal_date, '%Y-%m-%d')::DATE AS date, day_of_week FROM day_calendar"

CALENDAR_LEFT_JOIN_SQL = WITH_FEATURES + "SELECT listener_id, date, session_count, day_of_week FROM joined"

MONTH_FEATURE_SQL = WITH_FEATURES + "SELECT listener_id, date, session_count, month FROM joined"

WEEKEND_FLAG_SQL = WITH_FEATURES + "SELECT listener_id, date, day_of_week, is_weekend FROM joined"

ROLLING_AVERAGE_SQL = WITH_FEATURES + "SELECT listener_id, date, session_count, rolling_avg FROM joined"

DAILY_FEATURES_SQL = WITH_FEATURES + "SELECT * FROM features"

DAILY_FEATURES_SINGLE_SERIES_SQL = WITH_POOLED_FEATURES + "SELECT * FROM features"

DAILY_SERIES_SQL = WITH_FEATURES + "SELECT listener_id, date, session_count FROM features ORDER BY 1, 2"

TREND_SERIES_SQL = WITH_FEATURES + "SELECT listener_id, date, session_count, rolling_avg FROM features ORDER BY 1, 2"

BAD_TIMESTAMP_QUARANTINE_SQL = (
    "WITH " + PARSED_EVENTS_SQL + r"""
SELECT event_id, listener_id, received_ts,
  CASE WHEN regexp_full_match(received_ts, '\s*') THEN 'blank' ELSE 'unparseable' END AS reason
FROM dated WHERE received_ts IS NOT NULL AND event_time IS NULL"""
)

# Session table of the cleaning job; among re-sent copies the earliest arrival is kept.
CLEAN_ACTIVITY_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT event_id, listener_id, song_name, artist_name, event_type, event_time AS event_ts, event_post_ts, "
    + "date, gap_us FROM flags WHERE new_session"
)

# Session starts as a streaming job emits them (the start row is the lowest event id at that time).
STREAMING_SESSION_STARTS_SQL = (
    "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL
    + "SELECT event_id, listener_id, song_name, event_time AS event_ts, date FROM flags WHERE new_session"
)
