"""Reference SQL (DuckDB dialect) for the raw-log profiles."""

from cadence.plans.sql_activity import LISTENER_SESSIONS_SQL, PARSED_EVENTS_SQL

_WITH_FLAGS = "WITH " + PARSED_EVENTS_SQL + "," + LISTENER_SESSIONS_SQL

LISTENER_ACTIVITY_TOTALS_SQL = _WITH_FLAGS + """
, ev AS (SELECT listener_id, count(*) AS n_events FROM play_events GROUP BY listener_id),
ss AS (SELECT listener_id, count(*) AS n_sessions, count(DISTINCT date) AS active_dates,
              min(date) AS first_date, max(date) AS last_date FROM flags WHERE new_session GROUP BY listener_id)
SELECT ev.listener_id, n_events, coalesce(n_sessions, 0) AS n_sessions, coalesce(active_dates, 0) AS active_dates,
  first_date, last_date, coalesce(n_sessions, 0) / (SELECT count(*) FROM flags WHERE new_session) AS session_share
FROM ev LEFT JOIN ss USING (listener_id)"""

TOP_SONGS_PER_LISTENER_SQL = _WITH_FLAGS + """
, c AS (SELECT listener_id, song_name, count(*) AS n_sessions FROM flags WHERE new_session GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n_sessions DESC, song_name) AS song_rank FROM c)
SELECT listener_id, song_rank::INTEGER AS song_rank, song_name, n_sessions FROM r WHERE song_rank <= 10"""

SONGS_PLAYED_NEXT_SQL = _WITH_FLAGS + """
, pairs AS (SELECT song_name, lead(song_name) OVER (PARTITION BY listener_id, date ORDER BY event_time, event_id, song_name) AS next_song
            FROM flags WHERE new_session),
c AS (SELECT song_name, next_song, count(*) AS n_times FROM pairs WHERE song_name <> next_song GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY song_name ORDER BY n_times DESC, next_song) AS next_rank FROM c)
SELECT song_name, next_rank::INTEGER AS next_rank, next_song, n_times FROM r WHERE next_rank <= 10"""

LATE_ARRIVAL_PROFILE_SQL = "WITH " + PARSED_EVENTS_SQL + """
, d AS (SELECT date, epoch_us(event_post_ts) - epoch_us(event_time) AS delay FROM dated
        WHERE event_time IS NOT NULL AND event_post_ts IS NOT NULL)
SELECT date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600000000) AS n_late_hour,
  count(*) FILTER (WHERE delay > 86400000000) AS n_late_day, trunc(max(delay) / 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY date"""

TIMESTAMP_FORMAT_PROFILE_SQL = "WITH " + PARSED_EVENTS_SQL + r"""
, f AS (SELECT CASE WHEN received_ts IS NULL THEN 'null' WHEN event_time IS NULL THEN 'invalid'
                    WHEN ends_with(received_ts, 'Z') THEN 'utc_z'
                    WHEN regexp_matches(received_ts, '[+-]\d{2}:\d{2}$') THEN 'offset' ELSE 'naive' END AS family,
               coalesce(regexp_matches(received_ts, ':\d{2}\.\d{1,6}'), false) AS frac
        FROM dated)
SELECT family, count(*) AS n_rows, count(*) FILTER (WHERE frac) AS n_fraction FROM f GROUP BY family"""

SESSION_GAP_HISTOGRAM_SQL = _WITH_FLAGS + """
, b AS (
  SELECT CASE WHEN gap_us = 0 THEN 1 WHEN gap_us <= 60000000 THEN 2 WHEN gap_us <= 240000000 THEN 3
              WHEN gap_us < 300000000 THEN 4 WHEN gap_us = 300000000 THEN 5 WHEN gap_us <= 301000000 THEN 6
              WHEN gap_us <= 1800000000 THEN 7 ELSE 8 END AS bucket_pos
  FROM flags WHERE gap_us IS NOT NULL
)
SELECT ['0', '(0,60s]', '(60s,240s]', '(240s,300s)', '300s', '(300s,301s]', '(301s,30m]', '>30m'][bucket_pos] AS bucket,
  bucket_pos::INTEGER AS bucket_pos, count(*) AS n_gaps
FROM b GROUP BY bucket_pos"""

APPROX_SONG_SESSION_COUNTS_SQL = _WITH_FLAGS + """
, c AS (SELECT song_name, count(*) AS est_sessions FROM flags WHERE new_session GROUP BY song_name)
SELECT * FROM c WHERE est_sessions >= 0.001 * (SELECT sum(est_sessions) FROM c)"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM play_events),
n AS (SELECT event_id, count(*) AS n_rows FROM play_events GROUP BY event_id HAVING count(*) > 1),
k AS (SELECT event_id, count(*) AS n_versions FROM v GROUP BY event_id),
d AS (
  SELECT event_id, list_filter([
    CASE WHEN count(DISTINCT listener_id) + max((listener_id IS NULL)::INT) > 1 THEN 'listener_id' END,
    CASE WHEN count(DISTINCT song_name) + max((song_name IS NULL)::INT) > 1 THEN 'song_name' END,
    CASE WHEN count(DISTINCT artist_name) + max((artist_name IS NULL)::INT) > 1 THEN 'artist_name' END,
    CASE WHEN count(DISTINCT album_name) + max((album_name IS NULL)::INT) > 1 THEN 'album_name' END,
    CASE WHEN count(DISTINCT event_type) + max((event_type IS NULL)::INT) > 1 THEN 'event_type' END,
    CASE WHEN count(DISTINCT received_ts) + max((received_ts IS NULL)::INT) > 1 THEN 'received_ts' END,
    CASE WHEN count(DISTINCT event_ts) + max((event_ts IS NULL)::INT) > 1 THEN 'event_ts' END,
    CASE WHEN count(DISTINCT event_post_ts) + max((event_post_ts IS NULL)::INT) > 1 THEN 'event_post_ts' END,
    CASE WHEN count(DISTINCT utc_offset_seconds) + max((utc_offset_seconds IS NULL)::INT) > 1
         THEN 'utc_offset_seconds' END,
    CASE WHEN count(DISTINCT play_duration_ms) + max((play_duration_ms IS NULL)::INT) > 1 THEN 'play_duration_ms' END,
    CASE WHEN count(DISTINCT media_duration_ms) + max((media_duration_ms IS NULL)::INT) > 1
         THEN 'media_duration_ms' END,
    CASE WHEN count(DISTINCT end_reason_type) + max((end_reason_type IS NULL)::INT) > 1 THEN 'end_reason_type' END,
    CASE WHEN count(DISTINCT container_type) + max((container_type IS NULL)::INT) > 1 THEN 'container_type' END,
    CASE WHEN count(DISTINCT shuffle_play) + max((shuffle_play IS NULL)::INT) > 1 THEN 'shuffle_play' END,
    CASE WHEN count(DISTINCT device_type) + max((device_type IS NULL)::INT) > 1 THEN 'device_type' END,
    CASE WHEN count(DISTINCT client_ip_address) + max((client_ip_address IS NULL)::INT) > 1
         THEN 'client_ip_address' END,
    CASE WHEN count(DISTINCT ip_country_code) + max((ip_country_code IS NULL)::INT) > 1 THEN 'ip_country_code' END
  ], lambda x: x IS NOT NULL) AS differing
  FROM play_events GROUP BY event_id
)
SELECT n.event_id, n.n_rows, k.n_versions, k.n_versions = 1 AS exact_only, d.differing
FROM n JOIN k USING (event_id) JOIN d USING (event_id)"""

SESSION_LENGTH_PROFILE_SQL = "WITH " + PARSED_EVENTS_SQL + """
, ev AS (SELECT DISTINCT listener_id, song_name, date, event_id, epoch_us(event_time) AS t FROM dated
         WHERE song_name IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY listener_id, song_name, date ORDER BY t, event_id NULLS FIRST) AS gap FROM ev),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 300000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY listener_id, song_name, date ORDER BY t, event_id NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g),
s AS (SELECT listener_id, count(*) AS n_events, max(t) - min(t) AS duration_us FROM n
      GROUP BY listener_id, song_name, date, session_no),
b AS (SELECT *, CASE WHEN duration_us = 0 THEN 1 WHEN duration_us <= 60000000 THEN 2 WHEN duration_us <= 300000000 THEN 3
                     WHEN duration_us <= 900000000 THEN 4 WHEN duration_us <= 1800000000 THEN 5
                     WHEN duration_us <= 3600000000 THEN 6 ELSE 7 END AS bucket_pos FROM s)
SELECT listener_id, ['0', '(0,1m]', '(1m,5m]', '(5m,15m]', '(15m,30m]', '(30m,1h]', '>1h'][bucket_pos] AS bucket,
  bucket_pos::INTEGER AS bucket_pos, count(*) AS n_sessions, sum(n_events)::BIGINT AS n_events,
  avg(n_events) AS mean_events, max(n_events) AS max_events,
  avg(duration_us) / 60000000::DOUBLE AS mean_minutes, max(duration_us) / 60000000::DOUBLE AS max_minutes
FROM b GROUP BY listener_id, bucket_pos"""

LISTENER_WEEKLY_RHYTHM_SQL = _WITH_FLAGS + """
, s AS (SELECT listener_id, date, hour(event_time) AS hour, count(*) AS n FROM flags WHERE new_session GROUP BY ALL)
SELECT listener_id,
  ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(date)] AS day_of_week,
  isodow(date)::INTEGER AS day_pos, hour::INTEGER AS hour, sum(n)::BIGINT AS n_sessions, count(*) AS n_dates
FROM s GROUP BY ALL"""

COMPACT_EVENT_LOG_SQL = """
SELECT * FROM play_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_post_ts DESC) = 1"""


# Session starts, each with the values of its last delivered version.
_LATEST_STARTS = _WITH_FLAGS + """
, v AS (SELECT listener_id, song_name, event_time, event_id, arg_max(struct_pack(a := artist_name, c := ip_country_code), event_post_ts) AS last
        FROM dated GROUP BY ALL),
s AS (SELECT f.listener_id, f.date, year(f.date)::INTEGER AS year, f.song_name, v.last.a AS artist_name, v.last.c AS country
      FROM flags f JOIN v USING (listener_id, song_name, event_time, event_id) WHERE new_session)
"""

YEAR_IN_REVIEW_SQL = _LATEST_STARTS + """
, songs AS (SELECT listener_id, year, song_name, count(*) AS n FROM s GROUP BY ALL),
artists AS (SELECT listener_id, year, artist_name, count(*) AS n FROM s WHERE artist_name IS NOT NULL GROUP BY ALL),
fans AS (SELECT *, rank() OVER (PARTITION BY year, artist_name ORDER BY n DESC) AS fan_rank,
           row_number() OVER (PARTITION BY listener_id, year ORDER BY n DESC, artist_name) AS place FROM artists),
days AS (SELECT listener_id, year, date, count(*) AS n,
           date - row_number() OVER (PARTITION BY listener_id, year ORDER BY date)::INTEGER AS run FROM s GROUP BY listener_id, year, date),
streaks AS (SELECT listener_id, year, count(*) AS length FROM days GROUP BY listener_id, year, run)
SELECT t.listener_id, t.year, sum(t.n)::BIGINT AS n_sessions, count(*) AS n_songs,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM songs o WHERE o.listener_id = t.listener_id AND o.song_name = t.song_name AND o.year < t.year)) AS new_songs,
  first(t.song_name ORDER BY t.n DESC, t.song_name) AS top_song, any_value(f.artist_name) AS top_artist, any_value(f.fan_rank) AS fan_rank,
  (SELECT first(d.date ORDER BY d.n DESC, d.date) FROM days d WHERE d.listener_id = t.listener_id AND d.year = t.year) AS busiest_date,
  (SELECT max(length) FROM streaks k WHERE k.listener_id = t.listener_id AND k.year = t.year)::INTEGER AS longest_streak
FROM songs t LEFT JOIN fans f ON f.listener_id = t.listener_id AND f.year = t.year AND f.place = 1
GROUP BY t.listener_id, t.year"""

SHAREABLE_COUNTRY_COUNTS_SQL = _LATEST_STARTS + """
, m AS (SELECT date_trunc('month', date)::DATE AS month, country, listener_id FROM s),
g AS (SELECT month, country, count(DISTINCT listener_id) AS n_listeners, count(*) AS n_sessions FROM m GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_listeners, country) AS place,
        count(*) FILTER (n_listeners < 5) OVER (PARTITION BY month) AS small FROM g),
merged AS (SELECT a.month, a.place, count(DISTINCT m.listener_id) AS reached
           FROM o a JOIN o b ON b.month = a.month AND b.place <= a.place JOIN m ON m.month = b.month AND m.country = b.country
           WHERE a.small > 0 AND a.place >= a.small GROUP BY a.month, a.place),
cut AS (SELECT month, min(place) AS place, arg_min(reached, place) AS reached FROM merged WHERE reached >= 5 GROUP BY month)
SELECT o.month, '(other)' AS country, any_value(cut.reached) AS n_listeners, sum(o.n_sessions)::BIGINT AS n_sessions
FROM o JOIN cut ON o.month = cut.month AND o.place <= cut.place GROUP BY o.month
UNION ALL
SELECT o.month, o.country, o.n_listeners, o.n_sessions FROM o LEFT JOIN cut USING (month)
WHERE o.small = 0 OR o.place > cut.place"""
