"""Reference SQL (DuckDB dialect) for the feature-table summaries and classifier inputs."""

from cadence.plans.sql_activity import WITH_FEATURES, WITH_POOLED_FEATURES

_DESCRIBE = r"""
, longform AS (
  SELECT {keys} 'session_count' AS column_name, session_count::DOUBLE AS value FROM features
  UNION ALL SELECT {keys} 'month', month::DOUBLE FROM features
  UNION ALL SELECT {keys} 'rolling_avg', rolling_avg FROM features
  UNION ALL SELECT {keys} 'is_weekend', is_weekend::DOUBLE FROM features
  UNION ALL SELECT {keys} 'date', (date - DATE '1970-01-01')::DOUBLE FROM features
)
SELECT {keys} column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN column_name <> 'date' THEN stddev_samp(value) END AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
  max(value) AS max
FROM longform GROUP BY {keys} column_name
"""
DESCRIBE_COLUMNS_SQL = WITH_FEATURES + _DESCRIBE.format(keys="listener_id,")
DESCRIBE_SINGLE_SERIES_SQL = WITH_POOLED_FEATURES + _DESCRIBE.format(keys="")

_WEEK = r"""
, week(day_of_week, day_pos) AS (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                                        ('Friday', 5), ('Saturday', 6), ('Sunday', 7)),
listeners AS (SELECT DISTINCT listener_id FROM features),
grid AS (SELECT listener_id, day_of_week, day_pos FROM listeners, week)
"""
MEAN_BY_DAY_OF_WEEK_SQL = WITH_FEATURES + _WEEK + """
SELECT g.listener_id, g.day_of_week, g.day_pos::INTEGER AS day_pos,
  (SELECT avg(session_count) FROM features f WHERE f.listener_id = g.listener_id AND f.day_of_week = g.day_of_week)
    AS mean_count
FROM grid g"""

COMPLETE_CATEGORIES_SQL = WITH_FEATURES + _WEEK + """
SELECT g.listener_id, g.day_of_week, g.day_pos::INTEGER AS day_pos,
  (SELECT nullif(count(*), 0) FROM features f WHERE f.listener_id = g.listener_id AND f.day_of_week = g.day_of_week)
    AS n_days
FROM grid g"""

MEAN_BY_MONTH_SQL = WITH_FEATURES + """
SELECT listener_id, month, count(*) AS n_days, avg(session_count) AS mean_count FROM features GROUP BY ALL"""

MEDIAN_BY_DAY_TYPE_SQL = WITH_FEATURES + """
SELECT listener_id, is_weekend, count(*) AS n_days, quantile_cont(session_count, 0.5) AS median_count
FROM features GROUP BY ALL"""

MEDIAN_BY_DAY_TYPE_SINGLE_SERIES_SQL = WITH_POOLED_FEATURES + """
SELECT is_weekend, count(*) AS n_days, quantile_cont(session_count, 0.5) AS median_count,
  count(*) / sum(count(*)) OVER () AS share
FROM features GROUP BY is_weekend"""

_BOX = """
, q AS (
  SELECT listener_id, is_weekend, quantile_cont(session_count, 0.25) AS q1,
    quantile_cont(session_count, 0.5) AS median, quantile_cont(session_count, 0.75) AS q3
  FROM features GROUP BY ALL
),
w AS (
  SELECT q.*, least(q1, (SELECT min(session_count) FROM features f WHERE f.listener_id = q.listener_id
      AND f.is_weekend = q.is_weekend AND f.session_count >= q1 - 1.5 * (q3 - q1)))::DOUBLE AS lo_whisker,
    greatest(q3, (SELECT max(session_count) FROM features f WHERE f.listener_id = q.listener_id
      AND f.is_weekend = q.is_weekend AND f.session_count <= q3 + 1.5 * (q3 - q1)))::DOUBLE AS hi_whisker
  FROM q
)
"""
BOX_SUMMARY_SQL = WITH_FEATURES + _BOX + """
SELECT w.listener_id, w.is_weekend, q1, median, q3, lo_whisker, hi_whisker,
  (SELECT count(*) FROM features f WHERE f.listener_id = w.listener_id AND f.is_weekend = w.is_weekend
     AND (f.session_count < lo_whisker OR f.session_count > hi_whisker)) AS n_outliers
FROM w"""

BOX_OUTLIERS_SQL = WITH_FEATURES + _BOX + """
SELECT f.listener_id, f.date, f.is_weekend, f.session_count, w.lo_whisker, w.hi_whisker
FROM features f JOIN w USING (listener_id, is_weekend)
WHERE f.session_count < w.lo_whisker OR f.session_count > w.hi_whisker"""

COHORT_FILTER_SQL = WITH_FEATURES + """
SELECT listener_id, date, session_count FROM features WHERE day_of_week IN ('Saturday', 'Sunday')"""

CLASS_BALANCE_SQL = WITH_FEATURES + """
SELECT listener_id, is_weekend, count(*) AS n_days,
  count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM features GROUP BY listener_id, is_weekend"""

LABEL_NAMES_SQL = WITH_FEATURES + """
SELECT listener_id, date, is_weekend, CASE WHEN is_weekend = 0 THEN 'Weekday' ELSE 'Weekend' END AS label_name
FROM features"""

SELECT_FEATURES_SQL = WITH_FEATURES + """
SELECT listener_id, date, session_count, rolling_avg, month, is_weekend FROM features"""

# Statistics without p-values (DuckDB has no incomplete beta function).
WELCH_STATISTICS_SQL = WITH_FEATURES + """
, m AS (
  SELECT listener_id,
    count(*) FILTER (WHERE day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday')) AS n1,
    count(*) FILTER (WHERE day_of_week IN ('Saturday','Sunday')) AS n2,
    avg(session_count) FILTER (WHERE day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday')) AS m1,
    avg(session_count) FILTER (WHERE day_of_week IN ('Saturday','Sunday')) AS m2,
    var_samp(session_count) FILTER (WHERE day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday')) AS v1,
    var_samp(session_count) FILTER (WHERE day_of_week IN ('Saturday','Sunday')) AS v2
  FROM features GROUP BY listener_id
)
SELECT listener_id, n1 AS n_weekday, n2 AS n_weekend, m1 AS mean_weekday, m2 AS mean_weekend,
  CASE WHEN n1 >= 2 AND n2 >= 2 AND (v1 > 0 OR v2 > 0) THEN (m1 - m2) / sqrt(v1 / n1 + v2 / n2) END AS t_stat,
  CASE WHEN n1 >= 2 AND n2 >= 2 AND (v1 > 0 OR v2 > 0)
       THEN (v1 / n1 + v2 / n2) ^ 2 / ((v1 / n1) ^ 2 / (n1 - 1) + (v2 / n2) ^ 2 / (n2 - 1)) END AS df
FROM m"""

_ANOVA = """
, g AS (SELECT listener_id, {group} AS grp, count(*) AS n, avg(session_count) AS m,
               coalesce(var_samp(session_count), 0) AS v FROM features {where} GROUP BY ALL),
gm AS (SELECT *, sum(n * m) OVER (PARTITION BY listener_id) / sum(n) OVER (PARTITION BY listener_id) AS grand FROM g),
s AS (SELECT listener_id, sum(n) AS n_rows, count(*)::INTEGER AS n_groups,
             sum(n * (m - grand) ^ 2) AS ssb, sum((n - 1) * v) AS ssw FROM gm GROUP BY listener_id)
SELECT listener_id, n_rows, n_groups,
  CASE WHEN {need} AND n_rows > n_groups AND ssw > 0
       THEN round((ssb / (n_groups - 1)) / (ssw / (n_rows - n_groups)), 12) END AS f_stat
FROM s"""
ANOVA_MONTH_STATISTICS_SQL = WITH_FEATURES + _ANOVA.format(group="month", where="", need="n_groups >= 2")
ANOVA_DAY_OF_WEEK_STATISTICS_SQL = WITH_FEATURES + _ANOVA.format(
    group="day_of_week",
    where="WHERE day_of_week IN ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')",
    need="n_groups = 7",
)
