"""DuckDB statements for the segment reports and the exact part of the date ranges."""

from cohortlens.operators.facts_sql import EVENT_FACTS_SQL
from cohortlens.operators.segments import OVERLAP_DIMENSIONS, SEGMENTS
from cohortlens.operators.users_sql import USER_DIMENSION_SQL

_FACTS = f"""
WITH facts AS (SELECT f.*, u.acquisition_channel, u.user_tier
  FROM ({EVENT_FACTS_SQL}) f JOIN ({USER_DIMENSION_SQL}) u ON f.user_id = u.user_id)"""

SEGMENT_CUBE_SQL = f"""{_FACTS},
periods AS (SELECT 'Daily' AS period, event_date AS activity_period, * FROM facts
  UNION ALL SELECT 'Weekly', event_week, * FROM facts UNION ALL SELECT 'Monthly', event_month, * FROM facts)
SELECT period, activity_period,
  concat_ws(',', {', '.join(f"CASE WHEN grouping({s}) = 0 THEN '{s}' END" for s in SEGMENTS)}) AS split_by,
  {', '.join(SEGMENTS)}, count(DISTINCT user_id) AS total_user, count(*) AS events,
  sum(CASE WHEN event_type = 'miles_earned' THEN miles_amount ELSE 0 END) AS total_miles_earned,
  sum(CASE WHEN event_type = 'miles_redeemed' THEN miles_amount ELSE 0 END) AS total_miles_redeemed
FROM periods GROUP BY period, activity_period, CUBE ({', '.join(SEGMENTS)})"""

_MEMBERS = " UNION ".join(f"SELECT event_month, '{d}' AS dimension, {d} AS value, user_id FROM facts WHERE {d} IS NOT NULL"
                          for d in OVERLAP_DIMENSIONS)

SEGMENT_OVERLAP_SQL = f"""{_FACTS},
members AS ({_MEMBERS}),
sizes AS (SELECT event_month, dimension, value, count(*) AS users FROM members GROUP BY ALL),
shared AS (SELECT a.event_month, a.dimension AS dimension_a, a.value AS value_a, b.dimension AS dimension_b,
    b.value AS value_b, count(*) AS users_both
  FROM members a JOIN members b ON a.event_month = b.event_month AND a.user_id = b.user_id
    AND (a.dimension, a.value) < (b.dimension, b.value) GROUP BY ALL)
SELECT s.event_month, dimension_a, value_a, dimension_b, value_b, a.users AS users_a, b.users AS users_b, users_both
FROM shared s
JOIN sizes a ON a.event_month = s.event_month AND a.dimension = dimension_a AND a.value = value_a
JOIN sizes b ON b.event_month = s.event_month AND b.dimension = dimension_b AND b.value = value_b"""

#: Every amount of a range's transactions in ascending order, beside the exact counts.
DATE_RANGE_AMOUNTS_SQL = f"""{_FACTS},
months AS (SELECT DISTINCT event_month FROM facts)
SELECT a.event_month AS range_start, CAST(b.event_month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS range_end, country,
  count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE is_transactional AND raw_miles_amount IS NOT NULL) AS transactions,
  list(raw_miles_amount ORDER BY raw_miles_amount) FILTER (WHERE is_transactional AND raw_miles_amount IS NOT NULL) AS amounts
FROM months a JOIN months b ON a.event_month <= b.event_month
JOIN facts f ON f.event_month BETWEEN a.event_month AND b.event_month
GROUP BY ALL"""
