"""DuckDB statement for the event facts over the raw ``event_stream`` view."""

from cohortlens.operators.staging import STAGED_EVENTS_SQL
from cohortlens.operators.users_sql import USER_DIMENSION_SQL


def event_facts_sql(staged_sql: str = STAGED_EVENTS_SQL,
                    users_sql: str = USER_DIMENSION_SQL) -> str:
    return f"""
SELECT s.event_id, s.user_id, s.event_time, s.event_date, s.event_week, s.event_month,
  u.first_event_date, u.first_event_month,
  CAST(date_diff('day', u.first_event_date, s.event_date) AS BIGINT) AS first_touch_days,
  CAST(date_diff('month', u.first_event_month, s.event_month) AS BIGINT) AS first_touch_months,
  s.event_type, s.transaction_category, coalesce(s.miles_amount, 0) AS miles_amount,
  s.miles_amount AS raw_miles_amount, s.platform, s.utm_source, s.country, s.gender,
  s.event_type IN ('miles_earned', 'miles_redeemed') AS is_transactional,
  s.event_type = 'miles_earned' AS is_earning,
  s.event_type = 'miles_redeemed' AS is_redemption,
  s.event_type IN ('like', 'share') AS is_social,
  s.event_type = 'reward_search' AS is_discovery
FROM ({staged_sql}) s JOIN ({users_sql}) u ON s.user_id = u.user_id"""


EVENT_FACTS_SQL = event_facts_sql()
