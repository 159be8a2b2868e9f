"""DuckDB statements for the data tests and raw-row validation, over the raw
``event_stream``, ``user_snapshot`` and ``accepted_values`` views."""

from cohortlens.operators.facts_sql import EVENT_FACTS_SQL
from cohortlens.operators.staging import STAGED_EVENTS_SQL, _duck_trim


def _nulls(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM {source}" for c in cols)


CHECK_NOT_NULL_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL})
{_nulls('raw', 'event_stream', ['user_id', 'event_time', 'event_type'])}
UNION ALL
{_nulls('staged', 'staged', ['event_id', 'user_id', 'event_time', 'event_date', 'event_week',
                             'event_month', 'event_type', 'utm_source', 'gender'])}"""

CHECK_UNIQUE_EVENT_ID_SQL = f"""
SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences FROM ({EVENT_FACTS_SQL})
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

CHECK_DUPLICATE_USERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS row_count FROM user_snapshot
GROUP BY user_id HAVING count(*) > 1"""

CHECK_NEGATIVE_MILES_SQL = f"""
SELECT event_id, user_id, event_date, event_type, miles_amount FROM ({EVENT_FACTS_SQL})
WHERE miles_amount < 0"""

CHECK_RELATIONSHIPS_SQL = f"""
SELECT s.user_id, CAST(count(*) AS BIGINT) AS events, min(s.event_date) AS first_event_date
FROM ({STAGED_EVENTS_SQL}) s
WHERE s.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id = s.user_id)
GROUP BY s.user_id"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL}),
v AS (SELECT 'event_type' AS column_name, event_type AS value FROM staged
      UNION ALL SELECT 'platform', platform FROM staged
      UNION ALL SELECT 'country', country FROM staged
      UNION ALL SELECT 'transaction_category', transaction_category FROM staged)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM v
WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM accepted_values a WHERE a.column_name = v.column_name AND a.allowed_value = v.value)
GROUP BY ALL"""


def _in_domain(expr: str, column: str) -> str:
    return (f"EXISTS (SELECT 1 FROM accepted_values a WHERE a.column_name = '{column}' "
            f"AND a.allowed_value = {expr})")


VALIDATE_RAW_EVENTS_SQL = f"""
SELECT r.*, CASE
  WHEN user_id IS NULL OR {_duck_trim('user_id')} = '' THEN 'null_user_id'
  WHEN event_time IS NULL THEN 'null_event_time'
  WHEN event_type IS NULL THEN 'null_event_type'
  WHEN NOT {_in_domain(f"lower({_duck_trim('event_type')})", 'event_type')} THEN 'unknown_event_type'
  WHEN platform IS NOT NULL AND NOT {_in_domain(f"lower({_duck_trim('platform')})", 'platform')} THEN 'unknown_platform'
  WHEN country IS NOT NULL AND NOT {_in_domain(f"upper({_duck_trim('country')})", 'country')} THEN 'unknown_country'
  WHEN miles_amount < 0 THEN 'negative_miles'
END AS reason
FROM event_stream r"""
