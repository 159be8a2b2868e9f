"""DuckDB statements for the activity, insight, history and incremental
outputs, over the raw views. Trailing-window counts use range joins and
sessions use per-user windows, a different shape from the Spark code."""

from cohortlens.operators.facts_sql import EVENT_FACTS_SQL, event_facts_sql
from cohortlens.operators.growth_sql import GROWTH_PER_USER_SQL
from cohortlens.operators.staging import STAGED_EVENTS_SQL, _duck_trim, staged_events_sql
from cohortlens.operators.users_sql import USER_DIMENSION_SQL, USER_TIERS_SQL, user_dimension_sql

BOTH_DELIVERIES = "(SELECT * FROM event_stream UNION ALL SELECT * FROM event_increment)"
STAGED_BOTH_SQL = staged_events_sql(BOTH_DELIVERIES)
ALL_DELIVERIES = """(SELECT * FROM event_stream UNION ALL SELECT * FROM event_increment
  UNION ALL SELECT * EXCLUDE (delivery_no) FROM event_deliveries)"""

_USER_DAYS = f"staged AS ({STAGED_EVENTS_SQL}), ud AS (SELECT DISTINCT user_id, event_date FROM staged)"
_CALENDAR = ("cal AS (SELECT CAST(d AS DATE) AS event_date FROM "
             "(SELECT range AS d FROM range((SELECT min(event_date) FROM staged), "
             "(SELECT max(event_date) FROM staged) + INTERVAL 1 DAY, INTERVAL 1 DAY)))")

ACTIVE_USER_COUNTS_SQL = f"""
WITH {_USER_DAYS},
days AS (SELECT event_date, CAST(count(*) AS BIGINT) AS dau FROM ud GROUP BY event_date)
SELECT d.event_date, d.dau,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM ud
   WHERE ud.event_date BETWEEN d.event_date - 6 AND d.event_date) AS wau,
  (SELECT CAST(count(DISTINCT user_id) AS BIGINT) FROM ud
   WHERE ud.event_date BETWEEN d.event_date - 27 AND d.event_date) AS mau,
  d.dau / (SELECT count(DISTINCT user_id) FROM ud
           WHERE ud.event_date BETWEEN d.event_date - 27 AND d.event_date) AS stickiness
FROM days d"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_USER_DAYS}, {_CALENDAR}
SELECT c.event_date,
  CAST(count(DISTINCT CASE WHEN ud.event_date >= c.event_date - 6 THEN ud.user_id END) AS BIGINT) AS active_7d,
  CAST(count(DISTINCT ud.user_id) AS BIGINT) AS active_28d
FROM cal c LEFT JOIN ud ON ud.event_date BETWEEN c.event_date - 27 AND c.event_date
GROUP BY c.event_date"""

METRIC_ANOMALIES_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL}), {_CALENDAR},
daily AS (SELECT event_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
            sum(CASE WHEN event_type = 'miles_earned' THEN miles_amount END) AS miles_earned
          FROM staged GROUP BY event_date),
series AS (SELECT c.event_date, coalesce(d.dau, 0) AS dau, coalesce(d.miles_earned, 0) AS miles_earned
           FROM cal c LEFT JOIN daily d USING (event_date)),
m AS (SELECT event_date, 'dau' AS metric, dau AS value FROM series
      UNION ALL SELECT event_date, 'miles_earned', miles_earned FROM series),
s AS (SELECT *, count(value) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS stddev
      FROM m WINDOW w AS (PARTITION BY metric ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT event_date, metric, value, mean, stddev,
  CASE WHEN stddev <> 0 THEN (value - mean) / stddev END AS z
FROM s WHERE n = 28 AND stddev <> 0 AND abs((value - mean) / stddev) > 3"""

MILES_LIABILITY_SQL = f"""
WITH facts AS ({EVENT_FACTS_SQL}),
d AS (SELECT event_date,
        sum(CASE WHEN event_type = 'miles_earned' THEN miles_amount ELSE 0 END) AS earned,
        sum(CASE WHEN event_type = 'miles_redeemed' THEN miles_amount ELSE 0 END) AS redeemed
      FROM facts GROUP BY event_date)
SELECT event_date, earned, redeemed,
  sum(earned - redeemed) OVER (ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS outstanding
FROM d"""

COHORT_MILES_LTV_SQL = f"""
WITH facts AS ({EVENT_FACTS_SQL}),
c AS (SELECT first_event_month, CAST(count(DISTINCT user_id) AS BIGINT) AS cohort_users,
        max(first_touch_months) AS mx FROM facts GROUP BY ALL),
g AS (SELECT first_event_month, cohort_users, CAST(o AS BIGINT) AS months_since
      FROM c, LATERAL (SELECT range AS o FROM range(0, c.mx + 1))),
n AS (SELECT first_event_month, first_touch_months AS months_since,
        sum(CASE WHEN event_type = 'miles_earned' THEN miles_amount ELSE 0 END)
        - sum(CASE WHEN event_type = 'miles_redeemed' THEN miles_amount ELSE 0 END) AS net
      FROM facts GROUP BY ALL)
SELECT g.first_event_month AS cohort_month, g.months_since, g.cohort_users,
  sum(coalesce(n.net, 0)) OVER w AS cum_net_miles,
  sum(coalesce(n.net, 0)) OVER w / g.cohort_users AS net_per_user
FROM g LEFT JOIN n USING (first_event_month, months_since)
WINDOW w AS (PARTITION BY g.first_event_month ORDER BY g.months_since
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TOP_EARNERS_MONTHLY_SQL = f"""
WITH facts AS ({EVENT_FACTS_SQL}),
s AS (SELECT event_month, user_id, sum(miles_amount) AS miles_earned FROM facts
      WHERE event_type = 'miles_earned' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY event_month ORDER BY miles_earned DESC) AS BIGINT) AS rank FROM s)
SELECT * FROM r WHERE rank <= 10"""

CATEGORY_SHARE_BY_COUNTRY_SQL = f"""
WITH facts AS ({EVENT_FACTS_SQL}),
c AS (SELECT country, transaction_category, CAST(count(*) AS BIGINT) AS transactions,
        sum(miles_amount) AS miles FROM facts WHERE is_transactional GROUP BY ALL)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY country) AS share FROM c"""

PLATFORM_SWITCHING_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL}), users AS ({USER_DIMENSION_SQL}),
p AS (SELECT user_id, count(DISTINCT platform) AS n FROM staged GROUP BY user_id)
SELECT u.acquisition_platform, u.platform, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE p.n > 1) AS BIGINT) AS multi_platform_users
FROM users u LEFT JOIN p ON p.user_id = u.user_id GROUP BY ALL"""

RESURRECTION_GAPS_SQL = f"""
SELECT period,
  CAST(CASE period WHEN 'Daily' THEN date_diff('day', prev_active_date, activity_date)
                   WHEN 'Weekly' THEN date_diff('day', prev_active_date, activity_date) // 7
                   ELSE date_diff('month', prev_active_date, activity_date) END - 1 AS BIGINT) AS gap_periods,
  CAST(count(*) AS BIGINT) AS resurrections
FROM ({GROWTH_PER_USER_SQL}) WHERE user_classification = 'Resurrected' GROUP BY ALL"""

CHURN_BY_TIER_SQL = f"""
SELECT g.activity_date, t.user_tier, CAST(count(*) AS BIGINT) AS churned_users
FROM ({GROWTH_PER_USER_SQL}) g LEFT JOIN ({USER_TIERS_SQL}) t ON t.user_id = g.user_id
WHERE g.period = 'Monthly' AND g.user_classification = 'Churned' GROUP BY ALL"""

CHANNEL_PERFORMANCE_SQL = f"""
WITH users AS ({USER_DIMENSION_SQL}), facts AS ({EVENT_FACTS_SQL}),
w4 AS (SELECT DISTINCT user_id FROM facts WHERE first_touch_days BETWEEN 28 AND 34)
SELECT u.acquisition_channel, CAST(count(*) AS BIGINT) AS users,
  count(*) FILTER (WHERE u.is_transacting_user) / count(*) AS transacting_share,
  avg(u.miles_earned) AS avg_miles_earned,
  count(w4.user_id) / count(*) AS retained_week4
FROM users u LEFT JOIN w4 ON w4.user_id = u.user_id GROUP BY ALL"""

TIME_TO_FIRST_TRANSACTION_SQL = f"""
SELECT first_event_month, days_to_first_transaction, CAST(count(*) AS BIGINT) AS users
FROM ({USER_DIMENSION_SQL}) GROUP BY ALL"""

NEW_USER_ACTIVATION_SQL = f"""
SELECT *, activated / new_users AS activation_rate FROM (
  SELECT CAST(date_trunc('week', first_event_date) AS DATE) AS cohort_week,
    CAST(count(*) AS BIGINT) AS new_users,
    CAST(count(*) FILTER (WHERE days_to_first_transaction BETWEEN 0 AND 6) AS BIGINT) AS activated
  FROM ({USER_DIMENSION_SQL}) GROUP BY ALL)"""

USER_SESSIONS_SQL = f"""
WITH staged AS ({STAGED_EVENTS_SQL}),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM staged),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_type IN ('miles_earned', 'miles_redeemed')) AS BIGINT) AS transactions,
  coalesce(sum(CASE WHEN event_type = 'miles_earned' THEN coalesce(miles_amount, 0) END), 0) AS miles_earned
FROM s GROUP BY user_id, sid"""


def user_history_sql(staged_sql: str = STAGED_EVENTS_SQL) -> str:
    return f"""
WITH staged AS ({staged_sql}),
l AS (SELECT *, lag(gender) OVER w AS pg, lag(country) OVER w AS pc, lag(platform) OVER w AS pp,
        row_number() OVER w AS rn
      FROM staged WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
v AS (SELECT user_id, gender, country, platform, event_time AS valid_from FROM l
      WHERE rn = 1 OR gender IS DISTINCT FROM pg OR country IS DISTINCT FROM pc
         OR platform IS DISTINCT FROM pp)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""


USER_HISTORY_SCD2_SQL = user_history_sql()

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
             epoch_us(loaded_at) - epoch_us(event_time) AS late
           FROM {BOTH_DELIVERIES} WHERE event_time IS NOT NULL),
a AS (SELECT event_date, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE late > 3600000000) AS BIGINT) AS late_rows,
        CAST(count(*) FILTER (WHERE late > 259200000000) AS BIGINT) AS beyond_lookback_rows,
        max(late) AS mx FROM r GROUP BY event_date)
SELECT event_date, rows, late_rows, beyond_lookback_rows,
  CAST((mx - (((mx % 1000000) + 1000000) % 1000000)) // 1000000 AS BIGINT) AS max_lateness_seconds
FROM a"""

REPLAY_DUPLICATE_REPORT_SQL = f"""
WITH r AS (SELECT * FROM event_stream WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, {_duck_trim('user_id')} AS uid,
        event_time, count(*) AS n
      FROM r GROUP BY ALL)
SELECT event_date, CAST(sum(n) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT (uid, event_time)) AS BIGINT) AS kept_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats,
  CAST(sum(n) - count(DISTINCT (uid, event_time)) AS BIGINT) AS removed_rows
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
             {_duck_trim('user_id')} AS uid, event_time, count(*) AS n
      FROM r GROUP BY user_id, event_time, gender, event_type, transaction_category, miles_amount,
               platform, utm_source, country, loaded_at)
GROUP BY event_date"""

MERGE_INCREMENT_EVENTS_SQL = STAGED_BOTH_SQL

FIRST_SEEN_CORRECTIONS_SQL = f"""
WITH o AS (SELECT user_id, min(event_date) AS old_first_event_date FROM ({STAGED_EVENTS_SQL}) GROUP BY user_id),
n AS (SELECT user_id, min(event_date) AS new_first_event_date, CAST(count(*) AS BIGINT) AS rows_to_restate
      FROM ({STAGED_BOTH_SQL}) GROUP BY user_id)
SELECT o.user_id, old_first_event_date, new_first_event_date, rows_to_restate
FROM o JOIN n ON o.user_id = n.user_id WHERE new_first_event_date < old_first_event_date"""

_SNAPSHOT_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, total_events ASC) AS rn
  FROM user_snapshot WHERE user_id IS NOT NULL) WHERE rn = 1"""

TIER_MIGRATION_SQL = f"""
SELECT p.user_tier AS prior_tier, c.user_tier AS current_tier, CAST(count(*) AS BIGINT) AS users
FROM ({_SNAPSHOT_LATEST}) p FULL OUTER JOIN ({USER_TIERS_SQL}) c ON p.user_id = c.user_id
GROUP BY ALL"""

MERGE_USER_DIMENSION_SQL = f"""
WITH fresh AS ({USER_DIMENSION_SQL}), prior AS ({_SNAPSHOT_LATEST})
SELECT user_id, first_event_date, acquisition_channel, acquisition_platform, gender, country, platform,
  last_event_date, total_events, user_tier, TIMESTAMPTZ '2025-07-02 00:00:00+00' AS updated_at,
  true AS is_fresh FROM fresh
UNION ALL
SELECT user_id, first_event_date, acquisition_channel, acquisition_platform, gender, country, platform,
  last_event_date, total_events, user_tier, updated_at, false FROM prior
WHERE user_id NOT IN (SELECT user_id FROM fresh)"""

_FACTS_BOTH = event_facts_sql(STAGED_BOTH_SQL, USER_DIMENSION_SQL.replace(
    "event_stream", BOTH_DELIVERIES))

INCREMENTAL_FACT_REFRESH_SQL = f"""
SELECT * FROM ({_FACTS_BOTH}) WHERE event_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-03'
UNION ALL
SELECT * FROM ({EVENT_FACTS_SQL}) WHERE NOT (event_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-03')"""

LIFECYCLE_STEADY_STATE_SQL = f"""
WITH g AS (SELECT * FROM ({GROWTH_PER_USER_SQL}) WHERE period = 'Monthly'),
lm AS (SELECT CAST(date_trunc('month', max(event_date)) AS DATE) AS m FROM ({STAGED_EVENTS_SQL})),
c AS (SELECT
        count(*) FILTER (WHERE user_classification = 'Retained' AND activity_date <= (SELECT m FROM lm)) AS aa,
        count(*) FILTER (WHERE user_classification = 'Churned' AND activity_date <= (SELECT m FROM lm)) AS ad,
        count(*) FILTER (WHERE user_classification = 'Resurrected' AND activity_date <= (SELECT m FROM lm)) AS da,
        sum(CASE WHEN user_classification = 'New'
                 THEN greatest(date_diff('month', activity_date, (SELECT m FROM lm)), 0) ELSE 0 END) AS pairs
      FROM g),
p AS (SELECT ad / (aa + ad) AS p_ad, da / (pairs - aa - ad) AS p_da FROM c)
SELECT 'active' AS state, p_da / (p_ad + p_da) AS share FROM p
UNION ALL SELECT 'dormant', p_ad / (p_ad + p_da) FROM p"""

USER_HISTORY_MERGE_SQL = user_history_sql(staged_events_sql(ALL_DELIVERIES))

MILES_AGING_SQL = f"""
WITH f AS (SELECT user_id, event_time, event_month, event_type, miles_amount FROM ({STAGED_EVENTS_SQL}) s
           WHERE miles_amount > 0 AND NOT isnan(miles_amount)),
spent AS (SELECT user_id, sum(miles_amount) AS spent FROM f WHERE event_type = 'miles_redeemed' GROUP BY user_id),
e AS (SELECT user_id, event_month, miles_amount AS m, coalesce(sum(miles_amount) OVER (
        PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM f WHERE event_type = 'miles_earned'),
u AS (SELECT event_month, m, greatest(0, least(m, coalesce(spent, 0) - earlier)) AS used FROM e LEFT JOIN spent USING (user_id))
SELECT event_month, sum(m) AS earned, sum(used) AS redeemed, sum(m) - sum(used) AS outstanding
FROM u GROUP BY event_month"""

TOUCH_ATTRIBUTION_SQL = f"""
WITH t AS (SELECT *,
    last_value(CASE WHEN utm_source NOT IN ('unknown', '') THEN utm_source END IGNORE NULLS) OVER w AS touch,
    first_value(utm_source) OVER w AS acquisition_channel
  FROM ({STAGED_EVENTS_SQL}) s WINDOW w AS (PARTITION BY user_id ORDER BY event_time))
SELECT event_month, acquisition_channel, coalesce(touch, 'unknown') AS last_channel,
  CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  coalesce(sum(miles_amount) FILTER (WHERE event_type = 'miles_earned'), 0) AS miles_earned
FROM t WHERE event_type IN ('miles_earned', 'miles_redeemed') GROUP BY ALL"""

_AUDITED = ["first_event_date", "acquisition_channel", "acquisition_platform", "gender", "country",
            "platform", "last_event_date", "total_events", "user_tier"]
_LOADED_BY_JUNE = "(SELECT * FROM event_stream WHERE loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00')"

AUDIT_USER_SNAPSHOT_SQL = f"""
WITH stored AS (SELECT * FROM user_snapshot WHERE user_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY updated_at DESC, total_events, {", ".join(c + " NULLS LAST" for c in _AUDITED)}) = 1),
rebuilt AS ({user_dimension_sql(staged_events_sql(_LOADED_BY_JUNE))}),
sides AS (SELECT coalesce(s.user_id, r.user_id) AS user_id, s.user_id IS NULL AS no_stored, r.user_id IS NULL AS no_rebuilt,
    concat_ws(',', {", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _AUDITED)}) AS names
  FROM stored s FULL JOIN rebuilt r ON s.user_id = r.user_id)
SELECT user_id, CASE WHEN no_rebuilt THEN 'only_stored' WHEN no_stored THEN 'only_rebuilt'
    WHEN names = '' THEN 'equal' ELSE 'different' END AS status,
  CASE WHEN NOT no_rebuilt AND NOT no_stored AND names <> '' THEN names END AS differing_columns
FROM sides"""
