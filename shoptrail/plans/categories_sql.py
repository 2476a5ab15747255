"""DuckDB reference queries for the category jobs."""

from shoptrail.plans.inputs_sql import (
    JOIN_CONDITIONS,
    KIND_COUNTS,
    POPULARITY_ORDER,
    WITH_ACTIONS,
    WITH_ACTIONS_AND_CLICKS,
    integer,
)

CATEGORY_ACTION_COUNTS = f"""{WITH_ACTIONS}
SELECT *, order_count / nullif(click_count, 0) AS order_rate,
       pay_count / nullif(order_count, 0) AS pay_rate
FROM category_counts"""

DAILY_CATEGORY_TOP10 = f"""{WITH_ACTIONS},
chart AS (
    SELECT date, row_number() OVER (PARTITION BY date ORDER BY {POPULARITY_ORDER})::INTEGER AS place,
           * EXCLUDE (date)
    FROM (SELECT date, category_id, {KIND_COUNTS} FROM touches WHERE date IS NOT NULL GROUP BY ALL)
)
SELECT today.*, yesterday.place AS previous_place
FROM chart AS today
LEFT JOIN chart AS yesterday
  ON yesterday.category_id = today.category_id AND yesterday.date = today.date - 1
WHERE today.place <= 10"""

SEGMENT_CATEGORY_TOP3 = f"""{WITH_ACTIONS}
SELECT age_band, gender, professional,
       row_number() OVER (
           PARTITION BY age_band, gender, professional ORDER BY {POPULARITY_ORDER})::INTEGER AS place,
       category_id, click_count, order_count, pay_count
FROM (SELECT floor(age / 10)::BIGINT * 10 AS age_band, gender, professional, category_id,
             {KIND_COUNTS}
      FROM touches JOIN user_info USING (user_id) GROUP BY ALL)
QUALIFY place <= 3"""

UNBANNED_CATEGORY_TOP10 = f"""{WITH_ACTIONS_AND_CLICKS},
cheats AS (SELECT {integer("user_id")} AS user_id FROM blacklist)
SELECT kept.*, coalesce(removed.clicks, 0) AS removed_clicks
FROM (SELECT category_id, {KIND_COUNTS}
      FROM cohort_touches ANTI JOIN cheats USING (user_id) GROUP BY ALL) AS kept
LEFT JOIN (SELECT category_id, count(*) AS clicks
           FROM cohort_touches SEMI JOIN cheats USING (user_id)
           WHERE kind = 'click' GROUP BY ALL) AS removed USING (category_id)
ORDER BY {POPULARITY_ORDER} LIMIT 10"""

CONDITION_COHORT_SIZES = f"""{WITH_ACTIONS}
SELECT condition_id, count(user_id) AS action_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT user_id) AS user_count
FROM report_conditions
LEFT JOIN (SELECT condition_id, user_id, session_id FROM actions {JOIN_CONDITIONS})
    USING (condition_id)
GROUP BY ALL"""

CONDITION_CATEGORY_TOP10 = f"""{WITH_ACTIONS}
SELECT condition_id,
       row_number() OVER (PARTITION BY condition_id ORDER BY {POPULARITY_ORDER})::INTEGER AS place,
       * EXCLUDE (condition_id)
FROM (SELECT condition_id, category_id, {KIND_COUNTS} FROM touches {JOIN_CONDITIONS} GROUP BY ALL)
QUALIFY place <= 10"""

CONDITION_TOP_SESSIONS = f"""{WITH_ACTIONS}
SELECT condition_id, category_id,
       row_number() OVER (PARTITION BY condition_id, category_id
                          ORDER BY count(*) DESC, session_id NULLS FIRST)::INTEGER AS place,
       session_id, count(*) AS click_count
FROM distinct_touches {JOIN_CONDITIONS}
SEMI JOIN ({CONDITION_CATEGORY_TOP10}) USING (condition_id, category_id)
GROUP BY condition_id, category_id, session_id
QUALIFY place <= 10"""
