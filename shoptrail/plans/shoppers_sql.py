"""DuckDB reference queries for the user activity jobs."""

from shoptrail.plans.inputs_sql import KIND_COUNTS, WITH_ACTIONS

_WITH_USER_DAYS = f"""{WITH_ACTIONS},
user_days AS (
    SELECT user_id, date, bool_or(kind = 'pay') AS paid,
           min(date) OVER (PARTITION BY user_id) AS first_date
    FROM actions WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id, date
)"""

USER_VISITS_BY_GAP = f"""{WITH_ACTIONS},
pauses AS (
    SELECT user_id, session_id, action_time,
           action_time - lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time) AS pause
    FROM actions WHERE user_id IS NOT NULL AND action_time IS NOT NULL
)
SELECT user_id, visit_number, min(action_time) AS start_time, max(action_time) AS end_time,
       count(*) AS action_count, count(DISTINCT session_id) AS session_count
FROM (SELECT *, 1 + count(*) FILTER (pause > INTERVAL 1800 SECOND)
                    OVER (PARTITION BY user_id ORDER BY action_time) AS visit_number
      FROM pauses)
GROUP BY ALL"""

DAILY_ACTIVE_USERS = f"""{_WITH_USER_DAYS}
SELECT date, count(*) AS active_users, count(*) FILTER (date = first_date) AS new_users,
       count(*) FILTER (paid) AS paying_users,
       (SELECT count(DISTINCT user_id) FROM user_days AS week
        WHERE week.date BETWEEN today.date - 6 AND today.date) AS active_users_7d
FROM user_days AS today GROUP BY date"""

USER_RETENTION = f"""{_WITH_USER_DAYS}
SELECT first_date, (date - first_date)::INTEGER AS days_later, starting_users,
       count(*) AS retained_users, count(*) / starting_users AS rate
FROM user_days
JOIN (SELECT first_date, count(DISTINCT user_id) AS starting_users FROM user_days GROUP BY ALL)
    USING (first_date)
GROUP BY first_date, days_later, starting_users"""

USER_ACTIVITY_PROFILE = f"""{WITH_ACTIONS},
favourites AS (
    SELECT DISTINCT ON (user_id) user_id, click_category_id AS favourite_category
    FROM actions WHERE kind = 'click'
    GROUP BY user_id, click_category_id ORDER BY count(*) DESC, click_category_id
),
usual_cities AS (
    SELECT DISTINCT ON (user_id) user_id, city_id AS usual_city_id
    FROM actions WHERE city_id IS NOT NULL
    GROUP BY user_id, city_id ORDER BY count(*) DESC, city_id
)
SELECT user_id, max(date) AS last_date, count(DISTINCT date) AS active_days, {KIND_COUNTS},
       favourite_category, usual_city_id
FROM (SELECT DISTINCT user_id FROM user_info)
LEFT JOIN actions USING (user_id)
LEFT JOIN favourites USING (user_id)
LEFT JOIN usual_cities USING (user_id)
GROUP BY ALL"""
