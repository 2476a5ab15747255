"""DuckDB reference queries for the individual pipeline steps."""

from shoptrail.plans.inputs_sql import (
    IN_COHORT_DATES,
    IS_FLOW_STEP,
    POPULARITY_ORDER,
    TASK_ID,
    WITH_ACTIONS,
    WITH_CLICKS,
    day,
    integer,
    percent,
)

_ACTION_COLUMNS = "session_id, user_id, action_time, page_id"

_WITH_STEPS = f"""{WITH_ACTIONS},
leaders AS (FROM category_counts ORDER BY {POPULARITY_ORDER} LIMIT 10),
session_counts AS (
    SELECT category_id, session_id, count(*) AS click_count FROM distinct_touches GROUP BY ALL
),
session_moves AS (
    SELECT session_id, page_id, next_page_id, count(*) AS moves
    FROM trails WHERE next_page_id IS NOT NULL GROUP BY ALL
),
among_leaders AS (
    SELECT {_ACTION_COLUMNS}, kind, [id FOR id IN wanted IF list_contains(own, id)] AS category_ids
    FROM (SELECT *, (SELECT coalesce(list(category_id ORDER BY {POPULARITY_ORDER}), []) FROM leaders)
                        AS wanted,
                 CASE kind WHEN 'click' THEN [click_category_id::VARCHAR]
                           WHEN 'order' THEN order_category_ids
                           WHEN 'pay' THEN pay_category_ids END AS own
          FROM actions)
)"""

FILTER_DATE_RANGE = f"""
SELECT * FROM (SELECT * REPLACE ({day("date")} AS date) FROM user_visit_action)
WHERE {IN_COHORT_DATES}"""

FILTER_AGE_RANGE = "SELECT * FROM user_info WHERE age BETWEEN 20 AND 50"

JOIN_ACTION_USER = f"""
SELECT actions.*
FROM (SELECT * REPLACE ({integer("user_id")} AS user_id) FROM user_visit_action) AS actions
JOIN user_info USING (user_id)"""

CLASSIFY_ACTIONS = f"{WITH_ACTIONS} SELECT {_ACTION_COLUMNS}, kind FROM actions"

SPLIT_ID_LISTS = f"""{WITH_ACTIONS}
SELECT session_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM actions"""

EXPLODE_ACTION_CATEGORIES = (
    f"{WITH_ACTIONS} SELECT category_id, kind, session_id FROM touches"
)

FILTER_BY_CATEGORIES = f"""{_WITH_STEPS}
SELECT * EXCLUDE (category_ids) FROM among_leaders WHERE len(category_ids) > 0"""

INTERSECT_ID_LISTS = (
    f"{_WITH_STEPS} SELECT * FROM among_leaders WHERE kind IN ('order', 'pay')"
)

TOP_K_GLOBAL = f"{_WITH_STEPS} SELECT * FROM leaders"

STAMP_TASK_ID = f"{WITH_ACTIONS} SELECT '{TASK_ID}' AS task_id, * FROM category_counts"

SEMI_JOIN_TOP_CATEGORIES = f"""{WITH_ACTIONS}
SELECT category_id, kind, session_id, weight
FROM distinct_touches
JOIN (SELECT user_id, count(*) AS weight FROM members GROUP BY ALL) USING (user_id)
SEMI JOIN cohort_top USING (category_id)
WHERE {IN_COHORT_DATES}"""

CATEGORY_SESSION_COUNTS = f"{_WITH_STEPS} SELECT * FROM session_counts"

TOP_K_PER_GROUP = f"""{_WITH_STEPS}
SELECT *, row_number() OVER (
    PARTITION BY category_id ORDER BY click_count DESC, session_id NULLS FIRST)::INTEGER AS place
FROM session_counts QUALIFY place <= 10"""

FILTER_FLOW_PAGES = f"""{WITH_ACTIONS}
SELECT {_ACTION_COLUMNS} FROM actions WHERE page_id BETWEEN 1 AND 7"""

PAGE_VISIT_COUNTS = (
    "SELECT page_id, count(*) AS visits FROM user_visit_action GROUP BY page_id"
)

SESSION_PAGE_MOVES = f"{_WITH_STEPS} SELECT * FROM session_moves"

FILTER_FLOW_STEPS = f"{_WITH_STEPS} SELECT * FROM session_moves WHERE {IS_FLOW_STEP}"

STEP_LABELS = f"""{_WITH_STEPS}
SELECT session_id, page_id || '->' || next_page_id AS page_flow, page_id AS source_page_id, moves
FROM session_moves"""

JOIN_STEP_VISITS = f"""{WITH_ACTIONS}
SELECT page_flow, moves, visits FROM cohort_rates WHERE {IS_FLOW_STEP}"""

PAGE_STEP_COUNTS = f"""{WITH_ACTIONS}
SELECT page_id, next_page_id, moves FROM move_rates WHERE {IS_FLOW_STEP}"""

FLOW_STEPS = f"""{WITH_ACTIONS}
SELECT condition_id, page_id, next_page_id, coalesce(moves, 0) AS moves
FROM condition_steps LEFT JOIN move_rates USING (page_id, next_page_id)"""

FORMAT_PERCENT = f"""{WITH_ACTIONS}
SELECT page_flow, {percent("rate")} AS conversion_rate FROM move_rates"""

FILTER_PRODUCT_CLICKS = "SELECT * FROM user_visit_action WHERE click_product_id > -1"

JOIN_CLICK_STAR = f"""{WITH_ACTIONS}
SELECT city_id, city_name, area, product_name, click_product_id FROM click_star"""

TOP_K_WITH_TIES = f"{WITH_ACTIONS} SELECT * FROM area_ranks WHERE click_rank <= 3"

PARSE_AD_LOG = (
    f"{WITH_CLICKS} SELECT message_id, ts, area, city, user_id, ad_id FROM clicks"
)

ENCODE_AD_LOG = f"{WITH_CLICKS} SELECT * FROM encoded"

AD_CLICK_DAY = f"{WITH_CLICKS} SELECT message_id, ts, day FROM clicks"

AD_CLICK_KEYS = f"""{WITH_CLICKS}
SELECT message_id, counter_key, concat_ws(':', day, area, city, ad_id) AS export_key FROM clicks"""

ANTI_JOIN_BLACKLIST = f"""{WITH_CLICKS}
SELECT message_id, ts, area, city, user_id, ad_id
FROM clicks ANTI JOIN manual_bans USING (user_id)"""
