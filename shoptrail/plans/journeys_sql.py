"""DuckDB reference queries for the page and session jobs."""

from shoptrail.plans.inputs_sql import JOIN_CONDITIONS, KIND_COUNTS, WITH_ACTIONS, trail

PAGE_MOVE_COUNTS = f"{WITH_ACTIONS} SELECT * FROM move_rates"

CONDITION_PAGE_CONVERSION = f"""{WITH_ACTIONS},
cohorts AS (SELECT condition_id, session_id, action_time, page_id FROM actions {JOIN_CONDITIONS})
SELECT condition_id, page_id || '->' || next_page_id AS page_flow, count(*) AS moves, visits,
       count(*) / visits AS rate
FROM ({trail("cohorts", by="condition_id,")})
JOIN condition_steps USING (condition_id, page_id, next_page_id)
JOIN (SELECT condition_id, page_id, count(*) AS visits FROM cohorts GROUP BY ALL)
    USING (condition_id, page_id)
GROUP BY condition_id, page_id, next_page_id, visits"""

ORDERED_PAGE_FUNNEL = f"""{WITH_ACTIONS},
depths AS (
    SELECT list_reduce(list(page_id ORDER BY step),
                       lambda stage, page: if(stage < 7 AND page = stage + 1, page, stage),
                       0::BIGINT) AS depth
    FROM trails GROUP BY session_id
)
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY stage), 0) AS rate
FROM (SELECT page_id::INTEGER AS stage, page_id,
             (SELECT count(*) FROM depths WHERE depth >= page_id) AS session_count
      FROM range(1, 8) AS flow(page_id))"""

TOP_PAGE_PATHS = f"""{WITH_ACTIONS}
SELECT page_id AS first_page, next_page_id AS second_page, page_after_next AS third_page,
       count(*) AS path_count, count(DISTINCT [session_id]) AS session_count
FROM trails WHERE page_after_next IS NOT NULL
GROUP BY ALL ORDER BY path_count DESC, first_page, second_page, third_page LIMIT 100"""

PAGE_ENGAGEMENT = f"""{WITH_ACTIONS}
SELECT page_id, count(*) AS visits, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (dwell IS NULL) AS exits,
       count(*) FILTER (step = 1 AND dwell IS NULL) AS bounces,
       avg(dwell) AS mean_dwell_seconds,
       list(dwell ORDER BY dwell NULLS LAST)[(count(dwell) + 1) // 2] AS median_dwell_seconds
FROM trails GROUP BY page_id"""

SESSION_SUMMARY = f"""{WITH_ACTIONS}
SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
       date_diff('second', start_time, end_time) AS duration_seconds,
       arg_min(page_id, step) AS entry_page, arg_max(page_id, step) AS exit_page,
       count(*) AS action_count,
       count(*) FILTER (trim(search_keyword, ' ') <> '') AS search_count, {KIND_COUNTS},
       count(DISTINCT user_id) AS user_count
FROM trails GROUP BY session_id"""

SESSION_LENGTH_HISTOGRAM = f"""{WITH_ACTIONS}
SELECT pow(2, floor(log2(length)))::BIGINT AS min_length, count(*) AS session_count,
       count(*) FILTER (ordered) AS ordering_sessions, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT count(*) AS length, bool_or(kind = 'order') AS ordered FROM cohort GROUP BY session_id)
GROUP BY min_length"""
