"""DuckDB reference queries that compute exact baselines for the approximate jobs."""

from shoptrail.plans.inputs_sql import WITH_ACTIONS, WITH_CLICKS

EXACT_CATEGORY_VISITORS = f"""{WITH_ACTIONS}
SELECT date, category_id, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM touches WHERE date IS NOT NULL GROUP BY ALL"""

EXACT_AD_REACH = f"""{WITH_CLICKS}
SELECT day, ad_id, sum(click_count)::BIGINT AS click_count, count(*) AS reach_1d,
       (SELECT count(DISTINCT user_id) FROM counters AS week
        WHERE week.ad_id = today.ad_id
          AND week.day::DATE BETWEEN today.day::DATE - 6 AND today.day::DATE) AS reach_7d
FROM counters AS today GROUP BY day, ad_id"""

EXACT_DWELL_QUANTILES = f"""{WITH_ACTIONS}
SELECT day, page_id, len(dwells) AS dwell_count,
       dwells[(dwell_count * 50 + 99) // 100] AS p50,
       dwells[(dwell_count * 90 + 99) // 100] AS p90,
       dwells[(dwell_count * 99 + 99) // 100] AS p99
FROM (SELECT action_time::DATE AS day, page_id, list(dwell ORDER BY dwell) AS dwells
      FROM trails WHERE dwell IS NOT NULL GROUP BY ALL)"""

EXACT_SEARCH_COUNTS = f"""{WITH_ACTIONS}
SELECT term, count(*) AS searches FROM searches GROUP BY term"""

EXACT_AUDIENCE_OVERLAP = f"""{WITH_ACTIONS},
audiences AS (
    SELECT click_category_id AS category, list(DISTINCT user_id) AS users
    FROM actions WHERE kind = 'click' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b,
       list_unique(a.users || b.users)::BIGINT AS in_either,
       len(a.users) + len(b.users) - in_either AS in_both
FROM audiences AS a JOIN audiences AS b ON a.category < b.category"""
