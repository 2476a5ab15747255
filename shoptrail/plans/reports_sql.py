"""DuckDB reference queries for the published reports."""

from shoptrail.plans.categories_sql import (
    CONDITION_CATEGORY_TOP10,
    CONDITION_TOP_SESSIONS,
)
from shoptrail.plans.inputs_sql import (
    IN_COHORT_DATES,
    IS_FLOW_STEP,
    TASK_ID,
    WITH_ACTIONS,
    day,
    integer,
    percent,
)
from shoptrail.plans.journeys_sql import CONDITION_PAGE_CONVERSION

ACTION_COHORT = f"""
SELECT actions.*
FROM (SELECT * REPLACE ({day("date")} AS date, {integer("user_id")} AS user_id)
      FROM user_visit_action) AS actions
JOIN user_info USING (user_id)
WHERE {IN_COHORT_DATES} AND age BETWEEN 20 AND 50"""

CATEGORY_TOP10 = f"{WITH_ACTIONS} SELECT '{TASK_ID}' AS task_id, * FROM cohort_top"

CATEGORY_TOP_SESSIONS = f"""{WITH_ACTIONS}
SELECT '{TASK_ID}' AS task_id, category_id, session_id, count(*) AS click_count
FROM distinct_touches JOIN members USING (user_id) SEMI JOIN cohort_top USING (category_id)
WHERE {IN_COHORT_DATES}
GROUP BY category_id, session_id
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY count(*) DESC, session_id NULLS FIRST) <= 10"""

PAGE_CONVERSION = f"""{WITH_ACTIONS}
SELECT '{TASK_ID}' AS task_id, page_flow, {percent("rate")} AS conversion_rate
FROM cohort_rates WHERE {IS_FLOW_STEP}"""

AREA_PRODUCT_TOP3 = f"""{WITH_ACTIONS}
SELECT area, product_name, click_count, remark FROM remarks WHERE click_rank <= 3"""

OFFLINE_REPORT_RUN = f"""
SELECT 'category_top10' AS report, task_id, category_id AS item, NULL::VARCHAR AS detail,
       click_count, order_count, pay_count, NULL::VARCHAR AS note
FROM ({CATEGORY_TOP10})
UNION ALL
SELECT 'category_top10_session_count', task_id, category_id, session_id, click_count,
       NULL, NULL, NULL
FROM ({CATEGORY_TOP_SESSIONS})
UNION ALL
SELECT 'page_conversion_rate', task_id, page_flow, NULL, NULL, NULL, NULL, conversion_rate
FROM ({PAGE_CONVERSION})
UNION ALL
SELECT 'area_product_top3', NULL, area, product_name, click_count, NULL, NULL, remark
FROM ({AREA_PRODUCT_TOP3})"""

CONDITION_REPORT_RUN = f"""
SELECT condition_id, report, '{TASK_ID}-' || condition_id AS task_id,
       * EXCLUDE (condition_id, report)
FROM (
    SELECT condition_id, 'category_top10' AS report, category_id AS item, NULL::VARCHAR AS detail,
           click_count, order_count, pay_count, NULL::VARCHAR AS note
    FROM ({CONDITION_CATEGORY_TOP10})
    UNION ALL
    SELECT condition_id, 'category_top10_session_count', category_id, session_id, click_count,
           NULL, NULL, NULL
    FROM ({CONDITION_TOP_SESSIONS})
    UNION ALL
    SELECT condition_id, 'page_conversion_rate', page_flow, NULL, NULL, NULL, NULL,
           {percent("rate")}
    FROM ({CONDITION_PAGE_CONVERSION})
    UNION ALL
    SELECT NULL, 'area_product_top3', area, product_name, click_count, NULL, NULL, remark
    FROM ({AREA_PRODUCT_TOP3})
)"""
