"""DuckDB reference queries for the loading jobs."""

from shoptrail import schemas
from shoptrail.plans.inputs_sql import (
    IN_COHORT_DATES,
    KIND_COUNTS,
    WITH_ACTIONS,
    day,
    integer,
)
from shoptrail.plans.loading import STAR_TABLES

WAREHOUSE_LOAD = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table}""" for table in STAR_TABLES for column in schemas.TABLES[table].names)

CONFORM_ACTIONS = f"{WITH_ACTIONS} SELECT * FROM actions"

ENCODE_ACTIONS = f"""{WITH_ACTIONS}
SELECT * EXCLUDE (kind) REPLACE (
    strftime(actions.action_time, '%Y-%m-%d') AS date,
    user_id::VARCHAR AS user_id,
    strftime(actions.action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
    array_to_string(order_category_ids, ',') AS order_category_ids,
    array_to_string(order_product_ids, ',') AS order_product_ids,
    array_to_string(pay_category_ids, ',') AS pay_category_ids,
    array_to_string(pay_product_ids, ',') AS pay_product_ids)
FROM actions"""

PRODUCT_CLICK_STAR = f"""{WITH_ACTIONS}
SELECT date, user_id, city_id, city_name, area, product_name, click_product_id FROM click_star"""

ACTION_QUALITY_AUDIT = f"""{WITH_ACTIONS},
failures AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (date IS NULL) AS bad_date,
           count(*) FILTER (action_time IS NULL) AS bad_time,
           count(*) FILTER (date <> action_time::DATE) AS date_mismatch,
           count(*) FILTER (user_id IS NULL) AS bad_user,
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
           count(*) FILTER (session_id IS NULL OR session_id = '') AS no_session,
           count(*) FILTER (city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info))
               AS unknown_city,
           count(*) FILTER (click_product_id > -1
                            AND click_product_id NOT IN (SELECT product_id FROM product_info))
               AS unknown_product,
           count(*) FILTER ((click_category_id <> -1)::INTEGER
                            + (order_category_ids IS NOT NULL)::INTEGER
                            + (pay_category_ids IS NOT NULL)::INTEGER >= 2) AS mixed_kind,
           count(*) FILTER (list_bool_or([
               ({integer("piece")}) IS NULL
               FOR piece IN list_concat(
                   order_category_ids, order_product_ids, pay_category_ids, pay_product_ids)
           ])) AS bad_list,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action))
               AS repeated_row
    FROM actions
)
SELECT rule, failed_rows, total_rows
FROM failures UNPIVOT (failed_rows FOR rule IN (* EXCLUDE (total_rows)))"""

ACTION_DAY_RELOAD = f"""
SELECT date, sum(copies)::BIGINT AS rows_before,
       sum(if({IN_COHORT_DATES}, 1, copies))::BIGINT AS rows_after
FROM (SELECT {day("date")} AS date, copies
      FROM (SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL))
GROUP BY date"""

CATEGORY_DAILY_MERGE = f"""{WITH_ACTIONS}
SELECT action_time::DATE AS day, category_id, {KIND_COUNTS}, max(date) AS last_delivered
FROM touches WHERE date IS NOT NULL AND action_time IS NOT NULL GROUP BY ALL"""
