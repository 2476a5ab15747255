"""Shared CTEs and SQL expression builders for the DuckDB reference queries.

The queries expect each table as a view of the same name, and use the jobs' default parameters.
"""

# Task ID used by the reference queries for reports that include one.
TASK_ID = "task-1"


def integer(expr: str) -> str:
    """Build SQL that parses a string as an integer, or yields NULL if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN TRY_CAST(trim({expr}, ' ') AS BIGINT) END"
    )


def tokens(expr: str) -> str:
    """Build SQL that splits a comma-separated string, dropping trailing empty tokens."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ',+') THEN []::VARCHAR[]"
        f" ELSE string_split(rtrim({expr}, ','), ',') END"
    )


def integers(tokens_expr: str) -> str:
    """Build SQL that extracts the distinct integers from a list of tokens."""
    return f"list_distinct([{integer('piece')} FOR piece IN {tokens_expr}])"


def _strict_parse(expr: str, pattern: str) -> str:
    parsed = f"try_strptime({expr}, '{pattern}')"
    return (
        f"CASE WHEN strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0"
        f" THEN {parsed} END"
    )


def day(expr: str) -> str:
    """Build SQL that strictly parses a YYYY-MM-DD date, or yields NULL if it is invalid."""
    return f"CAST({_strict_parse(expr, '%Y-%m-%d')} AS DATE)"


def percent(ratio: str) -> str:
    """Build SQL that formats a ratio as a percentage without a leading zero."""
    return rf"regexp_replace(printf('%.2f', ({ratio}) * 100), '^(-?)0\.', '\1.') || '%'"


def trail(relation: str, by: str = "") -> str:
    """Build SQL that adds the session step, next two pages and dwell time to timestamped rows."""
    return f"""
    SELECT *,
           row_number() OVER steps AS step,
           lead(page_id) OVER steps AS next_page_id,
           lead(page_id, 2) OVER steps AS page_after_next,
           date_diff('second', action_time, lead(action_time) OVER steps) AS dwell
    FROM {relation}
    WHERE action_time IS NOT NULL
    WINDOW steps AS (PARTITION BY {by} session_id ORDER BY action_time, page_id)"""


def _transition_rates(relation: str) -> str:
    return f"""
    SELECT page_id, next_page_id, page_id || '->' || next_page_id AS page_flow,
           count(*) AS moves, visits, count(*) / visits AS rate
    FROM ({trail(relation)})
    JOIN (SELECT page_id, count(*) AS visits FROM {relation} GROUP BY ALL) USING (page_id)
    WHERE next_page_id IS NOT NULL
    GROUP BY page_id, next_page_id, visits"""


KIND_COUNTS = """count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'pay') AS pay_count"""
POPULARITY_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"
IN_COHORT_DATES = "date BETWEEN DATE '2019-07-17' AND DATE '2019-07-25'"
IS_FLOW_STEP = (
    "page_id BETWEEN 1 AND 6 AND next_page_id::HUGEINT = page_id::HUGEINT + 1"
)

WITH_ACTIONS = f"""
WITH RECURSIVE actions AS (
    SELECT * REPLACE (
               {day("date")} AS date,
               {integer("user_id")} AS user_id,
               {_strict_parse("action_time", "%Y-%m-%d %H:%M:%S")} AS action_time,
               coalesce(click_category_id, -1) AS click_category_id,
               coalesce(click_product_id, -1) AS click_product_id,
               {tokens("order_category_ids")} AS order_category_ids,
               {tokens("order_product_ids")} AS order_product_ids,
               {tokens("pay_category_ids")} AS pay_category_ids,
               {tokens("pay_product_ids")} AS pay_product_ids),
           CASE WHEN raw.click_category_id <> -1 THEN 'click'
                WHEN raw.order_category_ids IS NOT NULL THEN 'order'
                WHEN raw.pay_category_ids IS NOT NULL THEN 'pay'
                ELSE 'none' END AS kind
    FROM user_visit_action AS raw
),
touches AS (
    SELECT *, unnest(categories) AS category_id, generate_subscripts(categories, 1) AS mention
    FROM (SELECT *, CASE kind WHEN 'click' THEN [click_category_id::VARCHAR]
                              WHEN 'order' THEN order_category_ids
                              WHEN 'pay' THEN pay_category_ids END AS categories
          FROM actions)
),
distinct_touches AS (FROM touches WHERE mention = list_position(categories, category_id)),
listed_products AS (
    SELECT *, unnest({integers("if(kind = 'order', order_product_ids, pay_product_ids)")})
              AS product_id
    FROM actions WHERE kind IN ('order', 'pay')
),
searches AS (SELECT *, lower(trim(search_keyword, ' ')) AS term FROM actions WHERE term <> ''),
members AS (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50),
cohort AS (FROM actions JOIN members USING (user_id) WHERE {IN_COHORT_DATES}),
cohort_touches AS (FROM touches JOIN members USING (user_id) WHERE {IN_COHORT_DATES}),
cohort_top AS (
    SELECT category_id, {KIND_COUNTS} FROM cohort_touches
    GROUP BY ALL ORDER BY {POPULARITY_ORDER} LIMIT 10
),
category_counts AS (SELECT category_id, {KIND_COUNTS} FROM touches GROUP BY ALL),
trails AS ({trail("actions")}),
move_rates AS ({_transition_rates("actions")}),
cohort_rates AS ({_transition_rates("cohort")}),
hops AS (
    SELECT product_id, next_product_id, count(*) AS hop_count
    FROM (SELECT click_product_id AS product_id,
                 lead(click_product_id) OVER (
                     PARTITION BY session_id ORDER BY action_time, click_product_id
                 ) AS next_product_id
          FROM actions WHERE click_product_id > -1 AND action_time IS NOT NULL)
    WHERE product_id <> next_product_id
    GROUP BY ALL
),
click_star AS (
    FROM actions JOIN city_info USING (city_id) JOIN product_info ON product_id = click_product_id
    WHERE click_product_id > -1
),
area_ranks AS (
    SELECT area, product_name, count(*) AS click_count,
           rank() OVER (PARTITION BY area ORDER BY count(*) DESC)::INTEGER AS click_rank
    FROM click_star GROUP BY area, product_name
),
city_shares AS (
    SELECT area, product_name, city_name, count(*) AS click_count,
           count(*) / sum(count(*)) OVER (PARTITION BY area, product_name) AS share
    FROM click_star WHERE city_name IS NOT NULL GROUP BY area, product_name, city_name
),
remarks AS (
    SELECT ranks.*, concat_ws(
        ',',
        names[1] || ':' || {percent("shares[1]")},
        names[2] || ':' || {percent("shares[2]")},
        '其他:' || {percent("1 - coalesce(shares[1], 0) - coalesce(shares[2], 0)")}
    ) AS remark
    FROM area_ranks AS ranks
    LEFT JOIN (SELECT area, product_name,
                      list(city_name ORDER BY click_count DESC, city_name) AS names,
                      list(share ORDER BY click_count DESC, city_name) AS shares
               FROM city_shares GROUP BY ALL) AS cities
      ON ranks.area IS NOT DISTINCT FROM cities.area
     AND ranks.product_name IS NOT DISTINCT FROM cities.product_name
),
condition_bounds AS (
    SELECT condition_id, {day("start_date")} AS first_day, {day("end_date")} AS last_day,
           nullif(start_age, 0) AS youngest, nullif(end_age, 0) AS oldest
    FROM report_conditions
),
condition_steps AS (
    SELECT DISTINCT condition_id, pages[step] AS page_id, pages[step + 1] AS next_page_id
    FROM (SELECT *, generate_subscripts(pages, 1) AS step
          FROM (SELECT condition_id,
                       [{integer("piece")} FOR piece IN {tokens("target_page_flow")}] AS pages
                FROM report_conditions))
    WHERE page_id IS NOT NULL AND next_page_id IS NOT NULL
)"""

JOIN_CONDITIONS = """
    JOIN user_info USING (user_id)
    JOIN condition_bounds
      ON (first_day IS NULL OR date >= first_day) AND (last_day IS NULL OR date <= last_day)
     AND (youngest IS NULL OR age >= youngest) AND (oldest IS NULL OR age <= oldest)"""

_CLICKS = f"""
lines AS (
    SELECT *, {tokens("value")} AS fields,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN len(fields) < 5 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,13}}') THEN 'bad_timestamp'
           END AS reason
    FROM ads_log
),
clicks AS (
    SELECT message_id, make_timestamp(epoch_us(lines.received_at)) AS received_at,
           time_bucket(INTERVAL 2 SECOND, make_timestamp(epoch_us(lines.received_at))) AS tick,
           TRY_CAST(fields[1] AS BIGINT) AS ts, fields[2] AS area, fields[3] AS city,
           fields[4] AS user_id, fields[5] AS ad_id, strftime(epoch_ms(ts), '%Y-%m-%d') AS day,
           user_id || ':' || day || ':' || ad_id AS counter_key
    FROM lines WHERE reason IS NULL
),
counters AS (SELECT user_id, day, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL),
offenders AS (SELECT DISTINCT user_id FROM counters WHERE click_count >= 100),
blacklist AS (
    SELECT user_id, 'manual' AS origin FROM manual_bans
    UNION ALL
    SELECT user_id, 'threshold' FROM offenders ANTI JOIN manual_bans USING (user_id)
),
encoded AS (
    SELECT message_id, concat_ws(',', ts, area, city, user_id, ad_id) AS value
    FROM clicks
    WHERE ad_id <> '' AND NOT contains(value, chr(10)) AND NOT contains(value, chr(13))
)"""

WITH_CLICKS = f"WITH RECURSIVE {_CLICKS}"
WITH_ACTIONS_AND_CLICKS = f"{WITH_ACTIONS}, {_CLICKS}"
