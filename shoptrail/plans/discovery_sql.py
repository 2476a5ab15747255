"""Brute-force DuckDB reference queries for the discovery jobs that have exact results."""

from shoptrail.plans.inputs_sql import WITH_ACTIONS, WITH_CLICKS

_CONNECTED_COMPONENTS = """
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM memberships AS a JOIN memberships AS b USING (shared) WHERE a.user_id <> b.user_id
),
reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id)
),
grouped AS (
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id
)"""

LINKED_ACCOUNTS = f"""{WITH_ACTIONS},
memberships AS (SELECT DISTINCT user_id, session_id AS shared FROM actions WHERE session_id <> ''),
{_CONNECTED_COMPONENTS}
SELECT * FROM grouped"""

AD_FRAUD_RINGS = f"""{WITH_CLICKS},
memberships AS (
    SELECT user_id, [day, ad_id, city] AS shared FROM clicks
    GROUP BY user_id, shared HAVING count(*) >= 20
),
{_CONNECTED_COMPONENTS}
SELECT user_id, group_id AS ring_id, group_size AS ring_size,
       user_id IN (FROM offenders) AS over_threshold
FROM grouped"""

SIMILAR_SHOPPERS = f"""{WITH_ACTIONS},
items AS (
    SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM actions WHERE click_product_id > -1 GROUP BY user_id, click_product_id QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM items AS a JOIN items AS b USING (click_product_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5"""
