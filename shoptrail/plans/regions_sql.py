"""DuckDB reference queries for the regional jobs."""

from shoptrail.plans.inputs_sql import KIND_COUNTS, WITH_ACTIONS

AREA_PRODUCT_CLICKS = (
    f"{WITH_ACTIONS} SELECT area, product_name, click_count FROM area_ranks"
)

AREA_PRODUCT_RANK = f"{WITH_ACTIONS} SELECT * FROM area_ranks"

CITY_CLICK_SHARES = f"{WITH_ACTIONS} SELECT * FROM city_shares"

CITY_REMARK = (
    f"{WITH_ACTIONS} SELECT area, product_name, click_count, remark FROM remarks"
)

AREA_CITY_ROLLUP = f"""{WITH_ACTIONS}
SELECT CASE grouping(area, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       area, city_id, city_name, count(*) AS action_count, {KIND_COUNTS},
       count(DISTINCT user_id) AS user_count
FROM actions JOIN city_info USING (city_id)
GROUP BY GROUPING SETS ((area, city_id, city_name), (area), ())
HAVING count(*) > 0"""

SELLER_SHARE_BY_AREA = f"""{WITH_ACTIONS},
items AS (
    SELECT city_id, click_product_id AS product_id, false AS paid
    FROM actions WHERE click_product_id > -1
    UNION ALL
    SELECT city_id, product_id, true FROM listed_products WHERE kind = 'pay'
)
SELECT *, click_count / nullif(sum(click_count) OVER (PARTITION BY area), 0) AS click_share,
       paid_items / nullif(sum(paid_items) OVER (PARTITION BY area), 0) AS paid_share
FROM (SELECT area, extend_info, count(*) FILTER (NOT paid) AS click_count,
             count(*) FILTER (paid) AS paid_items
      FROM items JOIN city_info USING (city_id) JOIN product_info USING (product_id)
      GROUP BY ALL)"""

AREA_SEARCH_TOP10 = f"""{WITH_ACTIONS}
SELECT area, row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, term)::INTEGER AS place,
       term, count(*) AS search_count, count(DISTINCT user_id) AS user_count
FROM searches JOIN city_info USING (city_id)
GROUP BY area, term
QUALIFY place <= 10"""
