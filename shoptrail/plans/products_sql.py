"""DuckDB reference queries for the product jobs."""

from shoptrail.plans.inputs_sql import KIND_COUNTS, WITH_ACTIONS, integers

SEARCH_CLICK_ATTRIBUTION = f"""{WITH_ACTIONS},
asked AS (
    SELECT coalesce('id ' || session_id, 'none') AS session, action_time, min(term) AS term
    FROM searches WHERE action_time IS NOT NULL GROUP BY ALL
),
clicked AS (
    SELECT coalesce('id ' || session_id, 'none') AS session, action_time, click_product_id
    FROM actions WHERE click_product_id > -1 AND action_time IS NOT NULL
),
credits AS (
    SELECT term, sum(clicks)::BIGINT AS click_count,
           first(click_product_id ORDER BY clicks DESC, click_product_id) AS top_product_id
    FROM (SELECT term, click_product_id, count(*) AS clicks
          FROM clicked ASOF JOIN asked USING (session, action_time) GROUP BY ALL)
    GROUP BY term
)
SELECT term, search_count, coalesce(click_count, 0) AS click_count, top_product_id
FROM (SELECT term, count(*) AS search_count FROM searches
      WHERE action_time IS NOT NULL GROUP BY term)
LEFT JOIN credits USING (term)"""

PRODUCT_FUNNEL_COUNTS = f"""{WITH_ACTIONS}
SELECT product_id, product_name, {KIND_COUNTS}, pay_count / nullif(click_count, 0) AS pay_rate
FROM (SELECT product_id, min(product_name) AS product_name FROM product_info GROUP BY ALL)
LEFT JOIN (SELECT product_id, kind FROM listed_products
           UNION ALL
           SELECT click_product_id, 'click' FROM actions WHERE click_product_id > -1)
    USING (product_id)
GROUP BY product_id, product_name"""

PRODUCTS_ORDERED_TOGETHER = f"""{WITH_ACTIONS},
items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) AS baskets
    FROM (SELECT basket, unnest({integers("order_product_ids")}) AS product
          FROM (SELECT *, row_number() OVER () AS basket FROM actions WHERE kind = 'order'))
)
SELECT *, together::DOUBLE * (SELECT count(DISTINCT basket) FROM items) / baskets_a / baskets_b
          AS lift
FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
             a.baskets AS baskets_a, b.baskets AS baskets_b
      FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
      GROUP BY ALL HAVING count(*) >= 2)"""

ORDER_PAYMENT_MATCHING = f"""{WITH_ACTIONS}
SELECT ordered.user_id, ordered.action_time AS ordered_at, ordered.product_id,
       min(paid.action_time) AS paid_at, date_diff('second', ordered_at, paid_at) AS delay_seconds
FROM listed_products AS ordered
LEFT JOIN (FROM listed_products WHERE kind = 'pay') AS paid
  ON paid.user_id = ordered.user_id AND paid.product_id = ordered.product_id
 AND paid.action_time BETWEEN ordered.action_time AND ordered.action_time + INTERVAL 86400 SECOND
WHERE ordered.kind = 'order' AND ordered.user_id IS NOT NULL AND ordered.action_time IS NOT NULL
GROUP BY ordered.user_id, ordered.action_time, ordered.product_id"""

NEXT_CLICKED_PRODUCTS = f"""{WITH_ACTIONS}
SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY hop_count DESC, next_product_id)::INTEGER AS place,
       next_product_id, hop_count,
       hop_count / sum(hop_count) OVER (PARTITION BY product_id) AS share
FROM hops QUALIFY place <= 5"""
