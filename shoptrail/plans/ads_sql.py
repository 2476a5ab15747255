"""DuckDB reference queries for the batch jobs on the ad log."""

from shoptrail.plans.inputs_sql import WITH_ACTIONS_AND_CLICKS, WITH_CLICKS, integer

AD_LOG_REJECTS = f"""{WITH_CLICKS}
SELECT message_id, value, reason FROM lines WHERE reason IS NOT NULL"""

AD_LOG_PUBLISH = (
    f"{WITH_CLICKS} SELECT value, count(*) AS copies FROM encoded GROUP BY value"
)

AD_COUNTER_UPSERT = f"""{WITH_CLICKS}
SELECT counter_key, coalesce(stored_count, 0) + coalesce(added, 0) AS click_count,
       CASE WHEN stored_count IS NULL THEN 'inserted'
            WHEN added IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM ad_counter_store
FULL JOIN (SELECT counter_key, count(*) AS added FROM clicks GROUP BY ALL) USING (counter_key)"""

BLACKLIST_BACKFILL = f"""{WITH_CLICKS}
SELECT DISTINCT ON (user_id) user_id, day, ad_id, message_id, received_at,
       user_id IN (SELECT user_id FROM manual_bans) AS already_listed
FROM (FROM clicks QUALIFY row_number() OVER (
          PARTITION BY user_id, day, ad_id ORDER BY received_at, message_id) = 100)
ORDER BY received_at, message_id"""

AD_ORDER_ATTRIBUTION = f"""{WITH_ACTIONS_AND_CLICKS}
SELECT if(placed.ts - seen.ts <= 86400000, seen.ad, NULL) AS ad_id, count(*) AS order_count,
       count(DISTINCT placed.user_id) AS buyer_count
FROM (SELECT user_id, epoch_ms(action_time) AS ts FROM actions
      WHERE kind = 'order' AND user_id IS NOT NULL AND action_time IS NOT NULL) AS placed
ASOF LEFT JOIN (SELECT {integer("user_id")} AS shopper, ts, arg_max(ad_id, message_id) AS ad
                FROM clicks GROUP BY ALL) AS seen
  ON placed.user_id = seen.shopper AND placed.ts >= seen.ts
GROUP BY ad_id"""

AD_INVALID_CLICK_SHARE = f"""{WITH_CLICKS}
SELECT day, ad_id, count(*) AS click_count, count(origin) AS suspect_clicks,
       count(DISTINCT blacklist.user_id) AS suspect_users, count(origin) / count(*) AS suspect_share
FROM clicks LEFT JOIN blacklist USING (user_id) GROUP BY day, ad_id"""

AD_THRESHOLD_SWEEP = f"""{WITH_ACTIONS_AND_CLICKS}
SELECT threshold, count(peak) AS banned_users, coalesce(sum(total), 0)::BIGINT AS their_clicks,
       count(*) FILTER (shopper IN (SELECT user_id FROM actions WHERE kind = 'pay')) AS paying_users
FROM unnest([10, 25, 50, 75, 100, 150, 200]) AS candidates(threshold)
LEFT JOIN (SELECT {integer("user_id")} AS shopper, max(click_count) AS peak,
                  sum(click_count) AS total
           FROM counters GROUP BY user_id) ON peak >= threshold
GROUP BY threshold"""

AD_ROLLING_DAY_OFFENDERS = f"""{WITH_CLICKS}
SELECT user_id, ad_id, max(rolling) AS peak_clicks, min(ts) FILTER (rolling >= 100) AS crossed_ts,
       max(daily) AS peak_day_clicks, max(daily) < 100 AS dodged
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, ad_id, day) AS daily,
             count(*) OVER (PARTITION BY user_id, ad_id ORDER BY ts RANGE 86399999 PRECEDING)
                 AS rolling
      FROM clicks)
GROUP BY user_id, ad_id HAVING max(rolling) >= 100"""

AD_SPREAD_OFFENDERS = f"""{WITH_CLICKS}
SELECT user_id, day, sum(click_count)::BIGINT AS click_count, count(*) AS ad_count,
       max(counters.click_count) AS peak_ad_clicks
FROM counters GROUP BY user_id, day
HAVING sum(counters.click_count) >= 100 AND peak_ad_clicks < 100"""

AD_STEADY_CLICKERS = f"""{WITH_CLICKS}
SELECT user_id, count(*) AS click_count, count(*) FILTER (on_beat) AS beat_count,
       avg(pause) FILTER (on_beat) / 1000 AS mean_pause_seconds
FROM (SELECT *, abs(next_pause - pause) * 10 <= pause AS on_beat
      FROM (SELECT user_id, ts - lag(ts) OVER own AS pause, lead(ts) OVER own - ts AS next_pause
            FROM (SELECT DISTINCT user_id, ts FROM clicks)
            WINDOW own AS (PARTITION BY user_id ORDER BY ts)))
GROUP BY user_id HAVING beat_count >= 20 AND 2 * beat_count >= click_count"""

AD_GEO_MISMATCHES = f"""{WITH_CLICKS}
SELECT area, city,
       CASE WHEN EXISTS (FROM city_info WHERE city_name = city AND city_info.area = clicks.area)
                THEN 'ok'
            WHEN EXISTS (FROM city_info WHERE city_name = city) THEN 'wrong_area'
            ELSE 'unknown_city' END AS status,
       count(*) AS click_count
FROM clicks GROUP BY area, city"""

# The compaction job's output without the file counts, which depend on the ingestion batches.
CLICKS_PER_DAY = f"""{WITH_CLICKS}
SELECT day, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
       min(message_id) AS min_message_id, max(message_id) AS max_message_id,
       day < '2019-07-28' AS closed
FROM clicks GROUP BY day"""
