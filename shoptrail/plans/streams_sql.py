"""DuckDB SQL for the expected output of each streaming job once all input is consumed."""

from shoptrail.plans.inputs_sql import (
    IS_FLOW_STEP,
    KIND_COUNTS,
    POPULARITY_ORDER,
    WITH_ACTIONS,
    WITH_ACTIONS_AND_CLICKS,
    WITH_CLICKS,
    integer,
)

AD_BLACKLIST_STREAM = f"{WITH_CLICKS} SELECT * FROM blacklist"

AD_BLACKLIST_RESTART = f"""{WITH_CLICKS},
bans AS (
    SELECT user_id, min(tick) AS banned_at
    FROM (FROM clicks ANTI JOIN manual_bans USING (user_id)
          LEFT JOIN ad_counter_store USING (counter_key)
          QUALIFY coalesce(stored_count, 0)
                  + count(*) OVER (PARTITION BY counter_key ORDER BY tick) >= 100)
    GROUP BY user_id
)
SELECT user_id, count(*) FILTER (dropped IS NOT TRUE) AS counted_clicks,
       count(*) FILTER (dropped) AS dropped_clicks, banned_at
FROM (SELECT *, user_id IN (SELECT user_id FROM manual_bans) OR tick > banned_at AS dropped
      FROM clicks LEFT JOIN bans USING (user_id))
GROUP BY ALL"""

STREAM_BAN_FEEDBACK = f"""{WITH_CLICKS},
bans AS (
    SELECT user_id, min(tick) AS banned_at
    FROM (FROM clicks QUALIFY count(*) OVER (PARTITION BY user_id, day, ad_id ORDER BY tick) >= 100)
    GROUP BY user_id
)
SELECT user_id, day, ad_id, count(*) AS click_count, banned_at IS NOT NULL AS banned
FROM clicks LEFT JOIN bans USING (user_id)
WHERE banned_at IS NULL OR tick <= banned_at
GROUP BY ALL"""

AD_BLACKLIST_LIVE_TABLES = f"""{WITH_CLICKS},
staff AS (
    SELECT user_id, make_timestamp(epoch_us(added_at)) AS since,
           if(since < TIMESTAMP '2019-07-22', TIMESTAMP '2019-07-22', NULL) AS until
    FROM manual_bans
),
allowed AS (
    FROM clicks WHERE NOT EXISTS (
        FROM staff WHERE staff.user_id = clicks.user_id
        AND (since IS NULL OR since <= tick) AND (until IS NULL OR tick < until))
),
bans AS (
    SELECT user_id, min(tick) AS banned_at
    FROM (FROM allowed LEFT JOIN ad_counter_store USING (counter_key)
          QUALIFY coalesce(stored_count, 0)
                  + count(*) OVER (PARTITION BY counter_key ORDER BY tick) >= 100)
    GROUP BY user_id
)
SELECT 'counter' AS record, counter_key AS item, sum(stored_count)::BIGINT AS click_count,
       NULL::VARCHAR AS origin
FROM (FROM ad_counter_store
      UNION ALL
      SELECT counter_key, 1 FROM allowed LEFT JOIN bans USING (user_id)
      WHERE banned_at IS NULL OR tick <= banned_at)
GROUP BY counter_key
UNION ALL
SELECT 'ban', user_id, NULL, 'threshold' FROM bans
UNION ALL
SELECT 'ban', user_id, NULL, 'manual' FROM staff ANTI JOIN bans USING (user_id)
WHERE until IS NULL"""

STREAM_THRESHOLD_BANS = f"{WITH_CLICKS} SELECT * FROM offenders"

STREAM_MANUAL_BAN_FILTER = f"""{WITH_CLICKS}
SELECT message_id, ts, user_id, ad_id FROM clicks
WHERE NOT EXISTS (FROM manual_bans WHERE manual_bans.user_id = clicks.user_id
                  AND (added_at IS NULL OR epoch_us(added_at) <= epoch_us(tick)))"""

AD_LOG_SOURCE = """
SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, value FROM ads_log"""

STREAM_AD_SUBSCRIBE = """
SELECT message_id, value FROM ads_log
WHERE epoch_us(received_at) >= epoch_us(TIMESTAMP '2019-07-17 00:00:00')"""

STREAM_AD_INGEST = f"""{WITH_CLICKS}
SELECT message_id, ts, area, city, user_id, ad_id, day FROM clicks"""

STREAM_AD_RESEND_FILTER = f"""{WITH_CLICKS}
SELECT DISTINCT ts, area, city, user_id, ad_id FROM clicks"""

STREAM_DAILY_AD_COUNTS = f"{WITH_CLICKS} SELECT * FROM counters"

AD_COUNTER_SINK = f"""{WITH_CLICKS}
SELECT counter_key, count(*) AS click_count FROM clicks GROUP BY ALL"""

STREAM_CITY_AD_COUNTS = f"""{WITH_CLICKS}
SELECT day, area, city, ad_id, concat_ws(':', day, area, city, ad_id) AS export_key,
       count(*) AS click_count
FROM clicks ANTI JOIN manual_bans USING (user_id) GROUP BY ALL"""

STREAM_AREA_AD_TOP3 = f"""{WITH_CLICKS}
SELECT day, area, ad_id, count(*) AS click_count,
       rank() OVER (PARTITION BY day, area ORDER BY count(*) DESC)::INTEGER AS click_rank
FROM clicks GROUP BY day, area, ad_id QUALIFY click_rank <= 3"""

STREAM_AD_SLIDING_HOUR = f"""{WITH_CLICKS}
SELECT epoch_ms((ts // 600000 - back) * 600000) AS window_start, ad_id, count(*) AS click_count
FROM (SELECT ts, ad_id, unnest(range(6)) AS back FROM clicks) GROUP BY ALL"""

STREAM_LATE_CLICK_ROUTING = f"""{WITH_CLICKS}
SELECT day, ad_id, count(*) FILTER (NOT late) AS on_time_clicks,
       count(*) FILTER (late) AS late_clicks
FROM (SELECT *, received_at >= day::DATE + INTERVAL 25 HOUR AS late FROM clicks) GROUP BY ALL"""

STREAM_AD_CLICK_BURSTS = f"""{WITH_CLICKS},
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM clicks)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM (SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY user_id ORDER BY ts) AS run
      FROM pauses)
GROUP BY user_id, run HAVING count(*) >= 20"""

STREAM_AD_CONVERSIONS = f"""{WITH_ACTIONS_AND_CLICKS}
SELECT message_id, actions.user_id, ad_id, min(action_time) AS first_order_at
FROM clicks
JOIN actions ON actions.user_id = ({integer("clicks.user_id")})
 AND epoch_ms(action_time) BETWEEN ts AND ts + 1800000
WHERE kind = 'order'
GROUP BY ALL"""

STREAM_CATEGORY_TOP10 = f"""{WITH_ACTIONS}
SELECT row_number() OVER (ORDER BY {POPULARITY_ORDER})::INTEGER AS place, *
FROM (SELECT category_id, {KIND_COUNTS} FROM touches JOIN members USING (user_id) GROUP BY ALL)
QUALIFY place <= 10"""

STREAM_PAGE_CONVERSION = f"""{WITH_ACTIONS}
SELECT page_flow, moves, visits, rate FROM move_rates WHERE {IS_FLOW_STEP}"""
