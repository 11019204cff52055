WITH live_keys AS (
    SELECT symbol, exchange, bar_interval, datetime, true AS was_live FROM stored_bars WHERE NOT deleted
    UNION ALL
    SELECT symbol, exchange, bar_interval, datetime, false
    FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
)
SELECT symbol, exchange, bar_interval,
    count(*) FILTER (was_live) AS count_before,
    min(datetime) FILTER (was_live) AS start_before,
    max(datetime) FILTER (was_live) AS end_before,
    count(DISTINCT datetime) AS row_count,
    min(datetime) AS start_datetime,
    max(datetime) AS end_datetime
FROM live_keys
GROUP BY symbol, exchange, bar_interval
