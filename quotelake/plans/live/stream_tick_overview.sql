WITH live_keys AS (
    SELECT symbol, exchange, datetime FROM stored_ticks WHERE NOT deleted
    UNION
    SELECT symbol, exchange, datetime FROM tick_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
)
SELECT symbol, exchange, count(*) AS row_count,
    min(datetime) AS start_datetime, max(datetime) AS end_datetime
FROM live_keys
GROUP BY symbol, exchange
