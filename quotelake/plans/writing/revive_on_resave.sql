WITH saved AS (
    SELECT DISTINCT symbol, exchange, bar_interval, datetime, true AS saved_again
    FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
), hidden AS (
    SELECT *
    FROM stored_bars
        SEMI JOIN (FROM delete_requests WHERE kind = 'bar') USING (symbol, exchange, bar_interval)
    WHERE NOT deleted
)
SELECT symbol, exchange, bar_interval, datetime, saved_again IS NOT NULL AS revived
FROM hidden LEFT JOIN saved USING (symbol, exchange, bar_interval, datetime)
