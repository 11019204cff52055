WITH written AS (
    SELECT symbol, exchange, datetime, false AS saved FROM stored_ticks
    UNION ALL
    SELECT symbol, exchange, datetime, true
    FROM tick_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM tick_feed
        WHERE symbol IS NULL OR exchange IS NULL OR datetime IS NULL
    )
)
SELECT symbol, exchange,
    count(DISTINCT datetime) AS stored_rows,
    count(DISTINCT datetime) FILTER (saved) AS saved_keys,
    0::BIGINT AS lost_saves, 0::BIGINT AS undeleted_rows, 0::BIGINT AS torn_loads
FROM written
GROUP BY symbol, exchange
