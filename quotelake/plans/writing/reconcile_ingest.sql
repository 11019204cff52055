WITH sent_bars AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM bar_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), saved_bars AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), pending_bars AS (
    SELECT * FROM sent_bars
    EXCEPT SELECT * FROM saved_bars
    EXCEPT SELECT * EXCLUDE (deleted)
    FROM stored_bars ANTI JOIN saved_bars USING (symbol, exchange, bar_interval, datetime)
), sent_ticks AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM tick_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
), saved_ticks AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM tick_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM tick_feed
        WHERE symbol IS NULL OR exchange IS NULL OR datetime IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
), pending_ticks AS (
    SELECT * FROM sent_ticks
    EXCEPT SELECT * FROM saved_ticks
    EXCEPT SELECT * EXCLUDE (deleted)
    FROM stored_ticks ANTI JOIN saved_ticks USING (symbol, exchange, datetime)
), marks AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, true AS sent FROM sent_bars
    UNION ALL SELECT 'bar', symbol, exchange, bar_interval, false FROM pending_bars
    UNION ALL SELECT 'tick', symbol, exchange, '', true FROM sent_ticks
    UNION ALL SELECT 'tick', symbol, exchange, '', false FROM pending_ticks
)
SELECT kind, symbol, exchange, bar_interval,
    count(*) FILTER (sent) AS submitted,
    count(*) FILTER (sent) - count(*) FILTER (NOT sent) AS applied,
    count(*) FILTER (NOT sent) AS pending
FROM marks
GROUP BY kind, symbol, exchange, bar_interval
