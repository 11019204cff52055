WITH events AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime,
        datetime + to_seconds(step_seconds) AS known_at, close_price AS price
    FROM stored_bars JOIN interval_codes USING (bar_interval)
    WHERE NOT deleted
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, datetime, last_price
    FROM stored_ticks
    WHERE NOT deleted
)
SELECT * EXCLUDE (price),
    row_number() OVER (ORDER BY known_at, kind, symbol, exchange, bar_interval) AS position, price
FROM events
