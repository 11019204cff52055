WITH ends AS (
    SELECT symbol, exchange, bar_interval, max(datetime) AS last_datetime
    FROM stored_bars
    WHERE NOT deleted
    GROUP BY symbol, exchange, bar_interval
), times AS (
    SELECT DISTINCT exchange, bar_interval, datetime FROM stored_bars WHERE NOT deleted
)
SELECT symbol, exchange, bar_interval, last_datetime,
    max(datetime) AS target_datetime, count(*) AS times_behind
FROM ends JOIN times USING (exchange, bar_interval)
WHERE datetime > last_datetime
GROUP BY ALL
