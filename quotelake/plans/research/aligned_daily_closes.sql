WITH zones AS MATERIALIZED (
    SELECT * FROM exchange_codes WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), closes AS (
    SELECT symbol, exchange, datetime, close_price,
        timezone(time_zone, timezone('UTC', datetime))::DATE AS source_day,
        max(source_day) OVER (PARTITION BY symbol, exchange) AS last_day
    FROM stored_bars JOIN zones USING (exchange)
    WHERE NOT deleted AND bar_interval = 'd' AND isfinite(close_price)
)
SELECT symbol, exchange, trading_day, close_price, source_day, source_day < trading_day AS carried
FROM closes JOIN (SELECT DISTINCT exchange, trading_day FROM trading_sessions) USING (exchange)
WHERE trading_day BETWEEN source_day AND last_day
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, trading_day ORDER BY datetime DESC) = 1
