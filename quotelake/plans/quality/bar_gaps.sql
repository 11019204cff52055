WITH bars AS (
    SELECT symbol, exchange, datetime FROM stored_bars WHERE NOT deleted AND bar_interval = '1m'
), extents AS (
    SELECT symbol, exchange, min(datetime) AS first_bar, max(datetime) AS last_bar
    FROM bars
    GROUP BY symbol, exchange
), minutes AS (
    SELECT DISTINCT exchange, datetime
    FROM (
        SELECT *, unnest(range(date_trunc('minute', open_time), close_time, INTERVAL 1 MINUTE)) AS datetime
        FROM trading_sessions
    )
    WHERE datetime >= open_time
), expected AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS place
    FROM extents JOIN minutes USING (exchange)
    WHERE datetime BETWEEN first_bar AND last_bar
), missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS run
    FROM expected ANTI JOIN bars USING (symbol, exchange, datetime)
)
SELECT symbol, exchange, min(datetime) AS gap_start, max(datetime) AS gap_end,
    count(*) AS missing_bars
FROM missing
GROUP BY symbol, exchange, run
