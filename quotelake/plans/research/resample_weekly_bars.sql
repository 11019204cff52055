WITH zones AS MATERIALIZED (
    SELECT * FROM exchange_codes WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), days AS (
    SELECT * EXCLUDE (datetime), datetime AS began,
        date_trunc('week', timezone(time_zone, timezone('UTC', datetime)))::TIMESTAMP AS monday
    FROM stored_bars JOIN zones USING (exchange)
    WHERE NOT deleted AND bar_interval = 'd' AND isfinite(COLUMNS('_price'))
)
SELECT symbol, exchange, 'w' AS bar_interval,
    timezone('UTC', timezone(time_zone, monday)) AS datetime,
    coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume,
    coalesce(sum(turnover) FILTER (isfinite(turnover)), 0) AS turnover,
    arg_max_null(open_interest, began) AS open_interest,
    arg_min(open_price, began) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, began) AS close_price
FROM days
GROUP BY ALL
