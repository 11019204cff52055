WITH ticks AS (
    SELECT symbol, exchange, datetime AS traded, last_price, volume
    FROM tick_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
)
SELECT symbol, exchange, date_trunc('minute', traded) AS datetime,
    arg_min(last_price, traded) AS open_price, max(last_price) AS high_price,
    min(last_price) AS low_price, arg_max(last_price, traded) AS close_price,
    count(*) AS tick_count, arg_max_null(volume, traded) AS running_volume
FROM ticks
WHERE isfinite(last_price) AND last_price <> 0
GROUP BY ALL
