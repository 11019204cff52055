WITH bars AS (
    SELECT *, timezone('Asia/Shanghai', timezone('UTC', datetime)) AS clock
    FROM stored_bars
    WHERE NOT deleted
)
SELECT symbol, exchange, bar_interval, datetime,
    strftime(clock, '%Y-%m-%dT%H:%M:%S.%f')
        || strftime(TIMESTAMP '2000-01-01' + (clock - datetime), '+%H:%M') AS time_text,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price
FROM bars
