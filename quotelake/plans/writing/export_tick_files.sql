WITH ticks AS (
    SELECT *, timezone('Asia/Shanghai', timezone('UTC', datetime)) AS clock
    FROM stored_ticks
    WHERE NOT deleted
)
SELECT symbol, exchange, datetime,
    strftime(clock, '%Y-%m-%dT%H:%M:%S.%f')
        || strftime(TIMESTAMP '2000-01-01' + (clock - datetime), '+%H:%M') AS time_text,
    name, volume, turnover, open_interest, last_price, last_volume, limit_up, limit_down,
    open_price, high_price, low_price, pre_close, COLUMNS('^(bid|ask)_'), local_time
FROM ticks
