WITH used AS (
    SELECT symbol, exchange, datetime, last_price, open_interest,
        if(isfinite(volume) AND volume >= 0, volume, NULL) AS volume,
        if(isfinite(turnover) AND turnover >= 0, turnover, NULL) AS turnover
    FROM stored_ticks
    WHERE NOT deleted AND isfinite(last_price) AND last_price <> 0
), rises AS (
    SELECT *, datetime AS traded,
        greatest(volume - lag(volume IGNORE NULLS) OVER series, 0) AS volume_rise,
        greatest(turnover - lag(turnover IGNORE NULLS) OVER series, 0) AS turnover_rise
    FROM used
    WINDOW series AS (PARTITION BY symbol, exchange ORDER BY datetime)
)
SELECT symbol, exchange, '1m' AS bar_interval, date_trunc('minute', traded) AS datetime,
    sum(volume_rise) AS volume, sum(turnover_rise) AS turnover,
    arg_max_null(open_interest, traded) AS open_interest,
    arg_min(last_price, traded) AS open_price, max(last_price) AS high_price,
    min(last_price) AS low_price, arg_max(last_price, traded) AS close_price
FROM rises
GROUP BY ALL
