WITH minutes AS (
    SELECT * EXCLUDE (datetime), datetime AS began
    FROM stored_bars
    WHERE NOT deleted AND bar_interval = '1m' AND isfinite(COLUMNS('_price'))
)
SELECT symbol, exchange, '1h' AS bar_interval, date_trunc('hour', began) AS datetime,
    coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume,
    coalesce(sum(turnover) FILTER (isfinite(turnover)), 0) AS turnover,
    arg_max_null(open_interest, began) AS open_interest,
    arg_min(open_price, began) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, began) AS close_price
FROM minutes
GROUP BY ALL
