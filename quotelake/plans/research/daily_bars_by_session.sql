WITH minutes AS (
    SELECT * EXCLUDE (datetime), datetime AS began
    FROM stored_bars
    WHERE NOT deleted AND bar_interval = '1m' AND isfinite(COLUMNS('_price'))
), placed AS (
    SELECT *
    FROM minutes JOIN trading_sessions USING (exchange)
    WHERE open_time <= began AND began < close_time
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, began ORDER BY trading_day) = 1
)
SELECT symbol, exchange, trading_day,
    coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume,
    coalesce(sum(turnover) FILTER (isfinite(turnover)), 0) AS turnover,
    arg_max_null(open_interest, began) AS open_interest,
    arg_min(open_price, began) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, began) AS close_price,
    count(*) AS minute_bars
FROM placed
GROUP BY symbol, exchange, trading_day
