SELECT symbol, exchange, datetime,
    max(close_time) FILTER (close_time <= datetime) AS previous_close,
    min(open_time) FILTER (open_time > datetime) AS next_open,
    any_value(last_price) AS last_price
FROM stored_ticks LEFT JOIN trading_sessions USING (exchange)
WHERE NOT deleted
GROUP BY symbol, exchange, datetime
HAVING count(*) FILTER (open_time <= datetime AND datetime < close_time) = 0
