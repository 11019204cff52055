SELECT symbol, exchange, b.datetime, count(*) AS tick_count,
    min(last_price) AS tick_low, max(last_price) AS tick_high,
    count(*) FILTER (last_price < b.low_price OR last_price > b.high_price) AS ticks_outside
FROM stored_bars b JOIN stored_ticks t USING (symbol, exchange)
WHERE NOT b.deleted AND bar_interval = '1m' AND isfinite(b.low_price) AND isfinite(b.high_price)
    AND NOT t.deleted AND isfinite(last_price) AND last_price <> 0
    AND t.datetime >= b.datetime AND t.datetime < b.datetime + INTERVAL 60 SECOND
GROUP BY symbol, exchange, b.datetime
