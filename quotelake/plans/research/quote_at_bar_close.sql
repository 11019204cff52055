WITH bars AS (
    SELECT *, datetime + INTERVAL 60 SECOND AS ended
    FROM stored_bars
    WHERE NOT deleted AND bar_interval = '1m'
)
SELECT b.symbol, b.exchange, b.datetime, close_price, t.datetime AS quote_time,
    epoch_us(ended) - epoch_us(t.datetime) AS quote_age_micros,
    bid_price_1, ask_price_1, bid_volume_1, ask_volume_1
FROM bars b ASOF LEFT JOIN (FROM stored_ticks WHERE NOT deleted) t
    ON b.symbol = t.symbol AND b.exchange = t.exchange AND ended > t.datetime
