WITH ticks AS (
    SELECT symbol, exchange, datetime, datetime::DATE AS utc_day,
        last_price AS price, last_volume AS size,
        lag(bid_price_1) OVER day AS bid, lag(ask_price_1) OVER day AS ask
    FROM stored_ticks WHERE NOT deleted
    WINDOW day AS (PARTITION BY symbol, exchange, datetime::DATE ORDER BY datetime)
), trades AS (
    SELECT *, CASE WHEN 0 < bid AND bid < ask AND isfinite(ask) THEN (bid + ask) / 2 END AS mid,
        nullif(sign(price - lag(price) OVER day), 0) AS move
    FROM ticks WHERE isfinite(price) AND isfinite(size) AND price > 0 AND size > 0
    WINDOW day AS (PARTITION BY symbol, exchange, utc_day ORDER BY datetime)
), signed AS (
    SELECT *, CASE
        WHEN mid IS NOT NULL AND price >= ask THEN 1
        WHEN mid IS NOT NULL AND price <= bid THEN -1
        ELSE last_value(move IGNORE NULLS) OVER day END AS side
    FROM trades
    WINDOW day AS (PARTITION BY symbol, exchange, utc_day ORDER BY datetime)
)
SELECT symbol, exchange, utc_day, count(*) AS trade_count,
    coalesce(sum(size) FILTER (side = 1), 0) AS buy_volume,
    coalesce(sum(size) FILTER (side = -1), 0) AS sell_volume,
    coalesce(sum(size) FILTER (side IS NULL), 0) AS unsigned_volume,
    sum(price * size) / sum(size) AS vwap,
    sum(size * 20000 * abs(price - mid) / mid) / sum(size) FILTER (mid IS NOT NULL)
        AS effective_spread_bps
FROM signed
GROUP BY ALL
