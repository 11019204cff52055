WITH ticks AS (
    SELECT symbol, exchange, datetime, datetime::DATE AS day, bid_volume_1, ask_volume_1,
        CASE WHEN isfinite(bid_price_1) AND isfinite(bid_volume_1) AND bid_volume_1 > 0
            THEN nullif(bid_price_1, 0) END AS bid,
        CASE WHEN isfinite(ask_price_1) AND isfinite(ask_volume_1) AND ask_volume_1 > 0
            THEN nullif(ask_price_1, 0) END AS ask
    FROM stored_ticks WHERE NOT deleted
), asked AS (
    SELECT * FROM (SELECT DISTINCT symbol, day, datetime FROM ticks)
    JOIN (SELECT DISTINCT symbol, exchange FROM ticks) USING (symbol)
), shown AS (
    SELECT a.symbol, a.datetime, a.exchange, bid, ask, bid_volume_1, ask_volume_1,
        max(bid) OVER moment AS best_bid, min(ask) OVER moment AS best_ask
    FROM asked a ASOF JOIN ticks t
        ON a.symbol = t.symbol AND a.exchange = t.exchange AND a.day = t.day
        AND a.datetime >= t.datetime
    WINDOW moment AS (PARTITION BY a.symbol, a.datetime)
)
SELECT symbol, datetime,
    best_bid, sum(bid_volume_1) FILTER (bid = best_bid) AS bid_volume,
    min(exchange) FILTER (bid = best_bid) AS bid_exchange,
    best_ask, sum(ask_volume_1) FILTER (ask = best_ask) AS ask_volume,
    min(exchange) FILTER (ask = best_ask) AS ask_exchange,
    coalesce(best_bid > best_ask, false) AS crossed
FROM shown
GROUP BY symbol, datetime, best_bid, best_ask
