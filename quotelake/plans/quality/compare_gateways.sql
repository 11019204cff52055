WITH reports AS (
    SELECT *, min(seq) OVER sender AS arrival,
        [volume, turnover, open_interest, open_price, high_price, low_price, close_price] AS bar
    FROM bar_feed
    WINDOW sender AS (PARTITION BY symbol, exchange, bar_interval, datetime, gateway_name)
    QUALIFY row_number() OVER (sender ORDER BY seq DESC) = 1
)
SELECT exchange, a.gateway_name AS gateway_a, b.gateway_name AS gateway_b,
    count(*) AS shared_keys,
    count(*) FILTER (a.bar IS NOT DISTINCT FROM b.bar) AS equal_keys,
    count(*) FILTER (a.close_price IS NOT DISTINCT FROM b.close_price) AS equal_closes,
    count(*) FILTER (a.arrival < b.arrival) AS a_first
FROM reports a JOIN reports b USING (symbol, exchange, bar_interval, datetime)
WHERE a.gateway_name < b.gateway_name
GROUP BY ALL
