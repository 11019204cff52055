WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, exchange, bar_interval, datetime, close_price, row_number() OVER series AS n,
        ln(close_price / lag(close_price) OVER series) AS log_return,
        1 - close_price / max(close_price) OVER series AS drawdown
    FROM stored_bars
    WHERE NOT deleted AND isfinite(close_price) AND close_price > 0
    WINDOW series AS (PARTITION BY symbol, exchange, bar_interval ORDER BY datetime)
), averages AS (
    SELECT symbol, exchange, bar_interval, n, close_price AS ema_20 FROM closes WHERE n = 1
    UNION ALL
    SELECT symbol, exchange, bar_interval, c.n, close_price * 2 / 21 + ema_20 * 19 / 21
    FROM averages a JOIN closes c USING (symbol, exchange, bar_interval)
    WHERE c.n = a.n + 1
)
SELECT symbol, exchange, bar_interval, datetime, close_price, log_return,
    if(n >= 20, avg(close_price) OVER recent, NULL) AS mean_20,
    if(n > 20, stddev_samp(log_return) OVER recent, NULL) AS volatility_20,
    ema_20, drawdown
FROM closes JOIN averages USING (symbol, exchange, bar_interval, n)
WINDOW recent AS (PARTITION BY symbol, exchange, bar_interval ORDER BY n ROWS 19 PRECEDING)
