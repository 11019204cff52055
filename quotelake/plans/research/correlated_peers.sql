WITH gains AS (
    SELECT symbol, exchange, datetime,
        close_price / lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY datetime) - 1
            AS gain
    FROM stored_bars
    WHERE NOT deleted AND bar_interval = 'd' AND isfinite(close_price) AND close_price > 0
    QUALIFY gain IS NOT NULL
), pairs AS (
    SELECT a.symbol, exchange, b.symbol AS peer_symbol, count(*) AS shared_returns,
        round(corr(a.gain, b.gain), 8) AS correlation
    FROM gains a JOIN gains b USING (exchange, datetime)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
)
SELECT symbol, exchange,
    row_number() OVER (PARTITION BY symbol, exchange ORDER BY correlation DESC, peer_symbol)::INT
        AS peer_rank,
    peer_symbol, shared_returns, correlation
FROM pairs
QUALIFY peer_rank <= 5
