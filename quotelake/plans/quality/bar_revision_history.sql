WITH states AS (
    SELECT * FROM stored_bars WHERE NOT deleted
    UNION ALL BY NAME
    SELECT * FROM bar_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
), listed AS (
    SELECT *,
        [volume, turnover, open_interest, open_price, high_price, low_price, close_price] AS state
    FROM states
), changes AS (
    SELECT *
    FROM listed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq NULLS FIRST
    )
)
SELECT symbol, exchange, bar_interval, datetime,
    row_number() OVER history AS revision, seq AS from_seq, lead(seq) OVER history AS to_seq,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price
FROM changes
WINDOW history AS (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq NULLS FIRST)
