WITH ticks AS (
    SELECT symbol, exchange, datetime,
        least(*COLUMNS('volume')) AS least_size,
        CASE WHEN isfinite(COLUMNS('_price|limit_')) THEN nullif(COLUMNS('_price|limit_'), 0) END
    FROM stored_ticks
    WHERE NOT deleted
), judged AS (
    SELECT symbol, exchange, datetime,
        last_price IS NULL AS no_price,
        bid_price_1 > ask_price_1 AS crossed_book,
        bid_price_2 >= bid_price_1 OR ask_price_2 <= ask_price_1
            OR bid_price_3 >= bid_price_2 OR ask_price_3 <= ask_price_2
            OR bid_price_4 >= bid_price_3 OR ask_price_4 <= ask_price_3
            OR bid_price_5 >= bid_price_4 OR ask_price_5 <= ask_price_4 AS unordered_book,
        last_price > limit_up OR last_price < limit_down AS outside_limits,
        least_size < 0 AS negative_size
    FROM ticks
)
SELECT * EXCLUDE (broken)
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (symbol, exchange, datetime))
    INTO NAME problem VALUE broken
)
WHERE broken
