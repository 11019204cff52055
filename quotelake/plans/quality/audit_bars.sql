WITH bars AS (
    SELECT symbol, exchange, bar_interval, datetime,
        if(isfinite(volume), volume, NULL) AS volume,
        if(isfinite(turnover), turnover, NULL) AS turnover,
        if(isfinite(open_interest), open_interest, NULL) AS open_interest,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        if(isfinite(close_price), close_price, NULL) AS close_price
    FROM stored_bars
    WHERE NOT deleted
), judged AS (
    SELECT symbol, exchange, bar_interval, datetime,
        list_count([
            volume, turnover, open_interest, open_price, high_price, low_price, close_price
        ]) < 7 AS missing_value,
        least(open_price, high_price, low_price, close_price) <= 0 AS price_not_positive,
        least(volume, turnover, open_interest) < 0 AS negative_activity,
        high_price < low_price AS high_below_low,
        greatest(open_price, close_price) > high_price
            OR least(open_price, close_price) < low_price AS outside_range,
        bar_interval = '1m' AND datetime <> date_trunc('minute', datetime)
            OR bar_interval = '1h' AND datetime <> date_trunc('hour', datetime) AS off_grid
    FROM bars
)
SELECT * EXCLUDE (broken)
FROM (
    UNPIVOT judged ON COLUMNS(* EXCLUDE (symbol, exchange, bar_interval, datetime))
    INTO NAME problem VALUE broken
)
WHERE broken
