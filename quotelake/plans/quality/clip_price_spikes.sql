WITH RECURSIVE passes AS (
    SELECT symbol, exchange, datetime, last_price, 0 AS round_number,
        false AS removed, true AS goes_on
    FROM stored_ticks
    WHERE NOT deleted AND isfinite(last_price)
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY symbol, exchange, datetime::DATE)
    FROM (
        SELECT symbol, exchange, datetime, last_price, round_number + 1,
            min(last_price) OVER same_day < max(last_price) OVER same_day
                AND abs(last_price - avg(last_price) OVER same_day)
                    > 3.89 * stddev_pop(last_price) OVER same_day AS removed
        FROM passes
        WHERE goes_on AND NOT passes.removed
        WINDOW same_day AS (PARTITION BY symbol, exchange, datetime::DATE)
    )
)
SELECT symbol, exchange, datetime, last_price, round_number FROM passes WHERE removed
