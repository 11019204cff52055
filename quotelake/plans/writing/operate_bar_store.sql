WITH calls AS (
    SELECT batch_id,
        1 + 12 * (row_number() OVER (ORDER BY batch_id) - 1) // count(*) OVER () AS since
    FROM bar_feed
    GROUP BY batch_id
    HAVING count(*) = count(symbol || exchange || bar_interval || datetime)
), versions AS (
    SELECT symbol, exchange, bar_interval, datetime, close_price, NULL AS seq, 0 AS since
    FROM stored_bars WHERE NOT deleted
    UNION ALL
    SELECT symbol, exchange, bar_interval, datetime, close_price, seq, since
    FROM bar_feed JOIN calls USING (batch_id)
), live AS (
    SELECT * FROM versions JOIN range(1, 14) shifts(shift) ON since <= shift
    QUALIFY row_number() OVER (
        PARTITION BY shift, symbol, exchange, bar_interval, datetime ORDER BY since = 0, seq DESC
    ) = 1
)
SELECT shift::INT AS shift, symbol, exchange, bar_interval, count(*) AS row_count,
    min(datetime) AS start_datetime, max(datetime) AS end_datetime,
    coalesce(sum(abs(close_price)) FILTER (isfinite(close_price)), 0) AS close_checksum
FROM live
GROUP BY ALL
