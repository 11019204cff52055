WITH arrivals AS (
    SELECT *, max(datetime) OVER (
        PARTITION BY symbol, exchange ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS front
    FROM (SELECT DISTINCT seq, symbol, exchange, datetime FROM tick_feed)
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
)
SELECT symbol, exchange, count(*) AS row_count,
    count(*) FILTER (datetime < front) AS late_rows,
    count(*) FILTER (datetime::DATE < front::DATE) AS earlier_day_rows,
    greatest(max(epoch_us(front) - epoch_us(datetime)), 0) AS max_late_micros
FROM arrivals
GROUP BY symbol, exchange
