WITH received AS (
    SELECT DISTINCT seq, coalesce(gateway_name, 'unknown') AS gateway_name, symbol, exchange,
        date_trunc('hour', datetime) AS hour_start,
        epoch_us(local_time) - epoch_us(datetime) AS delay
    FROM tick_feed
    WHERE datetime IS NOT NULL
)
SELECT gateway_name, hour_start, count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR exchange IS NULL) AS untagged_rows,
    count(*) FILTER (delay IS NULL) AS untimed_rows,
    count(*) FILTER (delay > 1000000) AS slow_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    max(delay) AS max_delay_micros
FROM received
GROUP BY gateway_name, hour_start
