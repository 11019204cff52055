WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
    WHERE kind = 'bar'
)
SELECT request_id, datetime, deleted
FROM stored_bars JOIN requests USING (symbol, exchange, bar_interval)
WHERE datetime BETWEEN start_utc AND end_utc
