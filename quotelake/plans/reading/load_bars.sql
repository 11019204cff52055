WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
    WHERE kind = 'bar'
)
SELECT request_id, datetime,
    row_number() OVER (PARTITION BY request_id ORDER BY datetime) AS position,
    s.symbol, s.exchange, s.bar_interval,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime,
    s.* EXCLUDE (symbol, exchange, bar_interval, datetime, deleted),
    'DB' AS gateway_name
FROM stored_bars s JOIN requests USING (symbol, exchange, bar_interval)
WHERE NOT deleted AND datetime BETWEEN start_utc AND end_utc
