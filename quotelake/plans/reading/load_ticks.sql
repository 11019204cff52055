WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
    WHERE kind = 'tick'
)
SELECT request_id, datetime,
    row_number() OVER (PARTITION BY request_id ORDER BY datetime) AS position,
    s.symbol, s.exchange,
    timezone('Asia/Shanghai', timezone('UTC', datetime)) AS db_datetime,
    s.* EXCLUDE (symbol, exchange, datetime, deleted),
    timezone('Asia/Shanghai', timezone('UTC', local_time)) AS db_local_time,
    'DB' AS gateway_name
FROM stored_ticks s JOIN requests USING (symbol, exchange)
WHERE NOT deleted AND datetime BETWEEN start_utc AND end_utc
