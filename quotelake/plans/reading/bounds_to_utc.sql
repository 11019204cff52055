WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
)
SELECT request_id, start_utc, end_utc FROM requests
