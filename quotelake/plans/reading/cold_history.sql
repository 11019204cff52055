WITH requests AS (
    SELECT kind, symbol, exchange, if(kind = 'bar', bar_interval, '') AS bar_interval,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
), asked AS (
    SELECT kind, symbol, exchange, bar_interval,
        count(*) AS requests, min(start_utc) AS earliest_start
    FROM requests
    WHERE start_utc <= end_utc
    GROUP BY ALL
), live AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime
    FROM stored_bars
    WHERE NOT deleted
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime FROM stored_ticks WHERE NOT deleted
)
SELECT kind, symbol, exchange, bar_interval, coalesce(requests, 0) AS request_count, earliest_start,
    count(*) AS live_rows, count(*) - count(*) FILTER (datetime >= earliest_start) AS cold_rows
FROM live LEFT JOIN asked USING (kind, symbol, exchange, bar_interval)
GROUP BY ALL
