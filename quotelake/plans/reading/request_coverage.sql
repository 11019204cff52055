WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
), asked AS (
    SELECT * REPLACE (if(kind = 'bar', bar_interval, '') AS bar_interval)
    FROM requests
    WHERE kind IN ('bar', 'tick')
), stored AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, deleted,
        date_trunc('month', datetime)::DATE AS period
    FROM stored_bars
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, deleted, datetime::DATE FROM stored_ticks
), counted AS (
    SELECT request_id, kind, symbol, exchange, bar_interval, start_utc, end_utc,
        count(datetime) AS stored_rows,
        min(datetime) FILTER (NOT deleted) AS first_live,
        max(datetime) FILTER (NOT deleted) AS last_live,
        count(*) FILTER (datetime BETWEEN start_utc AND end_utc AND NOT deleted) AS live_rows,
        count(*) FILTER (datetime BETWEEN start_utc AND end_utc) AS rows_in_range
    FROM asked LEFT JOIN stored USING (kind, symbol, exchange, bar_interval)
    GROUP BY ALL
)
SELECT request_id, kind,
    CASE
        WHEN symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL THEN 'invalid'
        WHEN (start_utc <= end_utc) IS NOT TRUE THEN 'invalid'
        WHEN stored_rows = 0 THEN 'unknown'
        WHEN first_live IS NULL THEN 'deleted'
        WHEN live_rows = 0 THEN 'empty'
        WHEN start_utc < first_live OR end_utc > last_live THEN 'partial'
        ELSE 'covered'
    END AS status,
    live_rows, rows_in_range - live_rows AS hidden_rows
FROM counted
