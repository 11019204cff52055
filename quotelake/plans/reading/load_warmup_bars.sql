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
    row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC)::INT AS bars_back,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price
FROM stored_bars JOIN requests USING (symbol, exchange, bar_interval)
WHERE NOT deleted AND datetime < start_utc
QUALIFY bars_back <= 30
