WITH requests AS (
    SELECT *,
        coalesce(start_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', start_time))) AS start_utc,
        coalesce(end_time - to_minutes(utc_offset_minutes),
                 timezone('UTC', timezone('Asia/Shanghai', end_time))) AS end_utc
    FROM load_requests
    WHERE kind = 'bar'
), versions AS (
    SELECT * FROM stored_bars WHERE NOT deleted
    UNION ALL BY NAME
    SELECT * FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
), seen AS (
    SELECT *
    FROM versions JOIN requests USING (symbol, exchange, bar_interval)
    WHERE datetime BETWEEN start_utc AND end_utc AND (seq IS NULL OR seq <= after_seq)
    QUALIFY row_number() OVER (PARTITION BY request_id, datetime ORDER BY seq DESC NULLS LAST) = 1
)
SELECT request_id, datetime, seq AS version_seq,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price
FROM seen s
WHERE NOT EXISTS (
    SELECT 1 FROM delete_requests d
    WHERE d.kind = 'bar' AND d.after_seq <= s.after_seq AND (s.seq IS NULL OR s.seq <= d.after_seq)
        AND d.symbol = s.symbol AND d.exchange = s.exchange AND d.bar_interval = s.bar_interval
)
