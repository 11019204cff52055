WITH saved AS (
    SELECT * EXCLUDE (batch_id, gateway_name), false AS deleted
    FROM tick_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM tick_feed
        WHERE symbol IS NULL OR exchange IS NULL OR datetime IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM stored_ticks ANTI JOIN saved USING (symbol, exchange, datetime)
    UNION ALL BY NAME
    SELECT * FROM saved
)
SELECT * EXCLUDE (seq, deleted),
    CASE WHEN NOT deleted THEN EXISTS (
        SELECT 1 FROM delete_requests d
        WHERE d.kind = 'tick' AND (r.seq IS NULL OR r.seq <= d.after_seq)
            AND d.symbol = r.symbol AND d.exchange = r.exchange
    ) ELSE deleted END AS deleted
FROM merged r
