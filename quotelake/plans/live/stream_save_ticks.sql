WITH saved AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name), false AS deleted
    FROM tick_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM stored_ticks ANTI JOIN saved USING (symbol, exchange, datetime)
    UNION ALL BY NAME
    SELECT * FROM saved
)
SELECT *, datetime::DATE AS period FROM merged
