WITH saved AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name), false AS deleted
    FROM bar_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM stored_bars ANTI JOIN saved USING (symbol, exchange, bar_interval, datetime)
    UNION ALL BY NAME
    SELECT * FROM saved
)
SELECT *, date_trunc('month', datetime)::DATE AS period FROM merged
