WITH stored AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, deleted,
        date_trunc('month', datetime)::DATE AS period
    FROM stored_bars
    UNION ALL
    SELECT 'tick', symbol, exchange, '', datetime, deleted, datetime::DATE FROM stored_ticks
), feeds AS (
    SELECT 'bar' AS kind, seq, batch_id, gateway_name, symbol, exchange, bar_interval, datetime,
        date_trunc('month', datetime)::DATE AS period
    FROM bar_feed
    UNION ALL
    SELECT 'tick', seq, batch_id, gateway_name, symbol, exchange, '', datetime, datetime::DATE
    FROM tick_feed
), rejected AS (
    SELECT * FROM feeds
    WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
), made_live AS (
    SELECT kind, symbol, exchange, bar_interval, datetime, NULL AS seq FROM stored WHERE NOT deleted
    UNION ALL
    SELECT kind, symbol, exchange, bar_interval, datetime, seq
    FROM feeds ANTI JOIN rejected USING (kind, batch_id)
), named AS (
    SELECT * REPLACE (if(kind = 'bar', bar_interval, '') AS bar_interval)
    FROM delete_requests
    WHERE kind IN ('bar', 'tick')
), deletes AS (
    SELECT *, lag(after_seq) OVER (
        PARTITION BY kind, symbol, exchange, bar_interval ORDER BY after_seq, request_id
    ) AS previous_seq
    FROM named
)
SELECT request_id, kind,
    count(DISTINCT datetime) FILTER (
        (seq IS NULL OR seq <= after_seq) AND (previous_seq IS NULL OR seq > previous_seq)
    ) AS deleted_count
FROM deletes LEFT JOIN made_live USING (kind, symbol, exchange, bar_interval)
GROUP BY request_id, kind
