WITH sent AS (
    SELECT symbol, exchange, bar_interval, datetime, max(seq) AS seq
    FROM bar_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
    GROUP BY ALL
), deletes AS (
    SELECT symbol, exchange, bar_interval, max(after_seq) AS after_seq
    FROM delete_requests
    WHERE kind = 'bar'
    GROUP BY ALL
), judged AS (
    SELECT symbol, exchange, bar_interval, datetime,
        CASE WHEN seq IS NULL THEN deleted IS FALSE AND after_seq IS NULL
            ELSE after_seq IS NULL OR seq > after_seq END AS is_live
    FROM stored_bars
        FULL JOIN sent USING (symbol, exchange, bar_interval, datetime)
        LEFT JOIN deletes USING (symbol, exchange, bar_interval)
)
SELECT symbol, exchange, bar_interval,
    count(*) FILTER (is_live) AS live_rows,
    count(*) FILTER (NOT is_live) AS hidden_rows,
    min(datetime) FILTER (is_live) AS start_datetime,
    max(datetime) FILTER (is_live) AS end_datetime
FROM judged
GROUP BY ALL
