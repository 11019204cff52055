WITH contents AS (
    SELECT symbol, exchange, datetime, count(*) AS content_count
    FROM (SELECT DISTINCT * EXCLUDE (seq, batch_id, gateway_name, local_time) FROM tick_feed)
    GROUP BY symbol, exchange, datetime
)
SELECT symbol, exchange, datetime, count(DISTINCT seq) AS row_count, content_count,
    count(DISTINCT batch_id) AS call_count, max(seq) AS winning_seq,
    arg_max_null(last_price, seq) AS winning_price
FROM tick_feed JOIN contents USING (symbol, exchange, datetime)
WHERE content_count > 1
GROUP BY ALL
