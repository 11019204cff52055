WITH sent AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM bar_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), waiting AS (
    SELECT symbol, exchange, bar_interval, datetime, true AS is_pending
    FROM (SELECT * FROM sent EXCEPT SELECT * EXCLUDE (deleted) FROM stored_bars)
)
SELECT symbol, exchange, bar_interval,
    count(*) AS submitted,
    count(*) - count(is_pending) AS applied,
    count(is_pending) AS pending,
    count(*) - count(s.datetime) AS absent,
    min(sent.datetime) FILTER (is_pending) AS oldest_pending
FROM sent
    LEFT JOIN waiting USING (symbol, exchange, bar_interval, datetime)
    LEFT JOIN stored_bars s USING (symbol, exchange, bar_interval, datetime)
GROUP BY symbol, exchange, bar_interval
