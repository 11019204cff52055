WITH sent AS (
    SELECT * EXCLUDE (seq, batch_id, gateway_name)
    FROM tick_feed
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
), waiting AS (
    SELECT symbol, exchange, datetime, true AS is_pending
    FROM (SELECT * FROM sent EXCEPT SELECT * EXCLUDE (deleted) FROM stored_ticks)
)
SELECT symbol, exchange,
    count(*) AS submitted,
    count(*) - count(is_pending) AS applied,
    count(is_pending) AS pending,
    count(*) - count(s.datetime) AS absent,
    min(sent.datetime) FILTER (is_pending) AS oldest_pending
FROM sent
    LEFT JOIN waiting USING (symbol, exchange, datetime)
    LEFT JOIN stored_ticks s USING (symbol, exchange, datetime)
GROUP BY symbol, exchange
