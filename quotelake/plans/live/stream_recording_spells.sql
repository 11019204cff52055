WITH steps AS (
    SELECT *, lag(datetime) OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS previous
    FROM (SELECT DISTINCT symbol, exchange, datetime FROM tick_feed)
    WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
), numbered AS (
    SELECT *, count(*) FILTER (datetime > previous + INTERVAL 300 SECOND) OVER (
        PARTITION BY symbol, exchange ORDER BY datetime
    ) AS spell
    FROM steps
)
SELECT symbol, exchange, min(datetime) AS spell_start, max(datetime) AS spell_end,
    count(*) AS tick_count
FROM numbered
GROUP BY symbol, exchange, spell
