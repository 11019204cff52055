WITH download AS (
    SELECT DISTINCT symbol, exchange, bar_interval, datetime, true AS is_live
    FROM bar_feed
    WHERE gateway_name IN ('HIST1', 'HIST2')
        AND NOT (symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL)
), flagged AS (
    SELECT symbol, exchange, bar_interval, datetime, true AS was_live
    FROM stored_bars SEMI JOIN download USING (symbol, exchange, bar_interval)
    WHERE NOT deleted
)
SELECT symbol, exchange, bar_interval,
    count(was_live) AS deleted_count,
    count(*) FILTER (was_live AND is_live) AS revived,
    count(*) FILTER (is_live IS NULL) AS still_hidden,
    count(is_live) AS row_count,
    min(datetime) FILTER (is_live) AS start_datetime,
    max(datetime) FILTER (is_live) AS end_datetime
FROM download FULL JOIN flagged USING (symbol, exchange, bar_interval, datetime)
GROUP BY ALL
