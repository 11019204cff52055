SELECT 'created' AS stage, unnest(['bars', 'ticks']) AS table_name,
    0::BIGINT AS stored_rows, 0::BIGINT AS live_rows, 0::BIGINT AS periods
UNION ALL
SELECT 'reopened', 'bars', count(*), count(*) FILTER (NOT deleted),
    count(DISTINCT date_trunc('month', datetime))
FROM stored_bars
UNION ALL
SELECT 'reopened', 'ticks', count(*), count(*) FILTER (NOT deleted), count(DISTINCT datetime::DATE)
FROM stored_ticks
