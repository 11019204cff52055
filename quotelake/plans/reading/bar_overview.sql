SELECT symbol, exchange, bar_interval, count(*) AS row_count,
    min(datetime) AS start_datetime, max(datetime) AS end_datetime,
    timezone('Asia/Shanghai', timezone('UTC', min(datetime))) AS db_start,
    timezone('Asia/Shanghai', timezone('UTC', max(datetime))) AS db_end,
    row_number() OVER (ORDER BY symbol, exchange, bar_interval) AS position
FROM stored_bars
WHERE NOT deleted
GROUP BY symbol, exchange, bar_interval
