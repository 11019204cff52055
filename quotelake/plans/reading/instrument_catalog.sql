WITH live AS (
    SELECT symbol, exchange, datetime, bar_interval FROM stored_bars WHERE NOT deleted
    UNION ALL BY NAME
    SELECT symbol, exchange, datetime, name FROM stored_ticks WHERE NOT deleted
)
SELECT symbol, exchange,
    arg_max(name, datetime) FILTER (name <> '') AS name,
    string_agg(DISTINCT bar_interval, ',' ORDER BY bar_interval) AS bar_intervals,
    count(bar_interval) AS bar_rows,
    count(*) - count(bar_interval) AS tick_rows,
    min(datetime) AS start_datetime,
    max(datetime) AS end_datetime
FROM live
GROUP BY symbol, exchange
