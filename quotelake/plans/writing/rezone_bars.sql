WITH converted AS (
    -- DuckDB takes the later instant of a repeated time, so the hour before is tried as well.
    SELECT * EXCLUDE (datetime), datetime AS wall_time,
        timezone('UTC', timezone('America/New_York', datetime)) AS later,
        later - INTERVAL 1 HOUR AS earlier
    FROM stored_bars
    WHERE NOT deleted
), moved AS (
    SELECT *,
        if(timezone('America/New_York', timezone('UTC', earlier)) = wall_time, earlier, later) AS datetime
    FROM converted
)
SELECT symbol, exchange, bar_interval, datetime, wall_time,
    volume, turnover, open_interest, open_price, high_price, low_price, close_price,
    date_trunc('month', datetime)::DATE AS period
FROM moved
QUALIFY wall_time = max(wall_time) OVER (PARTITION BY symbol, exchange, bar_interval, datetime)
