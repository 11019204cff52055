SELECT date_trunc('month', datetime)::DATE AS period, count(*) AS row_count,
    min(datetime) AS start_datetime, max(datetime) AS end_datetime
FROM stored_bars
GROUP BY period
