WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY request_id) AS turn
    FROM delete_requests
    WHERE kind = 'tick'
)
SELECT request_id,
    count(*) FILTER (NOT deleted AND turn = 1) AS deleted_count,
    count(deleted) AS flagged_rows,
    count(datetime) AS stored_rows
FROM requests LEFT JOIN stored_ticks USING (symbol, exchange)
GROUP BY request_id
