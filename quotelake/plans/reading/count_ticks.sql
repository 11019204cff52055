SELECT request_id, count(*) FILTER (NOT deleted) AS row_count
FROM load_requests LEFT JOIN stored_ticks USING (symbol, exchange)
WHERE kind = 'tick'
GROUP BY request_id
