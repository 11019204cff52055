SELECT request_id, count(*) FILTER (NOT deleted) AS row_count
FROM load_requests LEFT JOIN stored_bars USING (symbol, exchange, bar_interval)
WHERE kind = 'bar'
GROUP BY request_id
