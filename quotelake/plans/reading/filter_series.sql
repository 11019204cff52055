SELECT *
FROM stored_bars
    SEMI JOIN (FROM load_requests WHERE kind = 'bar') USING (symbol, exchange, bar_interval)
