SELECT symbol, exchange, datetime, last_price,
    row_number() OVER (ORDER BY datetime, symbol, exchange) AS position
FROM stored_ticks
WHERE NOT deleted
