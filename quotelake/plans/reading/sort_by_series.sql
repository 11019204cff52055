WITH series AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval FROM stored_bars
    UNION
    SELECT 'tick', symbol, exchange, '' FROM stored_ticks
)
SELECT *, row_number() OVER (ORDER BY kind, symbol, exchange, bar_interval) AS position FROM series
