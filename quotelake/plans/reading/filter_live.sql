SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime FROM stored_bars WHERE NOT deleted
UNION ALL
SELECT 'tick', symbol, exchange, '', datetime FROM stored_ticks WHERE NOT deleted
