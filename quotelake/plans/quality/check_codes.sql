WITH checked AS (
    SELECT 'stored_bars' AS source, symbol, exchange, bar_interval FROM stored_bars WHERE NOT deleted
    UNION ALL BY NAME
    SELECT 'stored_ticks' AS source, symbol, exchange FROM stored_ticks WHERE NOT deleted
    UNION ALL BY NAME
    SELECT DISTINCT 'bar_feed' AS source, seq, symbol, exchange, bar_interval FROM bar_feed
    UNION ALL BY NAME
    SELECT DISTINCT 'tick_feed' AS source, seq, symbol, exchange FROM tick_feed
), unlisted AS (
    SELECT source, 'exchange' AS field, exchange AS code, symbol
    FROM checked ANTI JOIN exchange_codes USING (exchange)
    UNION ALL
    SELECT source, 'bar_interval', bar_interval, symbol
    FROM checked ANTI JOIN interval_codes USING (bar_interval)
)
SELECT source, field, code, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM unlisted
WHERE code IS NOT NULL
GROUP BY source, field, code
