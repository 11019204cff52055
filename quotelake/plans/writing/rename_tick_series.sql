WITH RECURSIVE links AS (
    SELECT exchange, old_symbol, arg_max(new_symbol, rename_id) AS new_symbol
    FROM symbol_renames
    WHERE exchange IS NOT NULL AND old_symbol <> new_symbol
    GROUP BY exchange, old_symbol
), walks AS (
    SELECT exchange, old_symbol AS symbol, new_symbol AS reached, [old_symbol] AS passed FROM links
    UNION ALL
    SELECT w.exchange, w.symbol, l.new_symbol, list_append(w.passed, w.reached)
    FROM walks w JOIN links l ON l.exchange = w.exchange AND l.old_symbol = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
), ends AS (
    SELECT * FROM walks w ANTI JOIN links l ON l.exchange = w.exchange AND l.old_symbol = w.reached
), moved AS (
    SELECT coalesce(reached, symbol) AS symbol, exchange, datetime,
        t.symbol AS source_symbol, coalesce(len(passed), 0)::INT AS hops,
        name, volume, turnover, open_interest, last_price, last_volume, limit_up, limit_down,
        open_price, high_price, low_price, pre_close, COLUMNS('^(bid|ask)_'), local_time
    FROM stored_ticks t LEFT JOIN ends USING (symbol, exchange)
    WHERE NOT deleted
)
SELECT *
FROM moved
QUALIFY row_number() OVER (
    PARTITION BY symbol, exchange, datetime ORDER BY hops, source_symbol
) = 1
