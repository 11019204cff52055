WITH saved AS (
    SELECT *
    FROM bar_feed
    WHERE batch_id NOT IN (
        SELECT batch_id FROM bar_feed
        WHERE symbol IS NULL OR exchange IS NULL OR bar_interval IS NULL OR datetime IS NULL
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY seq DESC) = 1
), compared AS (
    SELECT symbol, exchange, bar_interval, datetime, seq, deleted,
        CASE WHEN o.datetime IS NOT NULL THEN
            (n.volume IS DISTINCT FROM o.volume)::INT
            + (n.turnover IS DISTINCT FROM o.turnover)::INT
            + (n.open_interest IS DISTINCT FROM o.open_interest)::INT
            + (n.open_price IS DISTINCT FROM o.open_price)::INT
            + (n.high_price IS DISTINCT FROM o.high_price)::INT
            + (n.low_price IS DISTINCT FROM o.low_price)::INT
            + (n.close_price IS DISTINCT FROM o.close_price)::INT
        END AS changed_measures,
        o.close_price AS old_close, n.close_price AS new_close
    FROM saved n LEFT JOIN stored_bars o USING (symbol, exchange, bar_interval, datetime)
)
SELECT symbol, exchange, bar_interval, datetime, seq,
    CASE
        WHEN changed_measures IS NULL THEN 'insert'
        WHEN deleted IS NOT FALSE THEN 'revive'
        WHEN changed_measures > 0 THEN 'update'
        ELSE 'unchanged'
    END AS change_type,
    changed_measures, old_close, new_close
FROM compared
