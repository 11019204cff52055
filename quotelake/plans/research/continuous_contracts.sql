WITH closes AS (
    SELECT symbol[:-5] AS product, exchange, symbol, close_price, open_interest,
        timezone('Asia/Shanghai', timezone('UTC', datetime))::DATE AS trading_day
    FROM stored_bars
    WHERE NOT deleted AND bar_interval = 'd' AND regexp_full_match(symbol, '[A-Za-z]+[0-9]{4}')
        AND isfinite(close_price) AND close_price > 0
        AND isfinite(open_interest) AND open_interest > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, trading_day ORDER BY datetime DESC) = 1
), leaders AS (
    SELECT *
    FROM closes
    QUALIFY row_number() OVER (
        PARTITION BY product, exchange, trading_day ORDER BY open_interest DESC, symbol
    ) = 1
), followed AS (
    SELECT *, lag(symbol) OVER (PARTITION BY product, exchange ORDER BY trading_day) AS previous
    FROM leaders
), ratios AS (
    SELECT f.*, coalesce(f.symbol <> previous, false) AS rolled,
        coalesce(f.close_price / c.close_price, 1) AS ratio
    FROM followed f LEFT JOIN closes c
        ON c.symbol = previous AND c.exchange = f.exchange AND c.trading_day = f.trading_day
)
SELECT product, exchange, trading_day, symbol, close_price, rolled,
    close_price * coalesce(product(ratio) OVER (
        PARTITION BY product, exchange ORDER BY trading_day
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS adjusted_close
FROM ratios
