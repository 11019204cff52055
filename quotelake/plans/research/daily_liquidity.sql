WITH quotes AS (
    SELECT symbol, exchange, datetime::DATE AS utc_day,
        epoch_us(lead(datetime, 1, datetime) OVER same_day) - epoch_us(datetime) AS lasted,
        20000 * (ask_price_1 - bid_price_1) / (ask_price_1 + bid_price_1) AS spread,
        [bid_volume_1, bid_volume_2, bid_volume_3, bid_volume_4, bid_volume_5] AS bids,
        [ask_volume_1, ask_volume_2, ask_volume_3, ask_volume_4, ask_volume_5] AS asks
    FROM stored_ticks
    WHERE NOT deleted AND isfinite(ask_price_1) AND 0 < bid_price_1 AND bid_price_1 <= ask_price_1
    WINDOW same_day AS (PARTITION BY symbol, exchange, datetime::DATE ORDER BY datetime)
), weighted AS (
    SELECT *, least(lasted, 60000000) AS weight,
        list_sum([if(isfinite(size) AND size > 0, size, 0) FOR size IN bids]) AS bid_size,
        list_sum([if(isfinite(size) AND size > 0, size, 0) FOR size IN asks]) AS ask_size
    FROM quotes
)
SELECT symbol, exchange, utc_day, count(*) AS quote_count, sum(weight)::BIGINT AS covered_micros,
    sum(spread * weight) / nullif(sum(weight), 0) AS spread_bps,
    sum(bid_size * weight) / nullif(sum(weight), 0) AS bid_depth,
    sum(ask_size * weight) / nullif(sum(weight), 0) AS ask_depth
FROM weighted
GROUP BY symbol, exchange, utc_day
