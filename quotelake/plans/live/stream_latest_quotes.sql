SELECT symbol, exchange, datetime, seq, last_price, volume, open_interest,
    bid_price_1, ask_price_1, bid_volume_1, ask_volume_1, local_time
FROM tick_feed
WHERE NOT (symbol IS NULL OR exchange IS NULL OR datetime IS NULL)
QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime DESC, seq DESC) = 1
