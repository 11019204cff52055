SELECT symbol, exchange, datetime,
    timezone('America/New_York', timezone('UTC', datetime)) AS db_datetime,
    date_sub('minute', datetime, db_datetime)::INT AS utc_offset_minutes,
    timezone('America/New_York', timezone('UTC', local_time)) AS db_local_time,
    last_price
FROM stored_ticks
WHERE NOT deleted
