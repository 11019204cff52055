SELECT symbol, exchange, datetime, local_time,
    timezone('Asia/Shanghai', timezone('UTC', local_time)) AS db_local_time
FROM stored_ticks
WHERE NOT deleted
