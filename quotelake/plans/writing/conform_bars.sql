SELECT * EXCLUDE (seq, batch_id, gateway_name), false AS deleted FROM bar_feed
