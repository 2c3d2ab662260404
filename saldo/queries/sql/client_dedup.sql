SELECT * EXCLUDE (rows_seen) FROM $stream_client_dedup
