SELECT count(*) AS total_error_messages FROM msg_ev WHERE is_error AND created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 5 MINUTE
