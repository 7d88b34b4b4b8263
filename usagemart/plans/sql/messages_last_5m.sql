SELECT count(*) AS total_messages FROM msg_ev WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 5 MINUTE
