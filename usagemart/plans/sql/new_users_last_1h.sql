SELECT count(*) AS total_users FROM user_ev WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 HOUR
