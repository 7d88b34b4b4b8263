SELECT count(*) AS total_users, created_at FROM user_ev WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 DAY GROUP BY created_at
