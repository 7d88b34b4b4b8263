SELECT count(*) AS total_vip_users FROM sub_ev WHERE plan_id IN ('plan_basic', 'plan_ultra') AND start_time >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 HOUR
