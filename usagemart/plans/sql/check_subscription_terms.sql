WITH b AS (
  SELECT user_id, plan_type, start_time, end_time, active_status,
         CASE plan_type WHEN 'Basic' THEN start_time + INTERVAL 3 MONTH WHEN 'Ultra' THEN start_time + INTERVAL 12 MONTH
                        WHEN 'Free' THEN start_time + INTERVAL 18 MONTH END AS expected_end_time
  FROM dim_users)
SELECT user_id, 'term' AS issue, plan_type, start_time, end_time, expected_end_time FROM b
WHERE plan_type IN ('Basic', 'Ultra', 'Free') AND end_time IS DISTINCT FROM expected_end_time
UNION ALL
SELECT user_id, 'active_past_end', plan_type, start_time, end_time, expected_end_time FROM b
WHERE active_status = 'Active' AND end_time <= TIMESTAMP '2026-01-01 00:00:00'
