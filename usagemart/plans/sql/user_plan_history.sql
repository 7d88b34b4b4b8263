SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, id AS subscription_id, plan_id,
       start_time AS valid_from, lead(start_time) OVER w AS valid_to, end_time, active_status
FROM s_subs WINDOW w AS (PARTITION BY user_id ORDER BY start_time, id)
