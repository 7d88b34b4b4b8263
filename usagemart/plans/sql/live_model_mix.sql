SELECT date_trunc('hour', created_at) AS hour_start, model_id, count(*) AS messages,
       count(*) FILTER (WHERE is_error) AS errors FROM counting_msgs GROUP BY 1, 2
