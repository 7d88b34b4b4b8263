SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE is_error) AS errors
FROM s_messages GROUP BY 1, 2
