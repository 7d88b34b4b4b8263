SELECT time_bucket(INTERVAL 5 MINUTE, created_at, TIMESTAMP '1970-01-01') AS bucket_start,
       count(DISTINCT conversation_id) AS sessions, count(*) AS messages FROM counting_msgs GROUP BY 1
