SELECT date_trunc('minute', created_at) AS bucket_start, count(*) AS messages, count(*) / 60.0 AS per_second FROM counting_msgs GROUP BY 1
