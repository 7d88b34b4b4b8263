SELECT time_bucket(INTERVAL 5 MINUTE, created_at, TIMESTAMP '1970-01-01') AS bucket_start, count(*) AS messages,
       count(*) FILTER (WHERE is_error) AS errors, 100.0 * count(*) FILTER (WHERE is_error) / count(*) AS error_rate_pct
FROM counting_msgs GROUP BY 1
