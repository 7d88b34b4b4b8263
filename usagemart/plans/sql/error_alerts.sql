SELECT time_bucket(INTERVAL 10 MINUTE, created_at, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, created_at, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end, count(*) AS errors
FROM counting_msgs WHERE is_error GROUP BY 1 HAVING count(*) > 100
