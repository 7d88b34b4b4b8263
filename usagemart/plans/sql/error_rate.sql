SELECT date_key, count(*) AS messages, count(*) FILTER (WHERE is_error) AS errors,
       100.0 * count(*) FILTER (WHERE is_error) / count(*) AS error_rate_pct
FROM fact GROUP BY date_key
