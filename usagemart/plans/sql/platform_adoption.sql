SELECT d.date_key, count(f.user_sk) AS new_users,
       CAST(sum(count(f.user_sk)) OVER (ORDER BY d.date_key) AS BIGINT) AS cumulative_users
FROM (SELECT DISTINCT date_key FROM fact WHERE user_sk IS NOT NULL) d
LEFT JOIN (SELECT user_sk, min(date_key) AS date_key FROM fact WHERE user_sk IS NOT NULL GROUP BY user_sk) f
  ON f.date_key = d.date_key
GROUP BY d.date_key
