SELECT date_key, count(DISTINCT user_sk) AS active_users FROM fact GROUP BY date_key
