SELECT strftime(created_at, '%Y-%m') AS month, model_id, count(*) AS messages,
       count(*) FILTER (WHERE is_error) AS errors,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(created_at, '%Y-%m')) AS share
FROM s_messages GROUP BY 1, 2
