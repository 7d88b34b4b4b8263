SELECT strftime(f.message_created_at, '%Y-%m') AS month, du.plan_type, count(*) AS messages,
       count(DISTINCT f.user_sk) AS users,
       CAST(sum(coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0)) AS DECIMAL(38,11)) AS total_cost
FROM fact f LEFT JOIN dim_users du ON du.user_sk = f.user_sk GROUP BY 1, 2
