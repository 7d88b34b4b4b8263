SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, user_id) AS INTEGER) AS rank, user_id, total_cost
FROM (SELECT du.user_id, CAST(sum(coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0)) AS DECIMAL(38,11)) AS total_cost
      FROM fact f JOIN dim_users du ON du.user_sk = f.user_sk GROUP BY du.user_id)
ORDER BY total_cost DESC, user_id LIMIT 100
