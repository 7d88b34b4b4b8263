SELECT month, provider, cost, CASE WHEN sum(cost) OVER (PARTITION BY month) = 0 THEN NULL
       ELSE CAST(cost AS DOUBLE) / CAST(sum(cost) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM (SELECT strftime(f.message_created_at, '%Y-%m') AS month, d.provider,
             CAST(sum(coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0)) AS DECIMAL(38,11)) AS cost
      FROM fact f JOIN dim_models d ON d.model_sk = f.model_sk GROUP BY 1, 2)
