WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY model_sk DESC) AS rn
                 FROM dim_models WHERE is_current = 1) WHERE rn = 1)
SELECT month, model_id, historical_cost, current_cost, CAST(current_cost - historical_cost AS DECIMAL(38,11)) AS difference
FROM (SELECT strftime(f.message_created_at, '%Y-%m') AS month, f.model_id,
             CAST(sum(coalesce(f.prompt_token_prices, 0) + coalesce(f.completion_token_prices, 0)) AS DECIMAL(38,11)) AS historical_cost,
             CAST(sum(coalesce(CAST(f.prompt_tokens AS DECIMAL(10,0)) * c.prompt_price_per_1k * 0.001, 0)
                    + coalesce(CAST(f.completion_tokens AS DECIMAL(10,0)) * c.completion_price_per_1k * 0.001, 0)) AS DECIMAL(38,11)) AS current_cost
      FROM fact f LEFT JOIN cur c ON c.model_id = f.model_id
      WHERE f.model_id IS NOT NULL GROUP BY 1, 2)
