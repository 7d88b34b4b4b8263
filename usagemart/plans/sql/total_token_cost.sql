SELECT model_id,
       CAST(coalesce(sum(prompt_token_prices), 0) AS DECIMAL(38,11)) AS prompt_cost,
       CAST(coalesce(sum(completion_token_prices), 0) AS DECIMAL(38,11)) AS completion_cost,
       CAST(coalesce(sum(prompt_token_prices), 0) + coalesce(sum(completion_token_prices), 0) AS DECIMAL(38,11)) AS total_cost,
       count(*) AS messages, count(*) FILTER (WHERE model_sk IS NULL) AS unpriced
FROM fact GROUP BY model_id
