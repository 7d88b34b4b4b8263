SELECT date_key, daily_cost,
       CAST(sum(daily_cost) OVER (ORDER BY date_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,11)) AS cumulative_cost
FROM (SELECT date_key, CAST(sum(coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0)) AS DECIMAL(38,11)) AS daily_cost
      FROM fact GROUP BY date_key)
