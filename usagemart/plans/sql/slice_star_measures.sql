SELECT concat_ws('+', CASE WHEN grouping(u.active_status) = 0 THEN 'active_status' END,
                 CASE WHEN grouping(m.provider) = 0 THEN 'provider' END,
                 CASE WHEN grouping(dayname(f.message_created_at)) = 0 THEN 'day_name' END) AS sliced_by,
       u.active_status, m.provider, dayname(f.message_created_at) AS day_name, count(*) AS messages,
       count(*) FILTER (f.is_error) AS errors, 100.0 * count(*) FILTER (f.is_error) / count(*) AS error_rate_pct,
       count(DISTINCT f.user_sk) AS active_users,
       CAST(sum(coalesce(prompt_token_prices, 0) + coalesce(completion_token_prices, 0)) AS DECIMAL(38,11)) AS total_cost
FROM fact f LEFT JOIN dim_users u ON u.user_sk = f.user_sk LEFT JOIN dim_models m ON m.model_sk = f.model_sk
GROUP BY CUBE (u.active_status, m.provider, dayname(f.message_created_at))
