SELECT du.user_id, t.month, t.tokens, du.monthly_token_limit, t.tokens > du.monthly_token_limit AS over_limit
FROM (SELECT user_sk, strftime(message_created_at, '%Y-%m') AS month,
             CAST(sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) AS BIGINT) AS tokens
      FROM (SELECT DISTINCT user_sk, id, message_created_at, prompt_tokens, completion_tokens FROM fact WHERE user_sk IS NOT NULL)
      GROUP BY 1, 2) t
JOIN dim_users du ON du.user_sk = t.user_sk
