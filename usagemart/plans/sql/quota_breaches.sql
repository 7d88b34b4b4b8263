WITH owned AS (
  SELECT c.user_id, strftime(m.created_at, '%Y-%m') AS month, m.id, m.created_at,
         coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0) AS tokens,
         (SELECT arg_max(coalesce(p.monthly_token_limit, 9e18), (s.start_time, s.id)) FROM s_subs s LEFT JOIN plans p ON p.id = s.plan_id
          WHERE s.user_id = c.user_id AND s.start_time <= m.created_at) AS allowed
  FROM consistent m JOIN s_convos c ON c.id = m.conversation_id AND c.created_at <= m.created_at WHERE c.user_id IS NOT NULL
), summed AS (
  SELECT *, sum(tokens) OVER (PARTITION BY user_id, month ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS used,
         sum(tokens) OVER (PARTITION BY user_id, month) AS total FROM owned
)
SELECT user_id, month, id AS message_id, created_at AS breached_at, CAST(allowed AS INTEGER) AS monthly_token_limit,
       CAST(used AS BIGINT) AS tokens_used, CAST(total - used AS BIGINT) AS tokens_after
FROM summed WHERE used > allowed
QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY created_at, id) = 1
