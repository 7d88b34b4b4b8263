WITH changes AS (
  SELECT 0 AS feed, lsn, op, id, prompt_tokens, completion_tokens, is_error, is_attached_file, is_ai_generated_file, created_at
  FROM landed_messages
  UNION ALL
  SELECT 1, lsn, op, row_id, CAST(payload->>'prompt_tokens' AS INTEGER), CAST(payload->>'completion_tokens' AS INTEGER),
         CAST(payload->>'is_error' AS BOOLEAN), CAST(payload->>'is_attached_file' AS BOOLEAN),
         CAST(payload->>'is_ai_generated_file' AS BOOLEAN), CAST(payload->>'created_at' AS TIMESTAMP)
  FROM cdc_log WHERE source_table = 'messages'
), live AS (
  SELECT * REPLACE (regexp_replace(id, '\s+$', '') AS id) FROM changes
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(id, '\s+$', '') ORDER BY feed DESC, lsn DESC) = 1
), sides AS (
  SELECT coalesce(s.created_at, l.created_at)::DATE AS day, l.id AS l_id, s.id AS s_id, c.id AS c_id, l.is_error AS l_error, c.is_error AS c_error,
         coalesce(l.prompt_tokens, 0) + coalesce(l.completion_tokens, 0) AS l_tokens,
         coalesce(c.prompt_tokens, 0) + coalesce(c.completion_tokens, 0) AS c_tokens,
         l.prompt_tokens IS NOT DISTINCT FROM c.prompt_tokens AND l.completion_tokens IS NOT DISTINCT FROM c.completion_tokens
         AND l.is_error IS NOT DISTINCT FROM c.is_error AND l.is_attached_file IS NOT DISTINCT FROM c.is_attached_file
         AND l.is_ai_generated_file IS NOT DISTINCT FROM c.is_ai_generated_file AS equal
  FROM (SELECT * FROM live WHERE op <> 'd') l FULL JOIN s_messages s ON s.id = l.id LEFT JOIN consistent c ON c.id = s.id
)
SELECT day, CASE WHEN l_id IS NULL THEN 'only_batch' WHEN s_id IS NULL THEN 'only_live' WHEN c_id IS NULL THEN 'rejected'
                 WHEN equal THEN 'same' ELSE 'differs' END AS outcome,
       count(*) AS messages, count(*) FILTER (l_error) AS live_errors, count(*) FILTER (c_error) AS batch_errors,
       CAST(sum(l_tokens) AS BIGINT) AS live_tokens, CAST(sum(c_tokens) AS BIGINT) AS batch_tokens
FROM sides WHERE l_id IS NOT NULL OR c_id IS NOT NULL GROUP BY 1, 2
