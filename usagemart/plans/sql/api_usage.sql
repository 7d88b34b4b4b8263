SELECT date_key, count(*) AS messages, count(DISTINCT conversation_id) AS conversations,
       CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens, CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens,
       count(*) FILTER (WHERE is_attached_file) AS attached_files,
       count(*) FILTER (WHERE is_ai_generated_file) AS generated_files
FROM fact GROUP BY date_key
