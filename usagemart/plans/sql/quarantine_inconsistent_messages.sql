SELECT id,
       CASE WHEN completion_tokens IS NULL THEN 'null_completion'
            WHEN is_error AND completion_tokens <> 0 THEN 'error_with_completion'
            ELSE 'success_without_completion' END AS reason,
       is_error, prompt_tokens, completion_tokens, created_at
FROM s_messages
WHERE completion_tokens IS NULL OR (is_error AND completion_tokens <> 0) OR (NOT is_error AND completion_tokens <= 0)
