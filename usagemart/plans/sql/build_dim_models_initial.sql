SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS model_sk, id AS model_id, provider,
       pp AS prompt_price_per_1k, cp AS completion_price_per_1k, ctx AS max_context_window,
       CAST(updated_at AS DATE) AS effective_start_date, DATE '9999-12-31' AS effective_end_date, 1 AS is_current
FROM staged_copies WHERE copied_at = (SELECT min(copied_at) FROM model_snapshots)
