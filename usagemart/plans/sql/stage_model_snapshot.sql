SELECT id, provider, pp AS prompt_price_per_1k, cp AS completion_price_per_1k,
       ctx AS max_context_window, updated_at
FROM staged_copies WHERE copied_at = (SELECT max(copied_at) FROM model_snapshots)
