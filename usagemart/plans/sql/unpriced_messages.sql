SELECT m.model_id,
       CASE WHEN m.model_id IS NULL THEN 'no_model_id'
            WHEN v.first_start IS NULL THEN 'unknown_model'
            WHEN f.message_created_at < CAST(v.first_start AS TIMESTAMP) THEN 'before_history'
            ELSE 'gap' END AS reason,
       count(*) AS messages
FROM fact f JOIN s_messages m ON m.id = f.id
LEFT JOIN (SELECT model_id, min(effective_start_date) AS first_start FROM dim_models GROUP BY model_id) v ON v.model_id = m.model_id
WHERE f.model_sk IS NULL GROUP BY 1, 2
