SELECT CAST(created_at AS DATE) AS day, model_id, count(*) AS conversations,
       count(*) FILTER (WHERE is_error) AS ended_in_error,
       count(*) FILTER (WHERE is_error) / count(*) AS abandonment_rate
FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, id DESC) AS rn FROM s_messages)
WHERE rn = 1 GROUP BY 1, 2
