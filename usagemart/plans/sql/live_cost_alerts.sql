WITH created AS (
  SELECT commit_ts, created_at, model_id, prompt_tokens, completion_tokens FROM (SELECT DISTINCT * FROM landed_messages) WHERE op = 'c'
  UNION ALL SELECT commit_ts, created_at, model_id, prompt_tokens, completion_tokens FROM msg_ev
), hours AS (
  SELECT date_trunc('hour', e.created_at) AS hour_start,
         coalesce(sum(coalesce(CAST(prompt_tokens AS DECIMAL(10,0)) * prompt_price_per_1k * 0.001, 0)
                      + coalesce(CAST(completion_tokens AS DECIMAL(10,0)) * completion_price_per_1k * 0.001, 0)), 0) AS cost
  FROM created e LEFT JOIN dim_models d ON d.model_id = regexp_replace(e.model_id, '\s+$', '') AND d.is_current = 1
  WHERE e.commit_ts <= e.created_at + INTERVAL 6 HOUR GROUP BY 1
)
SELECT h.hour_start, h.cost, coalesce(b.cost, 0) AS previous_cost
FROM hours h LEFT JOIN hours b ON b.hour_start = h.hour_start - INTERVAL 7 DAY
WHERE h.hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 7 DAY AND h.cost > 3 * coalesce(b.cost, 0)
