WITH copies AS (SELECT DISTINCT copied_at FROM model_snapshots),
sent AS (
  SELECT c.*, k.copied_at, coalesce(prompt_tokens, 0)::BIGINT AS p, coalesce(completion_tokens, 0)::BIGINT AS c
  FROM consistent c ASOF JOIN copies k ON c.created_at >= k.copied_at
), pairs AS (
  SELECT strftime(s.created_at, '%Y-%m') AS month, s.model_id, b.id AS alternative_id, coalesce(s.p + s.c > b.ctx, false) AS long,
         CAST((s.p * a.pp + s.c * a.cp) AS DECIMAL(28,6)) * 0.001 AS cost, CAST((s.p * b.pp + s.c * b.cp) AS DECIMAL(28,6)) * 0.001 AS other
  FROM sent s JOIN staged_copies a ON a.copied_at = s.copied_at AND a.id = s.model_id
  JOIN staged_copies b ON b.copied_at = s.copied_at AND b.id <> s.model_id
  WHERE a.pp IS NOT NULL AND a.cp IS NOT NULL AND b.pp IS NOT NULL AND b.cp IS NOT NULL
)
SELECT month, model_id, alternative_id, count(*) FILTER (NOT long) AS messages, count(*) FILTER (long) AS too_long,
       coalesce(sum(cost) FILTER (NOT long), 0) AS cost, coalesce(sum(other) FILTER (NOT long), 0) AS alternative_cost,
       coalesce(sum(cost - other) FILTER (NOT long), 0) AS saving
FROM pairs GROUP BY ALL
