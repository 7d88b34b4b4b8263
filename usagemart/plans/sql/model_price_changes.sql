WITH copies AS (SELECT DISTINCT copied_at FROM model_snapshots),
chain AS (SELECT copied_at, lag(copied_at) OVER (ORDER BY copied_at) AS prev FROM copies),
n AS (SELECT s.* FROM staged_copies s JOIN chain c ON c.copied_at = s.copied_at WHERE c.prev IS NOT NULL),
o AS (SELECT s.*, c.copied_at AS at FROM staged_copies s JOIN chain c ON c.prev = s.copied_at),
j AS (
  SELECT coalesce(n.copied_at, o.at) AS copied_at, coalesce(n.id, o.id) AS model_id,
         CASE WHEN o.id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'removed'
              WHEN o.pp IS DISTINCT FROM n.pp OR o.cp IS DISTINCT FROM n.cp THEN 'repriced'
              WHEN o.provider IS DISTINCT FROM n.provider OR o.ctx IS DISTINCT FROM n.ctx THEN 'edited' END AS change,
         o.pp AS old_prompt_price_per_1k, n.pp AS new_prompt_price_per_1k,
         o.cp AS old_completion_price_per_1k, n.cp AS new_completion_price_per_1k
  FROM n FULL JOIN o ON n.copied_at = o.at AND n.id = o.id)
SELECT * FROM j WHERE change IS NOT NULL
