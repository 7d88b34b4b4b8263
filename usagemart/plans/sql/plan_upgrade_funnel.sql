WITH h AS (
  SELECT s.*, p.plan_type, row_number() OVER (PARTITION BY s.user_id ORDER BY s.start_time, s.id) AS version
  FROM s_subs s LEFT JOIN plans p ON p.id = s.plan_id),
lv AS (SELECT *, CASE plan_type WHEN 'Free' THEN 1 WHEN 'Basic' THEN 2 WHEN 'Ultra' THEN 3 END AS lvl FROM h)
SELECT strftime(b.start_time, '%Y-%m') AS month, a.plan_type AS from_plan_type, b.plan_type AS to_plan_type,
       CASE WHEN a.lvl IS NULL OR b.lvl IS NULL THEN NULL WHEN b.lvl > a.lvl THEN 'upgrade'
            WHEN b.lvl < a.lvl THEN 'downgrade' ELSE 'same' END AS move,
       count(DISTINCT b.user_id) AS users, count(*) AS moves
FROM lv a JOIN lv b ON a.user_id = b.user_id AND b.version = a.version + 1
GROUP BY 1, 2, 3, 4
