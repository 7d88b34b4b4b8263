SELECT hour_start, CAST(coalesce(max(s), 0) AS BIGINT) AS signups, CAST(coalesce(max(p), 0) AS BIGINT) AS paid_starts FROM (
  SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS s, NULL AS p FROM user_ev
  WHERE commit_ts <= created_at + INTERVAL 6 HOUR GROUP BY 1
  UNION ALL
  SELECT date_trunc('hour', start_time), NULL, count(*) FROM sub_ev
  WHERE plan_id IN ('plan_basic', 'plan_ultra') AND commit_ts <= start_time + INTERVAL 6 HOUR GROUP BY 1
) GROUP BY hour_start
