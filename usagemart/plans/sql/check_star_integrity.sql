WITH dd AS (SELECT strftime(d, '%Y%m%d') AS date_key
  FROM (SELECT unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE), INTERVAL 1 DAY)) AS d FROM messages))
SELECT * FROM (VALUES
 ('fact_duplicate_id', (SELECT count(*) FROM (SELECT id FROM fact GROUP BY id HAVING count(*) > 1))),
 ('fact_null_user_sk', (SELECT count(*) FROM fact WHERE user_sk IS NULL)),
 ('fact_null_model_sk', (SELECT count(*) FROM fact WHERE model_sk IS NULL)),
 ('fact_orphan_date_key', (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dd WHERE dd.date_key = f.date_key))),
 ('models_inverted_interval', (SELECT count(*) FROM dim_models WHERE effective_end_date < effective_start_date)),
 ('models_overlapping_pair', (SELECT count(*) FROM dim_models a JOIN dim_models b ON a.model_id = b.model_id AND a.model_sk < b.model_sk
      AND a.effective_start_date <= b.effective_end_date AND b.effective_start_date <= a.effective_end_date
      AND a.effective_start_date <= a.effective_end_date AND b.effective_start_date <= b.effective_end_date)),
 ('models_multiple_current', (SELECT count(*) FROM (SELECT model_id FROM dim_models WHERE is_current = 1 GROUP BY model_id HAVING count(*) > 1))),
 ('users_duplicate_id', (SELECT count(*) FROM (SELECT user_id FROM dim_users GROUP BY user_id HAVING count(*) > 1)))
) AS t(check_name, violations)
