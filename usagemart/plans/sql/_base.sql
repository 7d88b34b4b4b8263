-- Shared definitions: the staged tables, the three dimensions and the fact,
-- written directly from their definitions (not from the Spark plans).
s_messages AS (
  SELECT DISTINCT
    regexp_replace(id, '\s+$', '') AS id,
    regexp_replace(conversation_id, '\s+$', '') AS conversation_id,
    regexp_replace(model_id, '\s+$', '') AS model_id,
    prompt_tokens, completion_tokens,
    coalesce(regexp_matches(error_text, '\S'), false) AS is_error,
    coalesce(regexp_matches(attached_file, '\S'), false) AS is_attached_file,
    coalesce(regexp_matches(generated_file, '\S'), false) AS is_ai_generated_file,
    created_at
  FROM messages
),
s_convos AS (
  SELECT regexp_replace(id, '\s+$', '') AS id, regexp_replace(user_id, '\s+$', '') AS user_id, created_at
  FROM convos
),
s_reviews AS (
  SELECT regexp_replace(id, '\s+$', '') AS id, regexp_replace(message_id, '\s+$', '') AS message_id,
         rating, category, created_at
  FROM message_reviews
),
s_app_reviews AS (
  SELECT regexp_replace(id, '\s+$', '') AS id, regexp_replace(user_id, '\s+$', '') AS user_id, rating, created_at
  FROM app_reviews
),
s_subs AS (
  SELECT regexp_replace(id, '\s+$', '') AS id, regexp_replace(user_id, '\s+$', '') AS user_id,
         regexp_replace(plan_id, '\s+$', '') AS plan_id, start_time, end_time, active_status
  FROM user_subscriptions
),
s_users AS (
  SELECT regexp_replace(id, '\s+$', '') AS id, grade, signup_source, created_at, updated_at FROM users
),
latest_sub AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, id DESC) AS rn FROM s_subs
  ) WHERE rn = 1
),
latest_app AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rn FROM s_app_reviews
  ) WHERE rn = 1
),
dim_users AS (
  SELECT CAST(row_number() OVER (ORDER BY s.user_id) AS BIGINT) AS user_sk, s.user_id, s.plan_id,
         a.rating AS user_last_rating, p.plan_type, p.monthly_token_limit, s.start_time, s.end_time,
         s.active_status
  FROM latest_sub s
  LEFT JOIN latest_app a ON a.user_id = s.user_id
  LEFT JOIN plans p ON p.id = s.plan_id
),
staged_copies AS (
  SELECT * FROM (
    SELECT copied_at, regexp_replace(id, '\s+$', '') AS id, provider, prompt_price_per_1k AS pp,
           completion_price_per_1k AS cp, max_context_window AS ctx, updated_at,
           row_number() OVER (PARTITION BY copied_at, regexp_replace(id, '\s+$', '')
                              ORDER BY updated_at DESC, prompt_price_per_1k DESC NULLS LAST,
                                       provider DESC NULLS LAST, completion_price_per_1k DESC NULLS LAST,
                                       max_context_window DESC NULLS LAST) AS rn
    FROM model_snapshots
  ) WHERE rn = 1
),
copy_seq AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY copied_at) AS k FROM staged_copies
),
-- Walk each model's copies in order, carrying the prices of the open version.
fold AS (
  SELECT id, k, pp AS vp, cp AS vc, true AS opened FROM copy_seq WHERE k = 1
  UNION ALL
  SELECT s.id, s.k,
         CASE WHEN coalesce(f.vp <> s.pp, false) OR coalesce(f.vc <> s.cp, false) THEN s.pp ELSE f.vp END,
         CASE WHEN coalesce(f.vp <> s.pp, false) OR coalesce(f.vc <> s.cp, false) THEN s.cp ELSE f.vc END,
         coalesce(f.vp <> s.pp, false) OR coalesce(f.vc <> s.cp, false)
  FROM fold f JOIN copy_seq s ON s.id = f.id AND s.k = f.k + 1
),
opened AS (
  SELECT s.*, lead(s.updated_at) OVER (PARTITION BY s.id ORDER BY s.k) AS next_change
  FROM copy_seq s JOIN fold f ON f.id = s.id AND f.k = s.k
  WHERE f.opened
),
dim_models AS (
  SELECT CAST(row_number() OVER (ORDER BY copied_at, id) AS BIGINT) AS model_sk, id AS model_id, provider,
         pp AS prompt_price_per_1k, cp AS completion_price_per_1k, ctx AS max_context_window,
         CAST(updated_at AS DATE) AS effective_start_date,
         CASE WHEN next_change IS NULL THEN DATE '9999-12-31'
              ELSE CAST(next_change AS DATE) - INTERVAL 1 DAY END::DATE AS effective_end_date,
         CASE WHEN next_change IS NULL THEN 1 ELSE 0 END AS is_current
  FROM opened
),
consistent AS (
  SELECT * FROM s_messages
  WHERE (is_error AND completion_tokens = 0) OR (NOT is_error AND completion_tokens > 0)
),
review_pick AS (
  SELECT * FROM (
    SELECT m.id AS mid, r.rating, r.category,
           row_number() OVER (PARTITION BY m.id ORDER BY r.created_at DESC, r.id DESC) AS rn
    FROM consistent m JOIN s_reviews r ON r.message_id = m.id AND r.created_at >= m.created_at
  ) WHERE rn = 1
),
fact_base AS (
  SELECT m.*, du.user_sk, rp.rating AS last_rating, rp.category AS last_category
  FROM consistent m
  LEFT JOIN s_convos c ON c.id = m.conversation_id AND c.created_at <= m.created_at
  LEFT JOIN dim_users du ON du.user_id = c.user_id
  LEFT JOIN review_pick rp ON rp.mid = m.id
),
fact AS (
  SELECT f.user_sk, strftime(f.created_at, '%Y%m%d') AS date_key, d.model_sk, f.id, f.conversation_id,
         d.model_id, f.prompt_tokens, f.completion_tokens, f.is_error, f.is_attached_file,
         f.is_ai_generated_file,
         CAST(CAST(f.prompt_tokens AS DECIMAL(10,0)) * d.prompt_price_per_1k * 0.001 AS DECIMAL(34,11)) AS prompt_token_prices,
         CAST(CAST(f.completion_tokens AS DECIMAL(10,0)) * d.completion_price_per_1k * 0.001 AS DECIMAL(34,11)) AS completion_token_prices,
         f.last_rating, f.last_category, f.created_at AS message_created_at
  FROM fact_base f
  LEFT JOIN dim_models d ON d.model_id = f.model_id
       AND CAST(d.effective_start_date AS TIMESTAMP) <= f.created_at
       AND f.created_at <= CAST(d.effective_end_date AS TIMESTAMP)
),
fact_day AS (
  SELECT f.user_sk, strftime(f.created_at, '%Y%m%d') AS date_key, d.model_sk, f.id, f.conversation_id,
         d.model_id, f.prompt_tokens, f.completion_tokens, f.is_error, f.is_attached_file,
         f.is_ai_generated_file,
         CAST(CAST(f.prompt_tokens AS DECIMAL(10,0)) * d.prompt_price_per_1k * 0.001 AS DECIMAL(34,11)) AS prompt_token_prices,
         CAST(CAST(f.completion_tokens AS DECIMAL(10,0)) * d.completion_price_per_1k * 0.001 AS DECIMAL(34,11)) AS completion_token_prices,
         f.last_rating, f.last_category, f.created_at AS message_created_at
  FROM fact_base f
  LEFT JOIN dim_models d ON d.model_id = f.model_id
       AND d.effective_start_date <= CAST(f.created_at AS DATE)
       AND CAST(f.created_at AS DATE) <= d.effective_end_date
),
cdc AS (SELECT DISTINCT * FROM cdc_log),
msg_ev AS (
  SELECT lsn, commit_ts, payload->>'id' AS id, payload->>'conversation_id' AS conversation_id,
         payload->>'model_id' AS model_id, CAST(payload->>'prompt_tokens' AS INTEGER) AS prompt_tokens,
         CAST(payload->>'completion_tokens' AS INTEGER) AS completion_tokens,
         CAST(payload->>'is_error' AS BOOLEAN) AS is_error,
         CAST(payload->>'is_attached_file' AS BOOLEAN) AS is_attached_file,
         CAST(payload->>'is_ai_generated_file' AS BOOLEAN) AS is_ai_generated_file,
         CAST(payload->>'created_at' AS TIMESTAMP) AS created_at,
         CAST(payload->>'latency_ms' AS INTEGER) AS latency_ms
  FROM cdc WHERE source_table = 'messages' AND op = 'c'
),
counting_msgs AS (SELECT * FROM msg_ev WHERE commit_ts <= created_at + INTERVAL 6 HOUR),
user_ev AS (
  SELECT lsn, commit_ts, CAST(payload->>'created_at' AS TIMESTAMP) AS created_at
  FROM cdc WHERE source_table = 'users' AND op = 'c'
),
sub_ev AS (
  SELECT lsn, commit_ts, payload->>'plan_id' AS plan_id, CAST(payload->>'start_time' AS TIMESTAMP) AS start_time
  FROM cdc WHERE source_table = 'user_subscriptions' AND op = 'c'
)
