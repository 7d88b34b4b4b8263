WITH act AS (SELECT DISTINCT user_sk, date_trunc('month', message_created_at) AS m FROM fact WHERE user_sk IS NOT NULL),
c AS (SELECT user_sk, min(m) AS cm FROM act GROUP BY user_sk),
sizes AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm)
SELECT strftime(c.cm, '%Y-%m') AS cohort,
       CAST(date_diff('month', c.cm, a.m) AS INTEGER) AS months_after, s.cohort_size,
       count(*) AS active_users, count(*) / s.cohort_size AS retention
FROM act a JOIN c USING (user_sk) JOIN sizes s ON s.cm = c.cm
GROUP BY c.cm, a.m, s.cohort_size
