WITH p AS (SELECT DISTINCT user_sk, CAST(message_created_at AS DATE) AS d FROM fact WHERE user_sk IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM p), (SELECT max(d) FROM p), INTERVAL 1 DAY)) AS DATE) AS day),
dau AS (SELECT d AS day, count(*) AS dau FROM p GROUP BY d),
mau AS (SELECT days.day, count(DISTINCT p.user_sk) AS mau FROM days JOIN p ON p.d BETWEEN days.day - INTERVAL 29 DAY AND days.day GROUP BY days.day)
SELECT days.day, coalesce(dau.dau, 0) AS dau, coalesce(mau.mau, 0) AS mau,
       CASE WHEN coalesce(mau.mau, 0) = 0 THEN NULL ELSE coalesce(dau.dau, 0) / mau.mau END AS stickiness
FROM days LEFT JOIN dau ON dau.day = days.day LEFT JOIN mau ON mau.day = days.day
