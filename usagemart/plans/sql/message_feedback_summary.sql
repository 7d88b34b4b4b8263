SELECT model_id, count(*) AS messages,
       count(*) FILTER (WHERE trim(last_rating) IN ('1','2','3','4','5')) AS rated,
       avg(CASE WHEN trim(last_rating) IN ('1','2','3','4','5') THEN CAST(trim(last_rating) AS INTEGER) END) AS avg_rating,
       CASE WHEN count(*) FILTER (WHERE trim(last_rating) IN ('1','2','3','4','5')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE trim(last_rating) IN ('1','2'))
                 / count(*) FILTER (WHERE trim(last_rating) IN ('1','2','3','4','5')) END AS low_share
FROM fact GROUP BY model_id
