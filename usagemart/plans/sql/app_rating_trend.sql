SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS reviews,
       count(*) FILTER (WHERE trim(rating) IN ('1','2','3','4','5')) AS rated,
       avg(CASE WHEN trim(rating) IN ('1','2','3','4','5') THEN CAST(trim(rating) AS INTEGER) END) AS avg_rating
FROM s_app_reviews GROUP BY 1
